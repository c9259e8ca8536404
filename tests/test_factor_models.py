"""Factor values depend on initialization, so these tests check the normal equations and held-out accuracy."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from starweave.jobs import training_curve
from starweave.models import als, alternating
from starweave.models.als import JOINS, SPARK_ML, TrainingSet, fit_als
from starweave.models.factors import FACTORS_SCHEMA, AlsSettings, FactorModel
from starweave.models.segments import Segments, fit_segments
from starweave.operators import vector_search
from starweave.operators.ranking import top_k
from starweave.operators.ratings import PAIR_KEY
from starweave.plans import (
    files,
)
from starweave.plans.inputs_sql import TEST, TEST_FILES, TRAIN, TRAIN_FILES, build_query
from tests.datasets import TINY_TEST, TINY_TRAIN, names, make_skewed_ratings
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    run_duckdb_query,
)

FACTOR_COLUMNS = ["f1", "f2", "f3"]
USER_F, BUSINESS_F = (
    [f"{kind}_{name}" for name in FACTOR_COLUMNS] for kind in ("user", "business")
)


def parametrize_datasets(query, *datasets):
    return pytest.mark.parametrize(
        ("query", "data"), [(query, name) for name in datasets]
    )


def table(folder: str, name: str, sources=(TRAIN, TEST)) -> pd.DataFrame:
    return run_duckdb_query(
        folder, build_query(*sources, select=f"SELECT * FROM {name}")
    ).to_pandas()


def drop_cold_start_rows(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return test[
        test.user_id.isin(train.user_id) & test.business_id.isin(train.business_id)
    ]


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def solve_ridge(vectors, stars, penalty: float = 0.1) -> np.ndarray:
    vectors = np.asarray(vectors)
    return np.linalg.solve(
        vectors.T @ vectors + penalty * len(vectors) * np.eye(vectors.shape[1]),
        vectors.T @ np.asarray(stars),
    )


def join_factors(ratings: pd.DataFrame, factors: pd.DataFrame) -> pd.DataFrame:
    for kind, columns in (("user", USER_F), ("business", BUSINESS_F)):
        ratings = ratings.merge(
            factors[factors.kind == kind][["id", *FACTOR_COLUMNS]].set_axis(
                [f"{kind}_id", *columns], axis=1
            )
        )
    return ratings


def dot_products(rows: pd.DataFrame) -> np.ndarray:
    return (rows[USER_F].to_numpy() * rows[BUSINESS_F].to_numpy()).sum(axis=1)


def assert_user_factors_match_ridge(rows: pd.DataFrame) -> None:
    assert len(rows)
    for _, user_rows in rows.groupby("user_id"):
        assert np.allclose(
            user_rows[USER_F],
            solve_ridge(user_rows[BUSINESS_F], user_rows.stars),
            atol=1e-9,
        )


def collect_factors(model: FactorModel) -> dict[str, dict[str, np.ndarray]]:
    factors = defaultdict(dict)
    for row in model.factors.collect():
        factors[row.kind][row.id] = np.array(row.features)
    return factors


@parametrize_datasets(files.als_job, "sample")
def test_job_scores_all_but_cold_start_pairs_and_beats_mean_baseline(result, folder):
    train, test = (
        table(folder, name, (TRAIN_FILES, TEST_FILES)) for name in ("train", "test")
    )
    test = drop_cold_start_rows(test, train)
    predictions = result.to_pandas()
    assert sorted(map(tuple, predictions[PAIR_KEY].values)) == sorted(
        set(map(tuple, test[PAIR_KEY].values))
    )
    scored = test.merge(predictions)
    assert set(predictions.n) == {len(test)}
    assert np.allclose(
        predictions.rmse, root_mean_square(scored.stars - scored.prediction)
    )
    assert predictions.rmse[0] < root_mean_square(test.stars - train.stars.mean())


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize(("solver", "rank"), [(SPARK_ML, 2), (JOINS, 1), (JOINS, 5)])
def test_solvers_count_duplicate_ratings(spark, monkeypatch, solver, rank, implicit):
    monkeypatch.setattr(alternating, "LANE_ROWS", 5)
    rows = [
        row
        for row in make_skewed_ratings(3, names("u", 12), names("b", 9))
        if row[2] > 0
    ]
    factors = collect_factors(
        fit_als(
            create_dataframe(spark, rows),
            AlsSettings(rank, iterations=2, implicit=implicit),
            solver,
        )
    )
    all_factors = np.array(list(factors["business"].values()))
    for user, vector in factors["user"].items():
        rated_factors = np.array(
            [
                factors["business"][business]
                for rater, business, _ in rows
                if rater == user
            ]
        )
        stars = np.array([value for rater, _, value in rows if rater == user])
        normal_matrix = (
            all_factors.T @ all_factors
            + rated_factors.T @ (rated_factors * stars[:, None])
            + 0.1 * len(rated_factors) * np.eye(rank)
        )
        assert np.allclose(
            vector,
            (
                np.linalg.solve(normal_matrix, rated_factors.T @ (1 + stars))
                if implicit
                else solve_ridge(rated_factors, stars)
            ),
        )


@pytest.mark.parametrize(("lane_rows", "steps_per_job"), [(50_000, 7), (4, 3)])
def test_half_steps_match_reference_als(spark, monkeypatch, lane_rows, steps_per_job):
    monkeypatch.setattr(alternating, "LANE_ROWS", lane_rows)
    monkeypatch.setattr(alternating, "STEPS_PER_JOB", steps_per_job)
    rows = make_skewed_ratings(5, names("u", 12), names("b", 9))
    settings = AlsSettings(iterations=5)
    users = create_dataframe(spark, rows).select(
        "user_id", als.initial_vector("user_id", settings)
    )
    expected = [dict(users.distinct().collect()), {}]
    for side in [1, 0] * settings.iterations:
        for entity_id in {row[side] for row in rows}:
            entity_rows = [row for row in rows if row[side] == entity_id]
            fixed_factors = np.array(
                [expected[1 - side][row[1 - side]] for row in entity_rows]
            )
            expected[side][entity_id] = solve_ridge(
                fixed_factors, np.array([row[2] for row in entity_rows])
            )
    factors = collect_factors(fit_als(create_dataframe(spark, rows), settings))
    for kind, vectors in zip(("user", "business"), expected):
        assert all(
            np.allclose(factors[kind][entity_id], vector)
            for entity_id, vector in vectors.items()
        )


def test_half_steps_shuffle_only_aggregates_and_preserve_session_state(spark, capsys):
    training_set = TrainingSet.encode(create_dataframe(spark, TINY_TRAIN))
    original_conf = spark.conf.getAll
    initial_vectors = training_set.start_vectors(AlsSettings()).selectExpr(
        "idx", "n_ratings", *alternating.unpack_features(3)
    )
    with alternating.rating_layout(
        training_set.ratings, training_set.largest_degree
    ) as layout:
        result_df = layout.half_steps(
            initial_vectors,
            ["business", "user"] * 3,
            lambda kind, _: alternating.least_squares(kind, 3, 1),
        )
        result_df.explain()
        cached_df = layout.session.table("by_user")
        assert cached_df.storageLevel.useMemory
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and plan.count("ENSURE_REQUIREMENTS") == 1 + 6
    assert spark.conf.getAll == original_conf and not cached_df.storageLevel.useMemory


@pytest.mark.parametrize("solver", [SPARK_ML, JOINS])
def test_fit_ignores_row_order_and_partitioning(spark, solver):
    rows = make_skewed_ratings(4, names("u", 12), names("b", 9))
    settings = AlsSettings(iterations=2)
    first = collect_factors(fit_als(create_dataframe(spark, rows), settings, solver))
    second = collect_factors(
        fit_als(create_dataframe(spark, rows[::-1]).repartition(5), settings, solver)
    )
    assert all(
        np.allclose(vector, second[kind][entity_id], atol=1e-5)
        for kind in first
        for entity_id, vector in first[kind].items()
    )


def test_nearly_parallel_vectors_are_all_neighbor_candidates(spark):
    # The first 20 vectors match to six decimal places; those with the largest ids are closest to the last business.
    vectors = [[1.0, i * 1e-8] for i in range(20)] + [[0.0, 1.0]]
    rows = [("business", f"b{i:02d}", i, 1, vector) for i, vector in enumerate(vectors)]
    neighbors = FactorModel(
        create_dataframe(spark, rows, FACTORS_SCHEMA), AlsSettings(rank=2)
    ).similar_businesses(2)
    assert collect_sorted_rows(
        neighbors.where("business_id = 'b20'").select("rank", "neighbor_id")
    ) == [(1, "b19"), (2, "b18")]


@pytest.mark.parametrize(
    ("values", "n_segments"), [([0.1] * 7, 1), ([0.1, 0.1, 0.1, 0.2, 0.3, 1e9], 4)]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_vector(
    spark, tmp_path, values, n_segments
):
    vectors = create_dataframe(
        spark, [([value, 1.0],) for value in values], "features array<double>"
    )
    fit_segments(vectors, rank=2).save(spark, str(tmp_path))
    assignments = Segments.load(spark, str(tmp_path)).place(vectors).collect()
    assert {row.segment for row in assignments} == set(range(n_segments))
    assert all(row.center == pytest.approx(row.features) for row in assignments)


def test_model_round_trips_through_storage_and_folds_in_new_users(spark, tmp_path):
    model = fit_als(
        create_dataframe(spark, TINY_TRAIN),
        AlsSettings(rank=2, iterations=2, penalty=0.25, seed=7),
    )
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path))
    stored = model.stored_at(str(tmp_path / "model"))
    assert stored.settings == model.settings and collect_sorted_rows(
        stored.factors
    ) == collect_sorted_rows(model.factors)
    assert collect_sorted_rows(
        stored.unscorable(create_dataframe(spark, TINY_TEST)).drop("stars")
    ) == [
        ("u1", "b9", "untrained_business"),
        ("u9", "b1", "untrained_user"),
    ]
    extended = collect_sorted_rows(
        stored.fold_in_users(create_dataframe(spark, TINY_TEST)).factors
    )
    assert [
        row[:4] for row in extended if row not in collect_sorted_rows(model.factors)
    ] == [("user", "u9", 5, 1)]


def test_recommendations_match_brute_force(spark):
    rows = make_skewed_ratings(6, names("u", 20), names("b", 30))
    model = fit_als(create_dataframe(spark, rows), AlsSettings(iterations=2))
    factors = collect_factors(model)
    rated_pairs = {row[:2] for row in rows}
    expected = []
    for user, user_vector in factors["user"].items():
        scores = sorted(
            (
                float(user_vector @ vector)
                for business, vector in factors["business"].items()
                if (user, business) not in rated_pairs
            ),
            reverse=True,
        )
        expected += [
            (user, rank, score) for rank, score in enumerate(scores[:5], start=1)
        ]
    assert_same_rows(
        model.recommend(create_dataframe(spark, rows), n=5).select(
            "user_id", "rank", "prediction"
        ),
        expected,
    )


@pytest.mark.parametrize("rank", [2, 4, 8])
def test_pruned_search_is_exact(spark, monkeypatch, rank):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(vector_search, "BLOCK_ITEMS", 64)
    monkeypatch.setattr(vector_search, "MAX_LEVELS", 3)
    rng = np.random.default_rng(rank)
    # Small integers produce exact ties, duplicate vectors and zero vectors.
    queries = rng.integers(-3, 9, (200, rank)).astype(float)
    items = rng.integers(-9, 9, (400, rank)).astype(float)
    queries[0], depths = 0, [3, 500, *rng.integers(1, 8, 198).tolist()]
    candidates = vector_search.top_by_dot_product(
        create_dataframe(
            spark,
            zip(range(200), queries.tolist(), depths),
            "query bigint, vector array<double>, depth bigint",
        ),
        create_dataframe(
            spark, enumerate(items.tolist()), "item bigint, vector array<double>"
        ),
        rank,
        cell_work=50,
    )
    ranked = top_k(
        candidates, ["query"], [candidates.score.desc(), "item"], 400
    ).select("query", "rank", "item")
    expected_order = np.argsort(-(queries @ items.T), kind="stable")
    expected = [
        (query, position + 1, int(item))
        for query in range(200)
        for position, item in enumerate(expected_order[query, : depths[query]])
    ]
    assert_same_rows(
        [row for row in collect_sorted_rows(ranked) if row[1] <= depths[row[0]]],
        expected,
    )


def test_interrupted_fit_resumes_from_checkpoint_with_same_result(
    spark, tmp_path, monkeypatch
):
    training_set = TrainingSet.encode(create_dataframe(spark, TINY_TRAIN))
    settings = AlsSettings(iterations=3)
    calls = []

    def flaky_half_step(*args):
        calls.append(args)
        if len(calls) == 4:
            raise InterruptedError
        return als.half_step(*args)

    def fit_final_vectors(path: Path):
        vectors = training_curve.fit_with_checkpoints(
            training_set, settings, str(path)
        )[-1]
        return vectors.selectExpr(
            "kind", "idx", "features[0]", "features[1]", "features[2]"
        )

    uninterrupted = fit_final_vectors(tmp_path / "straight")
    monkeypatch.setattr(training_curve, "half_step", flaky_half_step)
    with pytest.raises(InterruptedError):
        fit_final_vectors(tmp_path / "stopped")
    assert_same_rows(fit_final_vectors(tmp_path / "stopped"), uninterrupted)
    assert len(calls) == 2 * settings.iterations + 1
