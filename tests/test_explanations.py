"""Test factor model explanations against a NumPy reference that uses explicit matrix inversion."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.models.als import TrainingSet, fit_als
from starweave.models.explanations import explain_predictions
from starweave.models.factors import FACTORS_SCHEMA, AlsSettings, FactorModel
from starweave.operators import skew
from starweave.operators.ratings import PAIR_KEY
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

PAIRS_SCHEMA = "user_id string, business_id string"
CONTRIBUTION_COLUMNS = [*PAIR_KEY, "rated_id", "stars", "contribution", "prediction"]


def reference_explanations(
    vectors: dict, ratings: list[tuple], pairs: list[tuple], penalty: float = 0.1
) -> list[tuple]:
    ratings_by_user, rows = defaultdict(list), []
    for user, business, stars in ratings:
        ratings_by_user[user].append((business, stars))
    for user, business in set(pairs):
        if user in ratings_by_user and business in vectors:
            rated_ids, stars = zip(*ratings_by_user[user])
            rated_vectors = np.array([vectors[rated_id] for rated_id in rated_ids])
            target_vector = np.array(vectors[business])
            inverse = np.linalg.inv(
                rated_vectors.T @ rated_vectors
                + penalty * len(rated_vectors) * np.eye(len(target_vector))
            )
            contributions = np.array(stars) * (rated_vectors @ inverse @ target_vector)
            rows += [
                (user, business, *term, contributions.sum())
                for term in zip(rated_ids, stars, contributions)
            ]
    return rows


def make_factor_model(spark, vectors: dict, **settings) -> FactorModel:
    rows = [
        ("business", business_id, idx, 1, list(vector))
        for idx, (business_id, vector) in enumerate(vectors.items())
    ]
    return FactorModel(
        create_dataframe(spark, rows, FACTORS_SCHEMA), AlsSettings(**settings)
    )


def test_hand_computed_example_keeps_zero_and_negative_contributions(spark):
    # V^T V is diag(2, 1) and regularization adds 3 to the diagonal, so a rating of v contributes stars * v[0] / 5 to the prediction for "east".
    model = make_factor_model(
        spark,
        {"east": (1.0, 0.0), "west": (-1.0, 0.0), "north": (0.0, 1.0)},
        rank=2,
        penalty=1.0,
    )
    ratings = [
        ("u", "east", 5.0),
        ("u", "west", 2.0),
        ("u", "north", 4.0),
        ("u", "new", 3.0),
        ("u", "east", None),
    ]
    pairs = [
        ("u", "east"),
        ("u", "east"),
        ("u", "new"),
        ("stranger", "east"),
        (None, "east"),
        ("u", None),
    ]
    explanations = explain_predictions(
        model,
        create_dataframe(spark, ratings),
        create_dataframe(spark, pairs, PAIRS_SCHEMA),
    )
    expected_terms = [("east", 5.0, 1.0), ("west", 2.0, -0.4), ("north", 4.0, 0.0)]
    assert_same_rows(
        explanations.select(CONTRIBUTION_COLUMNS),
        [("u", "east", *term, 0.6) for term in expected_terms],
    )


@pytest.mark.parametrize(("rank", "implicit"), [(1, False), (5, True)])
def test_contributions_sum_to_model_predictions(spark, rank, implicit):
    samples = np.random.default_rng(3).integers([0, 0, 1], [12, 9, 6], (70, 3))
    ratings = create_dataframe(
        spark,
        [
            (f"u{user}", f"b{business}", float(stars))
            for user, business, stars in samples
        ],
    )
    pairs = create_dataframe(
        spark,
        [(f"u{user}", f"b{business}") for user in range(13) for business in range(10)],
        PAIRS_SCHEMA,
    )
    model = fit_als(
        ratings, AlsSettings(rank=rank, iterations=1, penalty=0.3, implicit=implicit)
    )
    sums = (
        explain_predictions(model, ratings, pairs)
        .groupBy(*PAIR_KEY, "prediction")
        .agg(F.sum("contribution"))
    )
    assert_same_rows(
        sums, [(*row, row[-1]) for row in collect_sorted_rows(model.predict(pairs))]
    )


def test_skewed_user_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "BAND_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    vectors = {
        f"b{i}": vector
        for i, vector in enumerate(np.random.default_rng(4).normal(size=(1000, 3)))
    }
    ratings = create_dataframe(
        session, [("busy", business_id, 3.0) for business_id in vectors]
    )
    explanations = explain_predictions(
        make_factor_model(session, vectors), ratings, ratings
    )
    partition_sizes = [
        row["count"]
        for row in explanations.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 1000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_explains_encoded_ratings_for_split_and_unsplit_histories(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_ROWS", 3)
    rows = [
        (f"u{user}", f"b{business}", 1.0 + user * business % 5)
        for user in range(8)
        for business in range(user)
    ]
    ratings = create_dataframe(spark, rows)
    training_set = TrainingSet.encode(ratings)
    model = training_set.fit(AlsSettings(iterations=1))
    explanations = explain_predictions(model, training_set.ratings, ratings)
    sums = explanations.groupBy(*PAIR_KEY, "prediction").agg(
        F.sum("contribution"), F.count("*")
    )
    assert_same_rows(
        sums,
        [
            (*row, row[-1], int(row[0][1:]))
            for row in collect_sorted_rows(model.predict(ratings))
        ],
    )
