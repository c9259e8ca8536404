"""Tests for ALS shuffle volume and for rating blocks that are empty or contain only hot keys."""

import numpy as np

from starweave.models import alternating, rating_blocks
from starweave.models.als import TrainingSet, fit_als
from starweave.models.factors import AlsSettings
from tests.datasets import make_dense_ratings
from tests.support import create_dataframe, sum_shuffle_metric
from tests.test_factor_models import collect_factors


def test_iteration_shuffles_factors_instead_of_normal_equations(spark, tmp_path):
    training_set = TrainingSet.encode(create_dataframe(spark, make_dense_ratings()))
    rank = 8
    n_ids = 400

    def measure_shuffle_bytes(iterations: int) -> int:
        return sum_shuffle_metric(
            lambda: training_set.fit(AlsSettings(rank, iterations)).factors,
            tmp_path,
            "dataSize",
        )

    assert (
        0 < measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < 3 * n_ids * rank * 8
    )


def test_empty_blocks_do_not_affect_factors(spark, monkeypatch):
    rows = [(f"u{i}", "hot", 1.0 + i % 5) for i in range(40)] + [("u0", "other", 2.0)]
    expected = collect_factors(
        fit_als(create_dataframe(spark, rows), AlsSettings(iterations=2))
    )
    monkeypatch.setattr(alternating, "LANE_ROWS", 4)
    monkeypatch.setattr(rating_blocks, "BLOCK_RATINGS", 11)
    monkeypatch.setattr(rating_blocks, "IDS_PER_PASS", 3)
    actual = collect_factors(
        fit_als(create_dataframe(spark, rows), AlsSettings(iterations=2))
    )
    for kind, vectors in expected.items():
        assert actual[kind].keys() == vectors.keys()
        assert all(
            np.allclose(actual[kind][entity_id], vector, rtol=0, atol=1e-9)
            for entity_id, vector in vectors.items()
        )


def test_blocks_use_less_than_eight_bytes_per_rating(spark):
    rows = make_dense_ratings(per_user=100)
    training_set = TrainingSet.encode(create_dataframe(spark, rows))
    with rating_blocks.rating_blocks(
        training_set.ratings, training_set.largest_degree
    ) as layout:
        assert sum(
            len(array)
            for block in layout.blocks["user"].collect()
            for array in block[1:]
        ) < 8 * len(rows)


def test_high_cardinality_ratings_keep_full_precision(spark):
    rows = [(f"u{i}", "b", 1.0 + i / 257) for i in range(1000)]
    factors = collect_factors(
        fit_als(create_dataframe(spark, rows), AlsSettings(iterations=1))
    )
    v = np.array(factors["business"]["b"])
    assert all(
        np.allclose(factors["user"][user], stars * v / (v @ v + 0.1), rtol=1e-9)
        for user, _, stars in rows
    )


def test_solving_hot_key_does_not_shuffle_other_vectors(spark, tmp_path, monkeypatch):
    rows = [(f"u{i % 50}", f"b{i}", 2.0) for i in range(500)]
    training_set = TrainingSet.encode(
        create_dataframe(spark, rows + [(f"u{i}", "hot", 4.0) for i in range(50)])
    )

    def measure_shuffle() -> int:
        return sum_shuffle_metric(
            lambda: training_set.fit(AlsSettings(iterations=1)).factors, tmp_path
        )

    baseline_shuffle = measure_shuffle()
    monkeypatch.setattr(alternating, "LANE_ROWS", 20)
    assert measure_shuffle() < baseline_shuffle + 100
