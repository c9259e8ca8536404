"""Tests for shuffle volume when comparing packed vectors."""

from starweave.models.item_based import ItemBasedModel
from starweave.operators import holders
from starweave.operators.holders import IndexLimits
from starweave.operators.matrix import RatingMatrix
from tests import brute_force
from tests.datasets import make_dense_ratings
from tests.support import assert_same_rows, create_dataframe, sum_shuffle_metric


def test_vectors_are_not_shuffled_once_per_entry(spark, tmp_path):
    rows = make_dense_ratings(per_user=100)
    model = ItemBasedModel(
        RatingMatrix.index(create_dataframe(spark, rows)),
        limits=IndexLimits(broadcast_entries=0),
    )
    requests = create_dataframe(spark, [(f"u{i}", f"b{i}", 0.0) for i in range(200)])
    assert sum_shuffle_metric(
        lambda: model.predict(requests), tmp_path, "dataSize"
    ) < 300 * len(rows)


def test_splitting_batch_into_more_tasks_does_not_increase_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = make_dense_ratings(60, 20, 8)
    test = [(f"u{i}", f"b{i % 20}", 3.0) for i in range(60)]
    model = ItemBasedModel(
        RatingMatrix.index(create_dataframe(spark, rows)),
        limits=IndexLimits(broadcast_entries=0),
    )
    baseline_shuffle = sum_shuffle_metric(
        lambda: model.predict(create_dataframe(spark, test)), tmp_path
    )
    monkeypatch.setattr(holders, "BAND_ENTRIES", 300)
    assert (
        sum_shuffle_metric(
            lambda: model.predict(create_dataframe(spark, test)), tmp_path
        )
        <= baseline_shuffle
    )
    monkeypatch.setattr(holders, "MOST_TURNS", 2)
    pairs = [row[:2] for row in test]
    expected = brute_force.predictions(
        brute_force.find_item_neighbors(rows, pairs, model.k, model.max_overlap), pairs
    )
    assert_same_rows(model.predict(create_dataframe(spark, test)), expected)
