"""Tests for building a TrainingSet from the indices of a RatingMatrix."""

from starweave.models.als import TrainingSet
from starweave.operators.matrix import RatingMatrix
from tests.datasets import make_dense_ratings
from tests.support import assert_same_rows, create_dataframe, sum_shuffle_metric


def test_matrix_is_reindexed_without_shuffling_ratings(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    rows = make_dense_ratings(30, 30, 10)
    matrix = RatingMatrix.index(create_dataframe(session, rows))
    expected = TrainingSet.encode(create_dataframe(session, rows))
    actual = TrainingSet.of_matrix(matrix)
    assert_same_rows(actual.dictionary, expected.dictionary)
    assert_same_rows(actual.ratings, expected.ratings.select(actual.ratings.columns))
    assert actual.largest_degree == expected.largest_degree
    assert (
        sum_shuffle_metric(lambda: TrainingSet.of_matrix(matrix).ratings, tmp_path)
        < len(rows) / 10
    )
