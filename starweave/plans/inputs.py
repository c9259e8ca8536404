"""Loaders that read a data directory's tables and prepare them as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import (
    average_by_business,
    average_duplicates,
    filter_valid_rows,
)
from starweave.sources.delimited import PAIR_LINE_FORMAT, parse_valid_rows
from starweave.sources.tables import read_table


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training rows, keeping duplicates."""
    return filter_valid_rows(read_table(spark, data_dir, "train_ratings"))


def load_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test rows, keeping duplicates."""
    return filter_valid_rows(read_table(spark, data_dir, "test_ratings"))


def load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one training rating per (user, business) pair, averaging duplicates."""
    return average_duplicates(load_training_rows(spark, data_dir)).drop("n_rows")


def load_grouped_ratings(
    spark: SparkSession, data_dir: str, keep_lanes: bool = False
) -> DataFrame:
    """Load the same rows as ``load_training_ratings``, partitioned for id encoding."""
    return average_by_business(load_training_rows(spark, data_dir), keep_lanes).drop(
        "n_rows"
    )


def load_training_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.index(load_grouped_ratings(spark, data_dir, keep_lanes=True))


def load_supplied_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the supplied similar-pairs files, keeping only well-formed lines."""
    return parse_valid_rows(read_table(spark, data_dir, "pair_lines"), PAIR_LINE_FORMAT)
