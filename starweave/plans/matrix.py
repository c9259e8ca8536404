"""Queries that build the rating matrix, encode its ids and compute its summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.dictionaries import write_dictionaries, write_encoded_ratings
from starweave.jobs.ingest import build_rating_table
from starweave.operators import graph, profiles, sketches, statistics
from starweave.operators.encoding import decode_ids
from starweave.operators.ratings import BUSINESS, PAIR_KEY, USER, union_splits
from starweave.plans.inputs import (
    load_test_rows,
    load_training_matrix,
    load_training_ratings,
    load_training_rows,
)
from starweave.sources.tables import read_table, overwrite_table
from starweave.workspace import create_output_path


def rating_matrix_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one rating per (user, business) pair and quarantine the invalid training rows."""
    return build_rating_table(
        read_table(spark, data_dir, "train_ratings"),
        output or create_output_path(spark, "matrix"),
    )


def user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's rated businesses with their ratings, and return one summary row per user."""
    blocks_df = profiles.profile_blocks(load_training_ratings(spark, data_dir), USER)
    return profiles.summarize_profiles(
        overwrite_table(
            blocks_df, output or create_output_path(spark, "user_profiles")
        ),
        USER,
    )


def business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of each business's ratings."""
    return profiles.rating_totals(load_training_ratings(spark, data_dir), BUSINESS)


def business_rater_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each business to its raters, sorted ascending in blocks of 1000."""
    return profiles.profile_blocks(
        load_training_ratings(spark, data_dir), BUSINESS
    ).select(
        "business_id",
        "block_no",
        F.size("ratings").cast("long").alias("n_users"),
        F.array_join("ratings.user_id", ",").alias("user_ids"),
    )


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its user mean, its business mean and its deviation from the user mean."""
    return profiles.center_ratings(load_training_ratings(spark, data_dir))


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the training set, the test set and their union."""
    return statistics.summarize_splits(
        load_training_rows(spark, data_dir), load_test_rows(spark, data_dir)
    )


def id_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write dictionaries that map user ids and business ids from both splits to contiguous zero-based indices."""
    return write_dictionaries(
        _load_all_rows(spark, data_dir),
        output or create_output_path(spark, "dictionaries"),
    )


def encoded_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows with integer-encoded ids, and return the written rows with the original ids decoded."""
    encoded_df, dictionary_df = write_encoded_ratings(
        _load_all_rows(spark, data_dir), output or create_output_path(spark, "encoded")
    )
    return decode_ids(encoded_df, dictionary_df).select(
        "split", "user_idx", "business_idx", *PAIR_KEY, "stars"
    )


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each test pair's user, its business and the pair itself appear in the training data."""
    return statistics.compute_request_coverage(
        load_test_rows(spark, data_dir), load_training_rows(spark, data_dir)
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew of ratings across ids and the number of co-rating pairs each degree bucket generates."""
    return statistics.degree_classes(load_training_rows(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the rating graph, in which every user and every business has at least five ratings."""
    return graph.extract_k_core(load_training_matrix(spark, data_dir), min_degree=5)


def rating_graph_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the connected components of the rating graph. No model has any signal across components."""
    return graph.summarize_rating_components(load_training_matrix(spark, data_dir))


def neighborhood_sizes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of candidate neighbours per id, to size the similarity tables before building them."""
    return sketches.estimate_neighborhood_sizes(load_training_rows(spark, data_dir))


def cardinalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of users, businesses and pairs in a single scan."""
    return sketches.estimate_cardinalities(
        load_training_rows(spark, data_dir), load_test_rows(spark, data_dir)
    )


def hot_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and businesses that each account for at least 0.2% of the training rows."""
    return sketches.find_hot_ids(load_training_rows(spark, data_dir), min_share=0.002)


def _load_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_splits(
        load_training_rows(spark, data_dir), load_test_rows(spark, data_dir)
    )
