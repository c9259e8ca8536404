"""File-based jobs, run on the raw input files archived in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starweave.jobs.holdout import run_holdout_split
from starweave.jobs.ingest import load_rating_files
from starweave.jobs.prediction import run_als, run_item_based, run_user_based
from starweave.jobs.similar_pairs import load_similar_pairs, run_jaccard_pairs
from starweave.operators.evaluation import average_predictions
from starweave.operators.ratings import union_splits
from starweave.sources.archive import restore_archive_table
from starweave.sources.delimited import validate_rating_lines
from starweave.sources.exports import read_model_predictions, write_model_predictions
from starweave.sources.tables import read_table
from starweave.workspace import run_concurrently, create_output_path, scratch_scope


@scratch_scope()
def user_based_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the test files' ratings from similar users, write them as CSV and return them with their RMSE."""
    output = output or create_output_path(spark, "user_based")
    return run_user_based(
        spark, *_restore_rating_files(spark, data_dir), output
    ).as_frame()


@scratch_scope()
def item_based_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the test files' ratings from similar businesses, write them as CSV and return them with their RMSE."""
    output = output or create_output_path(spark, "item_based")
    return run_item_based(
        spark, *_restore_rating_files(spark, data_dir), output
    ).as_frame()


@scratch_scope()
def als_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict the test files' ratings with an ALS model, write them as CSV and return them with their RMSE."""
    output = output or create_output_path(spark, "als")
    return run_als(spark, *_restore_rating_files(spark, data_dir), output).as_frame()


def jaccard_pairs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the business pairs whose raters in the training files have a Jaccard similarity of at least 0.5."""
    output = output or create_output_path(spark, "jaccard_pairs")
    return run_jaccard_pairs(
        spark, restore_archive_table(spark, data_dir, "train_lines"), output
    )


def holdout_split_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the training files into new training and test files, with no leaked pairs or cold-start test ids."""
    output = output or create_output_path(spark, "holdout")
    ratings_path = restore_archive_table(spark, data_dir, "train_lines")
    return run_holdout_split(spark, ratings_path, f"{output}/train", f"{output}/test")


def rating_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the training and test files into typed tables, quarantining malformed lines. Duplicates are kept."""
    output = output or create_output_path(spark, "rating_tables")
    return union_splits(
        *load_rating_files(
            spark,
            *_restore_rating_files(spark, data_dir),
            output,
            f"{output}/quarantine",
        )
    )


def rating_files_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rating files would fail a strict load, why and on which line. Useful before a long run."""
    return union_splits(
        *[
            validate_rating_lines(read_table(spark, data_dir, table_name))
            for table_name in ("train_lines", "test_lines")
        ]
    )


def similar_pairs_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the supplied similar-pairs files into a table and return each pair in both directions."""
    output = output or create_output_path(spark, "supplied_pairs")
    return load_similar_pairs(
        spark, restore_archive_table(spark, data_dir, "pair_lines"), output
    )


def predictions_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the logged predictions as one CSV directory per model and return the rows read back from the files."""
    output = output or create_output_path(spark, "predictions")
    write_model_predictions(
        average_predictions(read_table(spark, data_dir, "logged_predictions")), output
    )
    return read_model_predictions(spark, output)


def _restore_rating_files(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: restore_archive_table(spark, data_dir, "train_lines"),
        lambda: restore_archive_table(spark, data_dir, "test_lines"),
    )
