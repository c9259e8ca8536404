"""Schemas for the Parquet tables in a data directory, with helpers to read and overwrite tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id string, business_id string, stars double"
ARCHIVED_LINES_SCHEMA = "file_name string, line_no bigint, line string"
RATING_EVENTS_SCHEMA = (
    "event_id bigint, user_id string, business_id string, event_kind string, stars double, "
    "event_time timestamp, arrived_at timestamp"
)
PREDICTION_REQUESTS_SCHEMA = (
    "request_id bigint, user_id string, business_id string, requested_at timestamp"
)
LOGGED_PREDICTIONS_SCHEMA = (
    "user_id string, business_id string, prediction double, model_name string"
)

# Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of part files.
SCHEMAS = {
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "train_lines": ARCHIVED_LINES_SCHEMA,
    "test_lines": ARCHIVED_LINES_SCHEMA,
    "pair_lines": ARCHIVED_LINES_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
    "logged_predictions": LOGGED_PREDICTIONS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from the data directory as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a directory or a glob but not a single file; the braces turn the name into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def overwrite_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame`` and return a DataFrame that reads the written data."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(list(partition_by)).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )
