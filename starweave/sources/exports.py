"""CSV and JSON exports for consumers outside Spark. Every CSV part file starts with the header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.delimited import (
    PAIR_LINE_FORMAT,
    RATING_LINE_FORMAT,
    LineFormat,
    load_files,
)

PREDICTION_COLUMNS = ("user_id", "business_id", "prediction")
PREDICTIONS_SCHEMA = "user_id string, business_id string, prediction double"

_BASE_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use RFC 4180 quoting so that any id round-trips.
_QUOTED_CSV_OPTIONS = {**_BASE_CSV_OPTIONS, "escape": '"', "multiLine": True}
# The writer quotes a line that starts with the comment character, so use one that no line can start with.
_UNQUOTED_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "quote": "",
    "escapeQuotes": False,
    "comment": ",",
}


def _with_spaced_header(df: DataFrame) -> DataFrame:
    first_col, *other_cols = df.columns
    return df.toDF(first_col, *[f" {name}" for name in other_cols])


def write_predictions(
    predictions: DataFrame, path: str, spaced_header: bool = False
) -> None:
    """Overwrite ``path`` with unrounded predictions; ``spaced_header`` adds a space after each comma in the header."""
    rows = predictions.select(*PREDICTION_COLUMNS)
    if spaced_header:
        rows = _with_spaced_header(rows)
    rows.write.mode("overwrite").options(**_QUOTED_CSV_OPTIONS).csv(path)


def read_predictions(
    spark: SparkSession, path: str, spaced_header: bool = False
) -> DataFrame:
    """Read predictions written by ``write_predictions``."""
    schema = (
        "user_id string, ` business_id` string, ` prediction` double"
        if spaced_header
        else PREDICTIONS_SCHEMA
    )
    return _read_quoted_csv(spark, path, schema).toDF(*PREDICTION_COLUMNS)


def write_model_predictions(predictions: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV predictions partitioned by ``model_name``."""
    rows = predictions.select(
        *PREDICTION_COLUMNS, F.url_encode("model_name").alias("model_name")
    )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("model_name").options(**_QUOTED_CSV_OPTIONS).csv(path)


def read_model_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by ``write_model_predictions``."""
    rows = _read_quoted_csv(spark, path, f"{PREDICTIONS_SCHEMA}, model_name string")
    return rows.select(
        F.url_decode("model_name").alias("model_name"), *PREDICTION_COLUMNS
    )


def _read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Exports never contain null ids, so a string field read as null was written as an empty string.
    return spark.read.schema(schema).options(**_QUOTED_CSV_OPTIONS).csv(path).fillna("")


def write_json_record(
    spark: SparkSession, record: Mapping[str, object], path: str
) -> None:
    """Overwrite ``path`` with a single JSON record, such as a job's metrics."""
    columns = [F.lit(value).alias(name) for name, value in record.items()]
    spark.range(1, numPartitions=1).select(*columns).write.mode("overwrite").json(
        path, ignoreNullFields=False
    )


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Overwrite ``path`` with rating files that round-trip losslessly through ``read_ratings``."""
    _select_validated_fields(ratings, RATING_LINE_FORMAT).write.mode(
        "overwrite"
    ).options(**_UNQUOTED_CSV_OPTIONS).csv(path)


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Overwrite ``path`` with similar pairs, globally sorted by both ids across part files."""
    rows = _with_spaced_header(
        _select_validated_fields(
            pairs.orderBy(*PAIR_LINE_FORMAT.schema.names[:2]), PAIR_LINE_FORMAT
        )
    )
    rows.write.mode("overwrite").options(**_UNQUOTED_CSV_OPTIONS).csv(path)


def _select_validated_fields(df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Select the format's columns, failing the write on any id that unquoted CSV cannot represent."""
    *id_cols, value_col = line_format.schema.names
    validated_ids = [
        F.when(F.col(name).rlike(r"\A[^,\r\n]+\z"), F.col(name))
        .otherwise(
            F.raise_error(
                F.concat(F.lit("An unquoted file cannot hold the id: "), F.col(name))
            )
        )
        .alias(name)
        for name in id_cols
    ]
    return df.select(*validated_ids, value_col)


def read_pairs(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read (business_id_1, business_id_2, similarity) from similar-pairs files, with spaced or unspaced headers."""
    return load_files(spark, path, PAIR_LINE_FORMAT, quarantine, strict)
