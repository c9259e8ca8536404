"""Parse comma-delimited text files with two ids and a number per line, without quoting or trimming."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from starweave.functions.numeric import parse_decimal
from starweave.sources.tables import overwrite_table

GOOD, BLANK, HEADER = "good", "blank", "header"
SHORT = "short"
EMPTY_ID = "empty_id"
BAD_NUMBER = "bad_number"
SAME_ID = "same_id"
MALFORMED_STATUSES = (SHORT, EMPTY_ID, BAD_NUMBER, SAME_ID)

# Partition column for files restored from the archive: each is written under ``delivery=<file name>``.
DELIVERY = "delivery"


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


@dataclass(frozen=True)
class LineFormat:
    """Schema of a line's first three fields. A line that starts with the first field's name is a header."""

    schema: StructType
    ids_must_differ: bool = False


RATING_LINE_FORMAT = LineFormat(
    StructType()
    .add("user_id", StringType())
    .add("business_id", StringType())
    .add("stars", DoubleType())
)
PAIR_LINE_FORMAT = LineFormat(
    StructType()
    .add("business_id_1", StringType())
    .add("business_id_2", StringType())
    .add("similarity", DoubleType()),
    ids_must_differ=True,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (file_name, line) from a text file, a glob pattern, or a directory (recursively)."""
    return _with_file_name(spark.read.option("recursiveFileLookup", True).text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (file_name, line) from text files as they arrive under a directory."""
    reader = spark.readStream.schema("value string").option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_name(reader.text(path))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add the format's three typed fields and a ``status`` column that classifies each line."""
    first_id_col, second_id_col, value_col = line_format.schema.names
    first_id = F.col(first_id_col)
    second_id = F.col(second_id_col)
    # Exploding a one-element array stops each downstream filter from re-evaluating the split.
    split_df = lines.withColumn("fields", F.explode(F.array(F.split("line", ",", 4))))
    typed_df = split_df.withColumns(
        {
            first_id_col: F.get("fields", 0),
            second_id_col: F.get("fields", 1),
            value_col: parse_decimal(F.get("fields", 2)),
        }
    )
    status = (
        F.when(F.trim("line") == "", BLANK)
        .when(first_id == first_id_col, HEADER)
        .when(F.size("fields") < 3, SHORT)
        .when((first_id == "") | (second_id == ""), EMPTY_ID)
        .when(F.col(value_col).isNull(), BAD_NUMBER)
    )
    if line_format.ids_must_differ:
        status = status.when(first_id == second_id, SAME_ID)
    return typed_df.withColumn("status", status.otherwise(GOOD)).drop("fields")


def parse_valid_rows(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the typed fields of the well-formed lines, without deduplicating."""
    return (
        parse_lines(lines, line_format)
        .filter(F.col("status") == GOOD)
        .select(*line_format.schema.names)
    )


def find_malformed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the malformed lines, each with a ``reason``. Headers and blank lines are not malformed."""
    malformed_df = parse_lines(lines, line_format).filter(
        F.col("status").isin(*MALFORMED_STATUSES)
    )
    return malformed_df.withColumn("file_name", _original_file_name()).select(
        *lines.columns, F.col("status").alias("reason")
    )


def _original_file_name() -> Column:
    """Return the original name for a file restored from the archive, or the path for any other file."""
    encoded_name = F.regexp_extract("file_name", f"/{DELIVERY}=([^/]+)/part-[^/]+$", 1)
    # The name was URL-encoded three times: by the archive, as a partition directory, and as part of a URI.
    return F.when(
        encoded_name != "", F.url_decode(F.url_decode(F.url_decode(encoded_name)))
    ).otherwise(F.col("file_name"))


def load_files(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read text files into typed rows.

    If ``quarantine`` is set, the table at that path is overwritten with the malformed lines. With ``strict``, any
    malformed line fails the load. The quarantine table is written first so that all of them can be inspected.
    """
    lines = read_lines(spark, path)
    malformed_df = find_malformed_lines(lines, line_format)
    if quarantine:
        malformed_df = overwrite_table(malformed_df, quarantine)
    if strict and (example := malformed_df.first()):
        raise MalformedLineError(
            f"{example.file_name} has a malformed line ({example.reason}): {example.line!r}"
        )
    return parse_valid_rows(lines, line_format)


def read_ratings(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read (user_id, business_id, stars) from rating files; see ``load_files``."""
    return load_files(spark, path, RATING_LINE_FORMAT, quarantine, strict)


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status and find its first malformed line. Expects (file_name, line_no, line)."""
    status = F.col("status")
    status_by_column = {
        "n_blank": BLANK,
        "n_header": HEADER,
        "n_short": SHORT,
        "n_empty_id": EMPTY_ID,
        "n_bad_stars": BAD_NUMBER,
        "n_good": GOOD,
    }
    return (
        parse_lines(lines, RATING_LINE_FORMAT)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[
                F.count_if(status == value).alias(name)
                for name, value in status_by_column.items()
            ],
            F.min(F.when(status.isin(*MALFORMED_STATUSES), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("passes", F.col("first_bad_line").isNull())
    )
