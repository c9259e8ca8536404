"""Archive raw text files as a table of (file_name, line_no, line), and restore them to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.ranking import with_position
from starweave.sources.delimited import DELIVERY
from starweave.sources.tables import read_table
from starweave.workspace import materialize, create_scratch_path


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` with 1-based line numbers. Large files are still read in parallel."""
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered_lines = with_position(
        materialize(lines), ["file_name"], ["block_start", "read_order"]
    )
    return numbered_lines.select(
        "file_name", (F.col("position") + 1).alias("line_no"), "line"
    )


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines as text to a new directory, partitioned by source file with one part file per task."""
    keyed_lines = lines.select(
        F.url_encode("file_name").alias(DELIVERY), "line_no", "line"
    )
    keyed_lines.sortWithinPartitions(DELIVERY, "line_no").drop(
        "line_no"
    ).write.partitionBy(DELIVERY).text(output_dir)


def restore_archive_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore an archive table from ``data_dir`` to a scratch directory and return its path."""
    scratch_dir = create_scratch_path(spark)
    restore_files(read_table(spark, data_dir, table_name), scratch_dir)
    return scratch_dir
