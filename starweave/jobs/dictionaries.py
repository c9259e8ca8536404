"""Persist id dictionaries and dictionary-encoded ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.encoding import (
    DICTIONARY_SCHEMA,
    build_dictionary,
    encode_ids,
    build_new_entries,
)
from starweave.sources.tables import overwrite_table
from starweave.sources.versioned import VersionedTable


def write_dictionaries(ratings: DataFrame, output: str) -> DataFrame:
    """Overwrite ``dictionaries`` under ``output``, partitioned by ``kind`` (user or business)."""
    return overwrite_table(
        build_dictionary(ratings), f"{output}/dictionaries", partition_by=["kind"]
    )


def write_encoded_ratings(
    ratings: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``dictionaries`` and the integer-encoded ``ratings`` under ``output``. Return (ratings, dictionary)."""
    dictionary = write_dictionaries(ratings, output)
    return (
        overwrite_table(encode_ids(ratings, dictionary), f"{output}/ratings"),
        dictionary,
    )


class AppendOnlyDictionary:
    """A persisted dictionary that never reassigns an id's index, so previously encoded data stays valid."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, f"{DICTIONARY_SCHEMA}, added_in bigint", ["kind", "id"]
        )

    def extend(self, ratings: DataFrame) -> None:
        """Append the ids in ``ratings`` that are not yet in the dictionary, as a new version."""
        version = self.table.next_version()
        version_col = F.lit(version).cast("long")
        if version == 0:
            self.table.replace(
                build_dictionary(ratings).withColumn("added_in", version_col), version
            )
        else:
            self.table.upsert(
                build_new_entries(self.read(), ratings).withColumn(
                    "added_in", version_col
                ),
                version,
            )

    def read(self) -> DataFrame:
        """Return (kind, id, idx, added_in), where ``added_in`` is the zero-based version that added the id."""
        return self.table.read()
