"""Batch ingestion and incremental updates of ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.events import invalid_events, last_events
from starweave.operators.ratings import (
    PAIR_KEY,
    average_duplicates,
    filter_invalid_rows,
)
from starweave.sources.delimited import read_ratings
from starweave.sources.tables import (
    RATINGS_SCHEMA,
    RATING_EVENTS_SCHEMA,
    overwrite_table,
)
from starweave.sources.versioned import VersionedTable
from starweave.workspace import run_concurrently


def load_rating_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    tables_dir: str,
    quarantine_dir: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the typed ``train`` and ``test`` tables under ``tables_dir``.

    Malformed lines overwrite the tables of the same names under ``quarantine_dir``. Both inputs are validated first,
    so a failed strict load leaves both existing rating tables unchanged.
    """
    paths = {"train": train_path, "test": test_path}
    reads = [
        partial(read_ratings, spark, path, f"{quarantine_dir}/{split}", strict)
        for split, path in paths.items()
    ]
    writes = [
        partial(overwrite_table, df, f"{tables_dir}/{split}")
        for split, df in zip(paths, run_concurrently(spark, *reads))
    ]
    train, test = run_concurrently(spark, *writes)
    return train, test


def build_rating_table(raw_ratings: DataFrame, output: str) -> DataFrame:
    """Overwrite ``matrix`` under ``output`` with one rating per pair, and ``quarantine`` with the invalid rows."""
    matrix, _ = run_concurrently(
        raw_ratings.sparkSession,
        lambda: overwrite_table(average_duplicates(raw_ratings), f"{output}/matrix"),
        lambda: overwrite_table(
            filter_invalid_rows(raw_ratings), f"{output}/quarantine"
        ),
    )
    return matrix


class RatingStore:
    """A versioned rating matrix, updated by merging batches of rating events.

    Each pair stores its latest event, including deletes (tombstones). Merges are therefore idempotent and
    order-independent: an event that is not newer than the stored one is ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{RATINGS_SCHEMA}, in_base boolean, event_time timestamp, event_id bigint"
        )
        self.table = VersionedTable(spark, f"{path}/ratings", schema, PAIR_KEY)
        self.quarantine = VersionedTable(
            spark,
            f"{path}/quarantine",
            f"{RATING_EVENTS_SCHEMA}, reason string",
            ["event_id"],
        )

    def initialize(self, raw_ratings: DataFrame) -> None:
        """Write the base ratings as version 0. Does nothing if the store is already initialized."""
        null_event_cols = {
            "event_time": F.lit(None).cast("timestamp"),
            "event_id": F.lit(None).cast("long"),
        }
        self.table.replace(
            average_duplicates(raw_ratings).withColumns(
                {"in_base": F.lit(True), **null_event_cols}
            ),
            version=0,
        )

    def merge(self, events: DataFrame) -> None:
        """Upsert valid events as a new version. Invalid events are deduplicated by ``event_id`` and quarantined."""
        order_key = F.struct("event_time", "event_id")
        existing = self.table.read().select(
            *PAIR_KEY, "in_base", order_key.alias("applied")
        )
        # Base ratings have a null event_time, which sorts before any event.
        changes = (
            last_events(events)
            .join(existing, PAIR_KEY, "left")
            .filter(F.col("applied").isNull() | (order_key > F.col("applied")))
        )
        self.quarantine.upsert(invalid_events(events).dropDuplicates(["event_id"]))
        self.table.upsert(changes.fillna(False, ["in_base"]))

    def ratings(self, as_of: int | None = None) -> DataFrame:
        """Return (user_id, business_id, stars, origin, event_id); ``origin`` is 'kept', 'updated' or 'inserted'."""
        origin = (
            F.when(F.col("event_id").isNull(), "kept")
            .when(F.col("in_base"), "updated")
            .otherwise("inserted")
        )
        active_ratings = self.table.read(as_of).filter(F.col("stars").isNotNull())
        return active_ratings.select(
            *PAIR_KEY, "stars", origin.alias("origin"), "event_id"
        )
