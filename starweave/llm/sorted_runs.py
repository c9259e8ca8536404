"""Per-hash counts stored as LSM-style sorted runs, so appending a batch writes roughly one batch's worth of data.

A run is a Parquet table, bucketed and sorted by ``hash``. All runs share the same bucketing, so Spark can merge
and join them in a single sequential scan without shuffling them.
"""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.frames import union_all
from starweave.sources.folders import CommittableFolder

COUNTS_SCHEMA = "hash binary, count long"

# Marker folders named "<prefix><first>-<last>" record each contiguous range of batches in a run.
_BATCHES_MARKER_PREFIX = "_batches-"


@dataclass(frozen=True)
class Run:
    """A run of counts for some batches from ``first`` to ``last``. ``attempt`` stops retries from reusing a partially written folder."""

    level: int
    first: int
    last: int
    buckets: int
    attempt: str

    @property
    def name(self) -> str:
        return (
            f"run-{self.level}-{self.first}-{self.last}-{self.buckets}-{self.attempt}"
        )

    @classmethod
    def parse(cls, name: str) -> "Run":
        _, *numeric_fields, attempt = name.split("-")
        return cls(*map(int, numeric_fields), attempt)


class SortedRuns:
    """Manage the sorted runs under ``path``. Concurrent writers are not supported.

    New batches are written at level 0, and ``fan_in`` runs at one level are compacted into one run at the next. Run
    count and write amplification therefore grow logarithmically with the number of batches. Only committed runs are
    visible. ``buckets`` applies only to a new folder and defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path
        self.fan_in = fan_in
        self.live: list[Run] = []
        self._batches: dict[Run, set[int]] = {}
        for run in sorted(self._listed(), key=lambda run: (-run.level, run.first)):
            if not self.holds(run.last) and self._folder(run).is_committed():
                self.live.append(run)
                self._batches[run] = self._marked_batches(run)
        default_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = self.live[0].buckets if self.live else default_buckets

    def holds(self, batch_id: int) -> bool:
        """Return whether the given batch has already been appended."""
        return any(batch_id in self._batches[run] for run in self.live)

    @property
    def batches(self) -> set[int]:
        """The ids of all appended batches."""
        return self._batches_of(self.live)

    def append(self, counts_df: DataFrame, *batch_ids: int) -> DataFrame:
        """Write ``counts_df`` as a single run for the new ``batch_ids`` and return the stored rows.

        ``counts_df`` should be partitioned with ``bucketed``. Batches may arrive out of order.
        """
        for batch_id in batch_ids:
            if batch_id < 0 or self.holds(batch_id):
                raise ValueError(
                    f"batch {batch_id} is negative or has been added before"
                )
        new_run = self._write(counts_df, 0, set(batch_ids))
        self.live.append(new_run)
        while full_levels := [
            level
            for level, n_runs in Counter(run.level for run in self.live).items()
            if n_runs >= self.fan_in
        ]:
            to_compact = [run for run in self.live if run.level <= min(full_levels)]
            self.live[-len(to_compact) :] = [
                self._write(
                    self._merge(to_compact),
                    min(full_levels) + 1,
                    self._batches_of(to_compact),
                )
            ]
        return self._read(new_run)

    def totals(self, hashes_df: DataFrame | None = None) -> DataFrame:
        """Return (hash, count) summed over all batches, optionally filtered to the hashes in the bucketed ``hashes_df``."""
        return (
            self._merge(self.live, hashes_df)
            if self.live
            else self.spark.createDataFrame([], COUNTS_SCHEMA).limit(0)
        )

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the bucketing of the runs."""
        return df.repartition(self.buckets, "hash")

    def obsolete(self) -> list[str]:
        """Return the paths of compacted and uncommitted runs. The caller may delete them once no job is reading them."""
        return [
            self._folder(run).path for run in self._listed() if run not in self.live
        ]

    def _listed(self) -> list[Run]:
        return [
            Run.parse(name)
            for name in CommittableFolder(self.spark, self.path).children()
            if name.startswith("run-")
        ]

    def _folder(self, run: Run) -> CommittableFolder:
        return CommittableFolder(self.spark, f"{self.path}/{run.name}")

    def _marked_batches(self, run: Run) -> set[int]:
        """Read a run's batch ids from its markers. A run without markers covers its full range."""
        batch_ranges = [
            name.split("-")[1:]
            for name in self._folder(run).children()
            if name.startswith(_BATCHES_MARKER_PREFIX)
        ]
        return {
            batch_id
            for first, last in batch_ranges or [(run.first, run.last)]
            for batch_id in range(int(first), int(last) + 1)
        }

    def _batches_of(self, runs: list[Run]) -> set[int]:
        return set().union(*(self._batches[run] for run in runs))

    def _merge(self, runs: list[Run], hashes_df: DataFrame | None = None) -> DataFrame:
        # Spark 4.1 plans a union of bare bucketed scans per bucket but executes it as a concatenation, leaving equal
        # hashes in different partitions. Any row-level operator in between, such as this filter, makes it run as planned.
        scans = [self._read(run).filter(F.col("count") > 0) for run in runs]
        if hashes_df is not None:
            scans = [
                scan.join(hashes_df.select("hash").hint("merge"), "hash", "left_semi")
                for scan in scans
            ]
        return union_all(scans).groupBy("hash").agg(F.sum("count").alias("count"))

    def _write(self, counts_df: DataFrame, level: int, batch_ids: set[int]) -> Run:
        run = Run(level, min(batch_ids), max(batch_ids), self.buckets, uuid.uuid4().hex)
        with self._as_table(run) as table:
            counts_df.select("hash", "count").write.insertInto(table)
        range_starts, range_ends = (
            sorted(
                batch_id for batch_id in batch_ids if batch_id + step not in batch_ids
            )
            for step in (-1, 1)
        )
        for first, last in (
            zip(range_starts, range_ends) if len(range_starts) > 1 else ()
        ):
            CommittableFolder(
                self.spark,
                f"{self._folder(run).path}/{_BATCHES_MARKER_PREFIX}{first}-{last}",
            ).commit()
        self._folder(run).commit()
        self._batches[run] = batch_ids
        return run

    def _read(self, run: Run) -> DataFrame:
        with self._as_table(run) as table:
            return self.spark.table(table)

    @contextmanager
    def _as_table(self, run: Run) -> Iterator[str]:
        """Temporarily register the run as a table, since Spark reads bucketing metadata only from the catalog.

        The table is external, so dropping it leaves the files in place.
        """
        table = f"sorted_run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
        location = self._folder(run).uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({COUNTS_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
