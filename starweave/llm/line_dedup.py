"""Line-level deduplication: remove boilerplate lines that appear in many documents.

Texts are split on ``\\n``. A line's key is the line with surrounding ASCII whitespace trimmed and A-Z lowercased;
blank lines have no key and are always kept. Keys are counted by 128-bit hash in levelled sorted runs, so a corpus
can be ingested incrementally without rereading earlier texts. Hashes that have become common are also stored in
separate runs. These are much smaller than the full counts and are the only runs needed to strip lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.joins import ROW_KEY, wrap_rows, select_hot_keys, row_key
from starweave.llm.sorted_runs import SortedRuns
from starweave.llm.text import to_list_array, map_texts, to_struct_array
from starweave.sources.folders import CommittableFolder
from starweave.sources.tables import overwrite_table
from starweave.workspace import materialize, create_scratch_path

# Fraction of documents sampled to detect hot keys. Affects only the join strategy, never the result.
HOT_LINE_SAMPLE = 1 / 64
# Maximum number of common line hashes to broadcast. Above this, a shuffle join is used.
BROADCAST_LINES = 500_000

_THRESHOLD_MARKER_PREFIX = "min-documents-"


@dataclass(frozen=True)
class StrippedLines:
    """Documents with their common lines removed. A null or empty text counts as one empty line and is unchanged."""

    _rows: DataFrame

    def documents(self) -> DataFrame:
        """Return all input rows and columns, with ``text`` replaced by the remaining lines (empty if there are none)."""
        return self._rows.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")

    def report(self) -> DataFrame:
        """Return (doc_id, text, n_lines, n_dropped) for each input row; ``n_lines`` is the count before removal."""
        return self._rows.select("row.doc_id", "text", "n_lines", "n_dropped")


class LineIndex:
    """An index of common lines, meaning those in at least ``min_documents`` documents, stored in the folder ``path``.

    Each row is a document, so duplicate rows are counted separately, but a line repeated within a document counts
    once. A line is no longer counted once it is common, so an index rejects a ``min_documents`` higher than the
    lowest value used for any earlier ingest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fan_in: int = 4,
        buckets: int | None = None,
    ):
        markers = (
            name
            for name in CommittableFolder(spark, path).children()
            if name.startswith(_THRESHOLD_MARKER_PREFIX)
        )
        min_threshold = min(
            (int(marker.removeprefix(_THRESHOLD_MARKER_PREFIX)) for marker in markers),
            default=min_documents,
        )
        if min_threshold < min_documents:
            raise ValueError(
                f"{path} has counted lines only up to {min_threshold} documents, not {min_documents}"
            )
        self.min_documents = min_documents
        self.runs = SortedRuns(spark, path, fan_in, buckets)
        self.common_runs = SortedRuns(
            spark, f"{path}/common-{min_documents}", fan_in, self.runs.buckets
        )

    def ingest(self, docs: DataFrame, batch: int, parts: int = 1) -> StrippedLines:
        """Count the lines of ``docs`` as batch number ``batch``, then strip all lines that are now common.

        Batch numbers start at 0 and may arrive in any order. Ingestion is idempotent: a batch is never counted twice,
        so a failed job is safe to retry. If ``parts`` > 1, the documents are split into that many batches, numbered
        from ``batch``. Lines that are common after one part are then excluded from all later runs.
        """
        hashed_docs = _line_hashes(docs).withColumn(
            "part", F.pmod(F.xxhash64(*ROW_KEY), F.lit(parts))
        )
        lines = overwrite_table(
            hashed_docs, create_scratch_path(docs.sparkSession), ["part"]
        )
        CommittableFolder(
            docs.sparkSession,
            f"{self.runs.path}/{_THRESHOLD_MARKER_PREFIX}{self.min_documents}",
        ).commit()
        self._record_common()
        for part in range(parts):
            if not self.runs.holds(batch + part):
                counts = self._rare_counts(lines.filter(F.col("part") == part))
                self._record_common(among=self.runs.append(counts, batch + part))
        return self._strip(docs, lines)

    def strip(self, docs: DataFrame) -> StrippedLines:
        """Strip the common lines from ``docs`` without updating the index."""
        return self._strip(docs)

    def _counted_as_common(self, among: DataFrame | None = None) -> DataFrame:
        return self.runs.totals(among).filter(F.col("count") >= self.min_documents)

    def _record_common(self, among: DataFrame | None = None) -> None:
        """Sync the common runs with the counts. If given, ``among`` must cover all lines that may have become common."""
        if missing_batches := self.runs.batches - self.common_runs.batches:
            self.common_runs.append(self._counted_as_common(among), *missing_batches)

    def _common(self) -> DataFrame:
        """Return the common line hashes, falling back to the full counts if the common runs are stale.

        They go stale after a failure between the two writes or a threshold change; the counts are always current.
        """
        is_current = self.common_runs.batches == self.runs.batches
        return self.common_runs.totals() if is_current else self._counted_as_common()

    def _rare_counts(self, lines: DataFrame) -> DataFrame:
        """Return (hash, count) for the materialized ``lines`` that aren't common yet."""
        common = self._common().select(F.col("hash").alias("common"))
        # Referencing the count stops Spark from pushing the join below the aggregation, where hot keys would cause skew.
        is_common = (F.col("hash") == F.col("common")) & (F.col("count") > 0)
        return self.runs.bucketed(_document_counts(lines)).join(
            common.hint("merge"), is_common, "left_anti"
        )

    def _rare_entries(self, lines: DataFrame) -> DataFrame:
        """Return the row key, hash and positions of each of the materialized ``lines`` that isn't common.

        A line that is a hot key in these documents would skew the sort-merge join on its bucket, regardless of its
        count in the index. Each hot key is therefore looked up only once, and the result is broadcast.
        """

        def exclude_common(df: DataFrame) -> DataFrame:
            return self.runs.bucketed(df).join(
                self._common().hint("merge"), "hash", "left_anti"
            )

        sample_counts = _document_counts(lines.sample(HOT_LINE_SAMPLE, seed=0))
        hot_keys = materialize(
            select_hot_keys(sample_counts, "count").filter("count > 1")
        )
        entries = lines.select(*ROW_KEY, F.inline("lines"))
        cold_entries = entries.join(F.broadcast(hot_keys), "hash", "left_anti")
        return exclude_common(cold_entries).unionByName(
            entries.join(
                F.broadcast(materialize(exclude_common(hot_keys))), "hash", "left_semi"
            )
        )

    def _with_rare_places(self, docs: DataFrame, lines: DataFrame | None) -> DataFrame:
        """Return each document as the struct ``row``, with the positions of its uncommon non-blank lines in ``rare``."""
        if self._common().count() <= BROADCAST_LINES:
            return docs.select(
                F.struct("*").alias("row"),
                _uncommon_line_positions(self._common()).alias("rare"),
            )
        entries = self._rare_entries(
            materialize(_line_hashes(docs)) if lines is None else lines
        )
        rare_positions = materialize(
            entries.groupBy(ROW_KEY).agg(
                F.flatten(F.collect_set("places")).alias("rare")
            )
        )
        return wrap_rows(docs).join(rare_positions, ROW_KEY, "left")

    def _strip(self, docs: DataFrame, lines: DataFrame | None = None) -> StrippedLines:
        rows = self._with_rare_places(docs, lines)
        rows = rows.select(
            "row",
            "rare",
            F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        )
        blank_positions = F.transform(
            "lines",
            lambda line, position: F.when(~line.rlike(r"[^\x20\x09-\x0D]"), position),
        )
        kept_positions = F.sort_array(
            F.concat(F.coalesce("rare", F.array()), F.array_compact(blank_positions))
        )
        text = F.array_join(
            F.transform("places", lambda position: F.col("lines")[position]), "\n"
        )
        return StrippedLines(
            rows.withColumn("places", kept_positions).select(
                "row",
                F.when(F.col("row.text").isNotNull(), text).alias("text"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size("places")).cast("long").alias("n_dropped"),
            )
        )


def remove_common_lines(
    docs: DataFrame, min_documents: int = 10, parts: int = 3
) -> StrippedLines:
    """Remove all occurrences of lines whose key appears in at least ``min_documents`` of these documents.

    Builds a temporary index in ``parts`` batches; the result doesn't depend on the number of batches.
    """
    spark = docs.sparkSession
    return LineIndex(spark, create_scratch_path(spark), min_documents, fan_in=2).ingest(
        docs, 0, parts
    )


def _document_counts(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode("lines.hash").alias("hash")).groupBy("hash").count()


def _iter_line_hashes(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the position and key hash of each non-blank line."""
    for position, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            yield position, xxhash.xxh3_128_digest(key)


def _uncommon_line_positions(common: DataFrame) -> Column:
    """Return the positions of the non-blank ``text`` lines not in ``common``, which must be small enough to broadcast."""
    broadcast_hashes = common.sparkSession.sparkContext.broadcast(
        frozenset(common.select("hash").toArrow()["hash"].to_pylist())
    )

    def find_positions(texts: list[bytes]) -> pa.ListArray:
        common_hashes = broadcast_hashes.value
        positions = [
            [
                position
                for position, digest in _iter_line_hashes(text)
                if digest not in common_hashes
            ]
            for text in texts
        ]
        return pa.array(positions, pa.list_(pa.int32()))

    return map_texts(F.col("text"), find_positions, "array<int>")


def _line_hashes(docs: DataFrame) -> DataFrame:
    """Return each document's row key and a ``lines`` array of its distinct line hashes with their positions."""

    def hash_lines(texts: list[bytes]) -> pa.ListArray:
        text_indices, hashes, positions = [], [], []
        for text_index, text in enumerate(texts):
            positions_by_hash: dict[bytes, list[int]] = {}
            for position, digest in _iter_line_hashes(text):
                positions_by_hash.setdefault(digest, []).append(position)
            text_indices += [text_index] * len(positions_by_hash)
            hashes += positions_by_hash
            positions += positions_by_hash.values()
        entries = to_struct_array(
            hash=pa.array(hashes, pa.binary()),
            places=pa.array(positions, pa.list_(pa.int32())),
        )
        return to_list_array(entries, np.array(text_indices), len(texts))

    lines = map_texts(
        F.col("text"), hash_lines, "array<struct<hash: binary, places: array<int>>>"
    )
    return docs.select(*row_key(), lines.alias("lines"))
