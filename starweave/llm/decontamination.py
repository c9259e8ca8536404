"""Detect benchmark items in documents, including copies whose numbers, names or units were changed.

Windows of canonical tokens (see ``templates``) are hashed on both sides and joined on the hash. Windows that put
an item at the same offset in a document form an alignment. An alignment is accepted if its slot substitutions are
consistent: equal values map to equal values, and distinct values stay distinct.

A bounded-size Bloom filter of the benchmark windows drops nearly all non-matching windows before the join, with no
false negatives. The windows that pass form a document's *excerpt*. Excerpts are deduplicated before alignment, so
a passage quoted by a third of the corpus is aligned only once, regardless of the surrounding text or the values
substituted into its slots. Text shared by many items is deduplicated in a similar way (see ``frames``).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.frames import FramedIndex, rebase_window
from starweave.llm.joins import ROW_KEY, skew_aware_join, row_key, anti_join_by_row_key
from starweave.llm.templates import Templates
from starweave.llm.text import to_list_array, map_texts, to_struct_array
from starweave.operators.skew import repartition_full_width
from starweave.workspace import materialize

_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = _MAX_VOCABULARY_BITS = 1 << 29
_FILTER_SHIFTS = (0, 11, 23, 35)
_WINDOWS_SCHEMA = (
    "struct<n_tokens: long, windows: array<struct<"
    "hash: long, place: long, size: long, width: long, start: long, end: long, slots: array<long>>>>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Search documents for the items in ``benchmark`` (item_id, text), using windows of ``window`` tokens.

    A document contains an item if consistent windows cover at least ``min_tokens`` of the item's tokens, or at least
    the fraction ``min_coverage`` of them. ``min_consistency`` is the fraction of an alignment's substitutions that
    must be one-to-one; it tolerates values that are equal by chance. Windows that match verbatim always count.

    A window with fewer than ``min_literals`` literal (non-slot) tokens is extended until it has that many. An item
    with fewer literals in total only matches verbatim.

    An item shorter than a window must match in full. An item with fewer than ``min_literals`` tokens would match by
    chance, so it only counts verbatim and as a standalone line or sentence. Items with no tokens, including null and
    empty ones, never match. Duplicate items are counted once, under their smallest id.
    """

    benchmark: DataFrame
    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.5
    min_consistency: float = 0.8

    def report(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, contaminated, n_items) and the best match for each document, scanning its full text.

        The best match has the most ``matched_tokens``, with ties broken by the smallest ``item_id``. ``coverage`` is
        the fraction of the item matched, ``reparameterized`` indicates whether a slot value changed, and ``start``
        and ``end`` are the match's zero-based code point offsets. All are null for a clean document. Null and empty
        texts are clean, as is every document if the benchmark is empty. Duplicate rows each get their own result.
        """
        best = F.col("best")
        return self._search(docs).select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            *(
                best[name].alias(name)
                for name in ("item_id", "matched_tokens", "coverage", "reparameterized")
            ),
            F.get("start", best["first"]).alias("start"),
            F.get("end", best["last"]).alias("end"),
        )

    def remove_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the documents that contain no benchmark item, preserving all columns."""
        return anti_join_by_row_key(docs, self._search(docs).filter("n_items > 0"))

    def _search(self, docs: DataFrame) -> DataFrame:
        """Return each document's row key, id, window ``start`` and ``end`` offsets, ``n_items`` and ``best`` match."""
        item_windows = self._item_windows()
        window = self.window
        min_literals = self.min_literals
        counts = dict(item_windows.groupBy("width").count().collect())
        sizes = sorted(counts) or [window]
        n_windows = sum(counts.values())
        bloom = _BloomFilter(item_windows, n_windows, _MAX_FILTER_BITS)
        vocabulary = self._vocabulary()
        # An item's length only affects the result if fewer than ``min_tokens`` tokens can reach ``min_coverage``.
        short_item_length = F.when(
            F.col("n_tokens") * self.min_coverage <= self.min_tokens, F.col("n_tokens")
        )
        index = FramedIndex.fold(
            item_windows, n_windows, short_item_length.otherwise(0)
        )

        def extract_candidate_windows(texts: list[bytes]) -> pa.StructArray:
            tokens = Templates(texts, vocabulary.may_hold)
            return _extract_windows(
                tokens,
                sizes,
                window,
                min_literals,
                lambda hashes, *_: bloom.may_hold(hashes),
            )

        windows = map_texts(F.col("text"), extract_candidate_windows, _WINDOWS_SCHEMA)[
            "windows"
        ]
        scanned = docs.select(*row_key(), "doc_id", windows.alias("windows"))
        excerpt = _relative_windows(F.col("windows"))
        hashed = materialize(
            scanned.withColumn(
                "excerpt", F.when(F.size("windows") > 0, F.xxhash64(excerpt))
            )
        )
        by_excerpt = hashed.filter("excerpt IS NOT NULL").groupBy("excerpt")
        excerpts = materialize(
            by_excerpt.agg(
                F.first("windows").alias("windows"), F.count("*").alias("n_documents")
            )
        )

        candidates = repartition_full_width(excerpts, "excerpt").select(
            "excerpt", F.inline(excerpt)
        )
        best_matches = self._best(index.items(self._matches(index.hits(candidates))))
        excerpt_results = materialize(
            excerpts.drop("windows").join(best_matches, "excerpt", "left")
        )

        rows = hashed.select(
            *ROW_KEY, "doc_id", "excerpt", "windows.start", "windows.end"
        )
        doc_results = skew_aware_join(
            rows.filter("excerpt IS NOT NULL"),
            excerpt_results,
            "excerpt",
            "n_documents",
        )
        return doc_results.unionByName(
            rows.filter("excerpt IS NULL"), allowMissingColumns=True
        )

    def _item_windows(self) -> DataFrame:
        window = self.window
        min_literals = self.min_literals

        def extract_item_windows(texts: list[bytes]) -> pa.StructArray:
            tokens = Templates(texts)

            def is_widest(
                _, size: int, starts: np.ndarray, is_template: np.ndarray
            ) -> np.ndarray:
                text_ids = tokens.text[starts]
                return (
                    np.minimum(
                        np.where(
                            is_template, tokens.sizes[text_ids], tokens.words[text_ids]
                        ),
                        window,
                    )
                    == size
                )

            return _extract_windows(
                tokens, range(1, window + 1), window, min_literals, is_widest
            )

        items = self.benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
        scanned = items.select(
            F.xxhash64("text").alias("item"),
            "item_id",
            map_texts(F.col("text"), extract_item_windows, _WINDOWS_SCHEMA).alias(
                "scan"
            ),
        )
        windows = scanned.select(
            "item", "item_id", "scan.n_tokens", F.inline("scan.windows")
        )
        return materialize(windows.drop("start", "end"))

    def _vocabulary(self) -> "_BloomFilter":
        """Build a Bloom filter of the items' literal (non-slot) words. False positives are about one in millions."""

        def hash_literals(texts: list[bytes]) -> pa.ListArray:
            tokens = Templates(texts)
            return to_list_array(tokens.literal.view(np.int64), tokens.text, len(texts))

        hashes = self.benchmark.select(
            map_texts(F.col("text"), hash_literals, "array<long>").alias("hashes")
        )
        distinct_hashes = materialize(
            hashes.select(F.explode("hashes").alias("hash")).distinct()
        )
        return _BloomFilter(
            distinct_hashes, distinct_hashes.count(), _MAX_VOCABULARY_BITS
        )

    def _matches(self, hits: DataFrame) -> DataFrame:
        """Aggregate hits into (excerpt, frame, member, match), with each match's ``first`` and ``last`` window index.

        Group size is bounded by one item's window count, no matter how often a document repeats those windows.
        """

        def aggregate_spans(condition: Column) -> Column:
            position = F.col("item_place")
            size = F.col("item_size")
            window_index = F.col("number")
            spans = F.collect_set(
                F.when(
                    condition,
                    F.struct(
                        position.alias("first"), (position + size - 1).alias("last")
                    ),
                )
            )
            tokens = F.flatten(
                F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
            )
            # Windows vary in size, so the last one to start is not necessarily the last one to end.
            window_end = F.struct(
                (F.col("place") + F.col("size")).alias("end"), window_index
            )
            return F.struct(
                F.array_distinct(tokens).alias("tokens"),
                F.min(F.when(condition, window_index)).alias("first"),
                F.max(F.when(condition, window_end)).alias("last"),
            )

        match_keys = ["excerpt", "frame", "member"]
        alignments = hits.groupBy(
            *match_keys, F.col("place") - F.col("item_place")
        ).agg(
            F.array_distinct(
                F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
            ).alias("renamings"),
            aggregate_spans(F.size("slots") == 0).alias("verbatim"),
            aggregate_spans(F.lit(True)).alias("whole"),
        )
        item_slots = F.col("renamings.item_slots")
        doc_slots = F.col("renamings.slots")
        n_one_to_one = F.least(
            F.size(F.array_distinct(item_slots)), F.size(F.array_distinct(doc_slots))
        )
        is_consistent = n_one_to_one >= self.min_consistency * F.size("renamings")
        match = F.struct(
            F.size(F.collect_set("token")).cast("long").alias("matched_tokens"),
            F.max("renamed").alias("reparameterized"),
            F.min("first").alias("first"),
            F.max("last")["number"].alias("last"),
        )
        return (
            alignments.withColumn(
                "counted",
                F.when(is_consistent, F.col("whole")).otherwise(F.col("verbatim")),
            )
            .withColumn("renamed", F.size("counted.tokens") > F.size("verbatim.tokens"))
            .select(*match_keys, "renamed", "counted.*")
            .withColumn("token", F.explode_outer("tokens"))
            .groupBy(match_keys)
            .agg(match.alias("match"))
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        """Return (excerpt, n_items, best) over the matches that meet the token or coverage threshold."""
        n_matched = F.col("matched_tokens")
        coverage = F.col("coverage")
        accepted = matches.withColumn("coverage", n_matched / F.col("n_tokens")).filter(
            (n_matched > 0)
            & ((n_matched >= self.min_tokens) | (coverage >= self.min_coverage))
        )
        match_columns = [
            "item_id",
            "matched_tokens",
            "coverage",
            "reparameterized",
            "first",
            "last",
        ]
        best = F.min(F.struct((-n_matched).alias("rank"), *match_columns))
        return accepted.groupBy("excerpt").agg(
            F.sum("n_items").alias("n_items"), best.alias("best")
        )


def _relative_windows(windows: Column) -> Column:
    """Number a document's windows and rebase them on the first one, dropping all absolute positions."""
    origin = F.get(windows, 0)["place"]
    return F.transform(
        windows,
        lambda window, index: rebase_window(window, origin).withField("number", index),
    )


class _BloomFilter:
    """Bloom filter over a ``hash`` column, built in Spark. Each hash sets four bits, indexed by different slices."""

    def __init__(self, df: DataFrame, n_rows: int, max_bits: int):
        n_bits = min(
            1 << (_FILTER_BITS_PER_WINDOW * max(n_rows, 1)).bit_length(), max_bits
        )
        bit_indices = F.array(
            *(
                F.shiftright("hash", shift).bitwiseAND(n_bits - 1)
                for shift in _FILTER_SHIFTS
            )
        )
        bits = df.select(F.explode(bit_indices).alias("bit"))
        words = (
            bits.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .toArrow()
        )
        self._words = np.zeros(n_bits // 64, np.int64)
        self._words[words[0].to_numpy()] = words[1].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        mask = self._is_set(hashes)
        for shift in _FILTER_SHIFTS[1:]:
            mask[mask] = self._is_set(hashes[mask] >> shift)
        return mask

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return (
            self._words[(bits >> 6) & (len(self._words) - 1)] >> (bits & 63) & 1
        ).astype(bool)


def _extract_windows(
    tokens: Templates,
    sizes: Iterable[int],
    window: int,
    min_literals: int,
    predicate: Callable,
) -> pa.StructArray:
    """Return each text's windows that satisfy ``predicate(hashes, size, starts, is_template)``, in text order.

    Consistency depends only on which slots are equal, so instead of values, ``slots`` stores the position of the
    first slot with the same value in these windows. Sizes below ``window`` represent whole items and are never
    extended. ``width`` is a window's nominal size, and ``size`` is the number of tokens it actually covers.
    """
    chunks, window_starts = [], []
    for size in sizes:
        starts, lengths, hashes, is_template = tokens.windows(
            size, min_literals, extend=size == window
        )
        selected = np.flatnonzero(predicate(hashes, size, starts, is_template))
        starts = starts[selected]
        lengths = lengths[selected]
        window_ids = np.repeat(np.arange(len(starts)), lengths)
        token_indices = (
            np.arange(len(window_ids))
            + (starts + lengths - np.cumsum(lengths))[window_ids]
        )
        is_slot = (tokens.slot[token_indices] != 0) & is_template[selected][window_ids]
        window_ids = window_ids[is_slot]
        slot_indices = token_indices[is_slot]
        slot_keys = tokens.slot[slot_indices] + tokens.text[slot_indices].astype(
            np.uint64
        )
        _, first_indices, inverse = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        window_starts.append(starts)
        chunks.append(
            to_struct_array(
                hash=hashes[selected],
                place=tokens.place[starts],
                size=lengths,
                width=np.full(len(starts), size),
                start=tokens.start[starts],
                end=tokens.end[starts + lengths - 1],
                slots=to_list_array(
                    tokens.place[slot_indices[first_indices]][inverse],
                    window_ids,
                    len(starts),
                ),
            )
        )
    window_starts = np.concatenate(window_starts)
    order = np.argsort(window_starts, kind="stable")
    windows = to_list_array(
        pa.concat_arrays(chunks).take(order),
        tokens.text[window_starts[order]],
        len(tokens.sizes),
    )
    return to_struct_array(n_tokens=tokens.sizes, windows=windows)
