"""Index of benchmark windows, deduplicated so that text shared by many items is searched for only once.

An item's *frame* is the set of windows it shares with many other items, such as an instruction or a question
template. Items with the same frame are its *members*. A text that contains none of a member's item-specific windows
matches that member exactly as it matches the frame, so a single alignment covers all such members.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.joins import skew_aware_join
from starweave.operators.ranking import with_position
from starweave.workspace import materialize

# Windows that occur more often than this in the benchmark go into frames. Affects performance only, not results.
SHARED_WINDOW_THRESHOLD = 32
# Broadcast the index tables for benchmarks with up to this many windows; larger ones use a shuffle join.
MAX_BROADCAST_WINDOWS = 500_000


@dataclass(frozen=True)
class FramedIndex:
    """Benchmark windows grouped into frames and members.

    ``windows``: (hash, item_size, item_place, item_slots, frame, member), where member is null for frame windows.
    ``members``: (frame, member, n_members, item_id, n_tokens), numbered from 0 within each frame in item id order.
    """

    windows: DataFrame
    members: DataFrame

    @classmethod
    def fold(cls, windows: DataFrame, n_windows: int, group_key: Column) -> Self:
        """Build the index from ``n_windows`` materialized rows of (item, item_id, n_tokens, hash, size, place, slots).

        Items share a frame only if they also have the same ``group_key``, an expression over ``n_tokens``.
        """
        shared_hashes = materialize(
            windows.groupBy("hash")
            .count()
            .filter(F.col("count") > SHARED_WINDOW_THRESHOLD)
        )
        window = F.struct("place", "hash", "size", "slots")
        is_shared = F.col("count").isNotNull()
        items = (
            skew_aware_join(windows, shared_hashes, "hash", "count", "left")
            .groupBy("item", "item_id", "n_tokens")
            .agg(
                F.sort_array(F.collect_list(F.when(is_shared, window))).alias("shared"),
                F.collect_list(F.when(~is_shared, window)).alias("own"),
                F.coalesce(F.min(F.when(is_shared, F.col("place"))), F.lit(0)).alias(
                    "origin"
                ),
            )
        )
        rebased = {
            name: F.transform(name, lambda w: rebase_window(w, F.col("origin")))
            for name in ("shared", "own")
        }
        items = materialize(
            items.withColumns(rebased).withColumn(
                "frame", F.xxhash64("shared", group_key)
            )
        )

        order_by = ["item_id", F.desc("n_tokens"), "item"]
        ranked = with_position(
            items.select("frame", "item", "item_id", "n_tokens"), ["frame"], order_by
        )
        sizes = items.groupBy("frame").agg(F.count("*").alias("n_members"))
        members = materialize(
            skew_aware_join(
                ranked.withColumnRenamed("position", "member"),
                sizes,
                "frame",
                "n_members",
            )
        )

        items = items.join(members.select("item", "member"), "item")
        deduped = items.select("frame", "member", F.inline("own")).unionByName(
            items.filter("member = 0").select("frame", F.inline("shared")),
            allowMissingColumns=True,
        )
        deduped = deduped.withColumnsRenamed(
            {name: f"item_{name}" for name in ("size", "place", "slots")}
        )
        tables = materialize(deduped), members
        return cls(
            *(
                map(F.broadcast, tables)
                if n_windows <= MAX_BROADCAST_WINDOWS
                else tables
            )
        )

    def hits(self, candidates: DataFrame) -> DataFrame:
        """Join candidate windows (excerpt, hash, size, ...) to the frame and member windows on ``hash``.

        A member inherits its frame's hits only for excerpts that also contain one of its item-specific windows.
        """
        hits = candidates.join(self.windows, "hash")
        hit_members = (
            hits.filter("member IS NOT NULL")
            .select("excerpt", "frame", "member")
            .distinct()
        )
        inherited = hit_members.join(
            hits.filter("member IS NULL").drop("member").hint("merge"),
            ["excerpt", "frame"],
        )
        return hits.unionByName(inherited)

    def items(self, matches: DataFrame) -> DataFrame:
        """Resolve (excerpt, frame, member, match) rows, one per combination in ``hits``, to benchmark items.

        Returns (excerpt, item_id, n_tokens, n_items) and the fields of ``match``. A frame-level match represents the
        ``n_items`` members that have no match of their own, and takes the id of the first of them.
        """
        is_frame_match = F.col("member").isNull()
        frames = matches.groupBy("excerpt", "frame").agg(
            F.collect_list(F.struct("member", "match")).alias("matches"),
            F.collect_list("member").alias("met"),
        )
        n_matched = F.size("met").cast("long")
        first_unmatched = F.array_min(
            F.array_except(F.sequence(F.lit(0), n_matched), "met")
        )
        frames = frames.withColumns(
            {"n_met": n_matched, "first_unmet": first_unmatched}
        )
        exploded = frames.select(
            "excerpt", "frame", "n_met", "first_unmet", F.inline("matches")
        )
        resolved = exploded.withColumns(
            {"of_frame": is_frame_match, "member": F.coalesce("member", "first_unmet")}
        )
        n_items = F.when(
            F.col("of_frame"), F.col("n_members") - F.col("n_met")
        ).otherwise(1)
        return resolved.join(self.members, ["frame", "member"]).select(
            "excerpt", "item_id", "n_tokens", n_items.alias("n_items"), "match.*"
        )


def rebase_window(window: Column, origin: Column) -> Column:
    """Return a window's (hash, size, place, slots), with all positions relative to ``origin``."""
    return F.struct(
        window["hash"].alias("hash"),
        window["size"].alias("size"),
        (window["place"] - origin).alias("place"),
        F.transform(window["slots"], lambda slot: slot - origin).alias("slots"),
    )
