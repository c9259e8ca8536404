"""Exact branch-and-bound top-k search over the holders of a hot token, i.e. the entities that have it.

The holders of each ``via`` token are partitioned by code into *tiers*, each three times as large as all earlier tiers
combined. Within a tier they are sorted by their profile's tokens and then by its direction, and split into *blocks*.
Blocks and groups of adjacent blocks are summarized by *bounding boxes*: the range of their values for each token.

A *query* is a profile for which the top ``depth`` holders are requested. Tiers are searched in order, and the ranking
score (``grade``) of the worst holder in the current top ``depth`` is the query's *floor*. A block is only scored if its
upper bound exceeds the floor. Ties go to smaller codes, so matching the floor is not enough, and a query terminates
early once its floor is the maximum possible score.

Scoring a block returns *runs* of consecutively ranked holders. Runs are long where only sums are needed. Their counts
show which runs may contain the cutoff, and only those few are expanded into individual holders.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.block_scoring import PRESENCE, RUNS_SCHEMA
from starweave.operators.frames import union_all
from starweave.operators.measures import SimilarityMeasure
from starweave.operators.ranking import top_k, with_position
from starweave.operators.skew import assign_slice, repartition_full_width, tiled_join
from starweave.workspace import IterationCheckpoint, materialize, scratch_scope

QUERY_KEY = ["via", "query"]
BLOCK_KEY = ["via", "tier", "block"]

# These constants only affect performance. The number of holders searched grows by this factor with each tier.
TIER_GROWTH = 4
# Number of children per node in the bounding box tree.
FAN_OUT = 16
# A block's queries are split across tasks so that each task reads and emits about this many values.
BAND_LOAD = 200_000

# A profile's sort key uses at most _AXES of its most common tokens, excluding any that are more than
# _RAREST_AXIS times rarer than the first.
_AXES, _RAREST_AXIS = 16, 8
_DIRECTION_BITS = 40

_HOLDER_KEY = ["via", "entity_2"]


@dataclass(frozen=True)
class SearchResults:
    """Search results for each query.

    places: (via, query, position, entity_2, via_value, similarity) for 0-based positions from ``head`` onward
    heads: (via, query, n, total, weight, last) aggregated over the earlier positions, where ``last`` is the
        ``holder_sort_key`` of the lowest-ranked holder
    """

    places: DataFrame
    heads: DataFrame


def holder_sort_key(grade: Column, entity: str = "entity_2") -> Column:
    """Return a sort key that orders holders best first: by descending score, then by ascending code."""
    return F.struct((0 - grade).alias("behind"), F.col(entity).alias("entity"))


def build_queries(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate (via, query, token, value) entries into one row per query, retaining ``extra_cols``."""
    vector = F.sort_array(F.collect_list(F.struct("token", "value")))
    return entries.groupBy(*QUERY_KEY, *extra_cols).agg(
        vector["token"].alias("tokens"),
        vector["value"].alias("values"),
        _l2_norm().alias("length"),
    )


@dataclass(frozen=True)
class ProfileIndex:
    """A tiered bounding box index over holder profiles.

    entries: (via, tier, block, entity_2, token, value)
    boxes: (via, tier, level, parent, block, token) plus the ranges described in ``operators.measures``; level 0 is a block
    """

    measure: SimilarityMeasure
    block_size: int
    tier_starts: list[int]
    entries: DataFrame
    boxes: DataFrame | None

    @classmethod
    def build(
        cls,
        holders: DataFrame,
        profiles: DataFrame,
        measure: SimilarityMeasure,
        block_size: int,
        max_holders: int,
    ) -> Self:
        """Index ``holders`` (via, via_size, entity_2, via_value), given at most ``max_holders`` per token.

        ``profiles`` (via, entity_2, token, value, token_size) contains their entries. A holder may have no entries.
        """
        tier_starts = [0]
        while (start := max(block_size, tier_starts[-1] * TIER_GROWTH)) < max_holders:
            tier_starts.append(start)
        presence = holders.selectExpr(
            *_HOLDER_KEY, f"{PRESENCE}L AS token", "via_value AS value"
        )
        if len(tier_starts) == 1:
            entries = (
                profiles.select(presence.columns)
                .union(presence)
                .withColumns(_first_block_columns())
            )
            return cls(measure, block_size, tier_starts, materialize(entries), None)

        profiles = materialize(profiles)
        scale = (
            F.coalesce(F.try_divide(F.lit(1), "length"), F.lit(0.0))
            if measure.by_direction
            else F.lit(1.0)
        )
        assignments = _assign_blocks(holders, profiles, scale, tier_starts, block_size)
        entries = materialize(
            profiles.select(presence.columns)
            .union(presence)
            .join(assignments, _HOLDER_KEY)
        )
        boxes = _build_bounding_boxes(
            entries.withColumn("value", F.col("value") * scale), tier_starts, block_size
        )
        return cls(
            measure,
            block_size,
            tier_starts,
            entries.select(*BLOCK_KEY, *presence.columns[1:]),
            materialize(boxes),
        )

    def search(self, queries: DataFrame) -> SearchResults:
        """Find the top ``depth`` holders for each query.

        ``queries`` is the output of ``build_queries`` with ``via_size``, ``depth`` and ``head`` columns. The first
        ``head`` results are only returned in aggregate.
        """
        head = F.col("head")
        spans_blocks = F.col("via_size") > self.block_size
        search_cols = {
            "summed": head,
            "wanted": F.col("depth"),
            # The head's cutoff within a block is only known in advance when there is a single block.
            "head": F.when(spans_blocks, 0).otherwise(head),
            "stride": F.when(
                spans_blocks & (head > 0), F.ceil(F.sqrt(head) / 2)
            ).otherwise(1),
            "floor": F.lit(-math.inf),
        }
        queries = active_queries = materialize(queries.withColumns(search_cols))
        completed_runs = []
        runs = materialize(
            self._visit(queries.withColumns(_first_block_columns()))
        ).withColumn("through", F.col("place"))
        for tier, start in list(enumerate(self.tier_starts))[1:]:
            active_queries = _with_score_floors(
                active_queries.filter(F.col("via_size") > start), runs
            )
            active_queries = materialize(
                active_queries.filter(F.col("floor") < self.measure.highest)
            )
            if active_queries.isEmpty():
                break
            completed_runs.append(runs.join(active_queries, QUERY_KEY, "left_anti"))
            checkpoint = IterationCheckpoint()
            with scratch_scope():
                new_runs = self._visit(self._promising_blocks(active_queries, tier))
                runs = checkpoint.replace(
                    _prune_runs_to_depth(
                        union_all(
                            [
                                runs.join(active_queries, QUERY_KEY, "left_semi"),
                                new_runs,
                            ]
                        )
                    )
                )
        runs = union_all([*completed_runs, runs])
        if (
            self.boxes is not None
            and not (strided_queries := queries.filter("stride > 1")).isEmpty()
        ):
            runs = materialize(
                _prune_runs_to_depth(self._look_into_cut(runs, strided_queries))
            )
        return _build_search_results(runs)

    def _promising_blocks(self, queries: DataFrame, tier: int) -> DataFrame:
        """Return one row per query and block of ``tier`` whose upper bound exceeds the query's floor.

        Traverses the bounding box tree from the top down. ``queries`` should be materialized.
        """
        frontier = queries.withColumn("block", F.lit(0).cast("long"))
        # While a holder with no shared tokens could qualify, match every box through the PRESENCE token they all have.
        wildcard = F.when(
            F.col("floor") < self.measure.unrelated, F.lit([PRESENCE])
        ).otherwise(F.array())
        value = F.get("values", F.col("place"))
        value = F.coalesce(
            F.try_divide(value, "length") if self.measure.by_direction else value,
            F.lit(0.0),
        )
        for level in reversed(
            range(_tree_height(self.tier_starts[tier], self.block_size))
        ):
            probes = frontier.select(
                "*", F.posexplode(F.concat("tokens", wildcard)).alias("place", "token")
            ).select(
                F.struct("via", F.col("block").alias("parent"), "token").alias(
                    "branch"
                ),
                *QUERY_KEY,
                "floor",
                "length",
                value.alias("value"),
                (F.col("place") + 1).alias("nth"),
            )
            boxes = self.boxes.filter(
                (F.col("tier") == tier) & (F.col("level") == level)
            )
            boxes = boxes.withColumn("branch", F.struct("via", "parent", "token")).drop(
                "via"
            )
            sides = [
                side.withColumn("n_boxes", F.lit(FAN_OUT)) for side in (probes, boxes)
            ]
            grouped = tiled_join(*sides, "branch", "n_boxes", "block", "query").groupBy(
                *QUERY_KEY, "floor", "block"
            )
            candidates = grouped.agg(self.measure.bound.alias("bound")).filter(
                "bound > floor"
            )
            frontier = materialize(candidates.select(*QUERY_KEY, "block")).join(
                queries, QUERY_KEY
            )
        return frontier.withColumn("tier", F.lit(tier))

    def _visit(self, query_blocks: DataFrame) -> DataFrame:
        """Score queries against their blocks. A hot block's queries are salted by ``band``, and the block is replicated."""
        output_size = F.least(F.expr("depth - head"), F.lit(self.block_size)) / F.col(
            "stride"
        )
        loads = query_blocks.groupBy(BLOCK_KEY).agg(
            F.sum(F.size("tokens") + output_size + self.block_size // 32).alias("load")
        )
        salted = query_blocks.join(
            loads.filter(F.col("load") > BAND_LOAD), BLOCK_KEY, "left"
        )
        salted = materialize(
            salted.withColumn("band", assign_slice("query", "load", BAND_LOAD))
        )
        salted_key = [*BLOCK_KEY, "band"]
        query_tokens = F.array_append(
            F.array_distinct(F.flatten(F.collect_set("tokens"))),
            F.lit(PRESENCE).cast("long"),
        )
        replicas = (
            salted.groupBy(salted_key)
            .agg(F.explode(query_tokens).alias("token"))
            .hint("merge")
        )
        replicas = self.entries.join(replicas, [*BLOCK_KEY, "token"]).select(
            *salted_key, "entity_2", "token", "value"
        )
        left, right = (
            repartition_full_width(side.toDF(*side.columns), *salted_key).groupBy(
                salted_key
            )
            for side in (salted, replicas)
        )
        scorer = self.measure.scorer
        return left.cogroup(right).applyInArrow(
            lambda queries, block: scorer.runs(queries, block), RUNS_SCHEMA
        )

    def _look_into_cut(self, runs: DataFrame, queries: DataFrame) -> DataFrame:
        """Expand these queries' long runs into individual holders, unless a run is guaranteed to be within the head.

        In each other block, at most part of one run can rank ahead of a run's last holder without being counted.
        """
        n_blocks = F.count_if(F.col("place") == F.col("n")).over(
            Window.partitionBy(QUERY_KEY)
        )
        may_exceed_head = F.col("through") + (n_blocks - 1) * (
            F.col("stride") - 1
        ) > F.col("summed")
        flagged = runs.join(queries.select(*QUERY_KEY, "stride"), QUERY_KEY, "left")
        flagged = materialize(
            flagged.select(
                *runs.columns,
                F.coalesce(may_exceed_head, F.lit(False)).alias("is_open"),
            )
        )
        boundary_runs = flagged.filter("is_open").groupBy(*BLOCK_KEY, "query")
        rescans = boundary_runs.agg(
            F.min(F.expr("place - n")).alias("head"), F.max("place").alias("depth")
        )
        rescans = rescans.join(queries.drop("head", "depth"), QUERY_KEY).withColumn(
            "stride", F.lit(1)
        )
        return union_all(
            [
                flagged.join(rescans, [*BLOCK_KEY, "query"], "left_anti").drop(
                    "is_open"
                ),
                self._visit(rescans),
            ]
        )


def _first_block_columns() -> dict[str, Column]:
    return {"tier": F.lit(0), "block": F.lit(0).cast("long")}


def _l2_norm() -> Column:
    return F.sqrt(F.sum(F.col("value") ** 2))


def _tree_height(tier_start: int, block_size: int) -> int:
    """Return the number of levels a tier needs for its top level to have at most ``FAN_OUT`` boxes."""
    n_blocks = (TIER_GROWTH - 1) * tier_start // block_size
    height = 1
    while FAN_OUT**height < n_blocks:
        height += 1
    return height


def _assign_blocks(
    holders: DataFrame,
    profiles: DataFrame,
    scale: Column,
    tier_starts: list[int],
    block_size: int,
) -> DataFrame:
    """Return (via, entity_2, tier, tier_size, block, length, n_tokens) for every holder."""
    sizes = profiles.groupBy(_HOLDER_KEY).agg(
        _l2_norm().alias("length"), F.count("*").alias("n_tokens")
    )
    top_tokens = top_k(
        profiles, _HOLDER_KEY, [F.desc("token_size"), "token"], _AXES
    ).groupBy(_HOLDER_KEY)
    top_tokens = top_tokens.agg(
        F.sort_array(
            F.collect_list(F.struct("rank", "token_size", "token", "value"))
        ).alias("axes")
    )
    axes = F.filter(
        "axes",
        lambda axis: axis["token_size"] * _RAREST_AXIS
        >= F.col("axes")[0]["token_size"],
    )
    sort_keys = sizes.join(top_tokens.withColumn("axes", axes), _HOLDER_KEY).withColumn(
        "cells", _quantize_axes(scale)
    )
    sort_keys = sort_keys.select(
        *sizes.columns,
        F.col("axes.token").alias("axes"),
        _space_filling_curve_key().alias("direction"),
    )

    tier = (
        F.size(F.filter(F.lit(tier_starts), lambda start: start <= F.col("position")))
        - 1
    )
    start = F.lit(tier_starts).cast("array<long>")[F.col("tier")]
    tier_size = (
        F.least("via_size", F.greatest(start * TIER_GROWTH, F.lit(block_size))) - start
    )
    tiered = with_position(
        holders.select(*_HOLDER_KEY, "via_size"), ["via"], ["entity_2"]
    ).withColumn("tier", tier)
    tiered = tiered.select(*_HOLDER_KEY, "tier", tier_size.alias("tier_size")).join(
        sort_keys, _HOLDER_KEY, "left"
    )
    ordered = with_position(tiered, ["via", "tier"], ["axes", "direction", "entity_2"])
    return ordered.withColumn("block", F.expr(f"position div {block_size}")).drop(
        "axes", "direction", "position"
    )


def _quantize_axes(scale: Column) -> Column:
    """Quantize the ``axes`` values to ``_DIRECTION_BITS``-bit integers, with the finest resolution around 0."""

    def quantize(value: Column) -> Column:
        return F.floor(
            (F.atan(3 * value * scale) / math.pi + 0.5) * ((1 << _DIRECTION_BITS) - 1)
        )

    return F.transform("axes.value", quantize)


def _space_filling_curve_key() -> Column:
    """Return a sort key that keeps similar directions together: the interleaved bits of ``cells``, read as Gray code."""
    n_axes = F.size("cells")

    def append_bit(acc: Column, step: Column) -> Column:
        bit = F.getbit(
            F.col("cells")[step % n_axes],
            _DIRECTION_BITS - 1 - (step / n_axes).cast("int"),
        )
        return acc * 2 + (acc + bit) % 2

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_DIRECTION_BITS - 1)),
        F.lit(0).cast("long"),
        append_bit,
    )


def _build_bounding_boxes(
    entries: DataFrame, tier_starts: list[int], block_size: int
) -> DataFrame:
    value = F.when(F.col("token") == PRESENCE, 0.0).otherwise(F.col("value"))
    agg_specs = {
        "low": (F.min, value),
        "high": (F.max, value),
        "shortest": (F.min, "length"),
        "widest": (F.max, "n_tokens"),
        "n": (F.sum, F.lit(1)),
    }
    leaf_boxes = entries.filter("tier > 0").groupBy(*BLOCK_KEY, "tier_size", "token")
    leaf_boxes = leaf_boxes.agg(
        *[agg_fn(source).alias(name) for name, (agg_fn, source) in agg_specs.items()]
    )

    height = F.lit([_tree_height(start, block_size) for start in tier_starts])[
        F.col("tier")
    ]
    blocks_per_box = F.pow(F.lit(FAN_OUT), "level").cast("long")
    box_size = F.least(
        blocks_per_box * block_size,
        F.col("tier_size") - F.col("block") * blocks_per_box * block_size,
    )
    return (
        leaf_boxes.withColumn("level", F.explode(F.sequence(F.lit(0), height - 1)))
        .withColumn("block", F.floor(F.col("block") / blocks_per_box))
        .groupBy(*BLOCK_KEY, "level", "tier_size", "token")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()])
        .withColumn("parent", F.expr(f"block div {FAN_OUT}"))
        .withColumn(
            "everywhere", (F.col("n") == box_size) & (F.col("token") != PRESENCE)
        )
        .drop("n", "tier_size")
    )


def _with_score_floors(queries: DataFrame, runs: DataFrame) -> DataFrame:
    floors = (
        runs.filter("through >= wanted")
        .groupBy(QUERY_KEY)
        .agg(F.max("grade").alias("floor"))
    )
    return (
        queries.drop("floor").join(floors, QUERY_KEY, "left").fillna(-math.inf, "floor")
    )


def _prune_runs_to_depth(runs: DataFrame) -> DataFrame:
    """Add the cumulative holder count as ``through``, and drop runs that start after the run that reaches the depth."""
    query_window = Window.partitionBy(QUERY_KEY)
    last_key = holder_sort_key(F.col("grade"))
    running_window = query_window.orderBy(F.desc("grade"), "entity_2").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs.withColumn("through", F.sum("n").over(running_window))
        .withColumn(
            "cut",
            F.min(F.when(F.expr("through >= wanted"), last_key)).over(query_window),
        )
        .filter(
            F.isnull("cut")
            | (holder_sort_key(F.col("first_grade"), "first_entity") <= F.col("cut"))
        )
        .drop("cut")
    )


def _build_search_results(runs: DataFrame) -> SearchResults:
    ranked = runs.filter("through > summed").withColumn(
        "position", F.col("through") - 1
    )
    sums = [F.sum(name).alias(name) for name in ("n", "total", "weight")]
    head_totals = (
        runs.filter("through <= summed")
        .groupBy(QUERY_KEY)
        .agg(*sums, F.max(holder_sort_key(F.col("grade"))).alias("last"))
    )
    return SearchResults(
        ranked.select(*QUERY_KEY, "position", "entity_2", "via_value", "similarity"),
        head_totals,
    )
