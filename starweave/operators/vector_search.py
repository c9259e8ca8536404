"""Exact top-n maximum inner product search over low-dimensional dense vectors, without a full cross join.

Only a query's direction affects its ranking, so queries are bucketed into grid cells by direction. Each cell's
bounding cone gives upper and lower bounds on an item's score for all queries in the cell (Ram and Gray, KDD 2012).
An item is pruned from a cell when its upper bound is below the lower bounds of enough other items. Expensive
cells are subdivided, and their children inherit only the remaining candidates. The final candidates are scored
in blocks of bounded size.

The bounds are tight at the low rank of a factor model. In high dimensions little is pruned, but the result is
still exact and the work is still distributed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.vectors import dot, length, l2_normalize
from starweave.operators.frames import union_all
from starweave.operators.skew import (
    explode_slices,
    salted_join,
    assign_slice,
    repartition_full_width,
)
from starweave.workspace import materialize

# Each level splits AXES_PER_LEVEL axes, chosen round-robin, by SPLIT_FACTOR. At any rank, the first level thus has
# at most (2 * SPLIT_FACTOR + 1) ** AXES_PER_LEVEL cells, and no cell has more children than that.
AXES_PER_LEVEL = 3
SPLIT_FACTOR = 4
MAX_LEVELS = 10
# Approximate number of queries and items in the block that one task scores at a time.
BLOCK_QUERIES = 512
BLOCK_ITEMS = 8192
# A cell with at most this many scores to compute is not worth subdividing.
CELL_WORK = 16_000_000
# Skip pruning for cells that need more items than this; finding the cut-off would itself require a large sort.
MAX_PRUNING_DEPTH = 10_000
# Tolerance for floating-point error in the bounds, relative to an item's norm.
PRUNING_TOLERANCE = 1e-7


def top_by_dot_product(
    queries_df: DataFrame, items_df: DataFrame, rank: int, cell_work: int = CELL_WORK
) -> DataFrame:
    """Return (query, item, score) rows that include each query's top ``depth`` items, with ties broken by lowest item key.

    Takes queries (query, vector, depth) and items (item, vector) with bigint keys. The result may contain more
    rows than requested, so callers should apply ``top_k`` afterwards.
    """
    root_cols = {
        "cell": F.lit(0).cast("long"),
        "n_items": F.lit(items_df.count()).cast("long"),
    }
    queries_df = queries_df.withColumns(root_cols)
    items_df = items_df.withColumns(root_cols)
    leaf_query_dfs = []
    leaf_item_dfs = []
    n_axes = min(rank, AXES_PER_LEVEL)
    for level in range(1, MAX_LEVELS + 1):
        splits = [
            divmod(split_idx, rank)
            for split_idx in range((level - 1) * n_axes, level * n_axes)
        ]
        grid_coords = [
            F.floor(F.col("direction")[axis] * SPLIT_FACTOR ** (n_prior_splits + 1))
            for n_prior_splits, axis in splits
        ]
        queries_df = queries_df.withColumn(
            "direction", l2_normalize("vector", rank)
        ).withColumns(
            {"parent": F.col("cell"), "cell": F.xxhash64("cell", *grid_coords)}
        )
        items_df = materialize(
            _prune_items(
                _build_bounding_cones(queries_df, rank),
                items_df.withColumnRenamed("cell", "parent"),
                rank,
            )
        )
        n_items = F.count("*")
        should_split = (
            (n_items > cell_work / F.col("n_queries"))
            & (n_items > SPLIT_FACTOR * F.col("depth"))
            & F.lit(level < MAX_LEVELS)
        )
        cells_df = materialize(
            items_df.groupBy("cell", "n_queries", "depth")
            .agg(n_items.alias("n_items"), should_split.alias("is_busy"))
            .drop("depth")
        )
        queries_df = queries_df.select("cell", "query", "vector", "depth").join(
            cells_df, "cell"
        )
        items_df = items_df.select("cell", "item", "vector").join(cells_df, "cell")
        leaf_query_dfs.append(queries_df.filter("NOT is_busy"))
        leaf_item_dfs.append(items_df.filter("NOT is_busy"))
        if cells_df.filter("is_busy").isEmpty():
            break
        queries_df = materialize(
            queries_df.filter("is_busy").drop("n_queries", "is_busy")
        )
        items_df = items_df.filter("is_busy").drop("n_queries", "is_busy")
    return _score_blocks(union_all(leaf_query_dfs), union_all(leaf_item_dfs), rank)


def _build_bounding_cones(queries_df: DataFrame, rank: int) -> DataFrame:
    """Return a cone per cell that contains all its queries, as an axis and the sine and cosine of the half-angle."""
    mins = [F.min(F.col("direction")[i]) for i in range(rank)]
    maxs = [F.max(F.col("direction")[i]) for i in range(rank)]
    bounding_boxes_df = queries_df.groupBy("parent", "n_items", "cell").agg(
        F.count("*").alias("n_queries"),
        F.max("depth").alias("depth"),
        F.array(*[(lo + hi) / 2 for lo, hi in zip(mins, maxs)]).alias("middle"),
        F.array(*[(hi - lo) / 2 for lo, hi in zip(mins, maxs)]).alias("half"),
    )
    sine = F.try_divide(length("half", rank), length("middle", rank))
    # A bounding box that reaches the origin does not constrain direction, so its cone is the whole space.
    return bounding_boxes_df.withColumns(
        {
            "axis": l2_normalize("middle", rank),
            "sine": F.when(sine < 1, sine).otherwise(0.0),
            "cosine": F.when(sine < 1, F.sqrt(1 - sine * sine)).otherwise(-1.0),
        }
    ).drop("middle", "half")


def _prune_items(cones_df: DataFrame, items_df: DataFrame, rank: int) -> DataFrame:
    """For each cell, keep the parent cell's items that could be in the top results of one of its queries."""
    norm = F.col("norm")
    projection = F.col("along")
    sine = F.col("sine")
    cosine = F.col("cosine")
    orthogonal_norm = F.sqrt(
        F.greatest(norm * norm - projection * projection, F.lit(0.0))
    )

    def compute_score_bounds(cells_df: DataFrame) -> DataFrame:
        return (
            salted_join(
                cells_df,
                items_df.withColumn("norm", length("vector", rank)),
                ["parent"],
                "n_items",
                "item",
            )
            .withColumn("along", dot("vector", "axis", rank))
            .withColumn(
                "at_most",
                F.when(projection >= norm * cosine, norm).otherwise(
                    projection * cosine + orthogonal_norm * sine
                ),
            )
            .withColumn(
                "at_least",
                F.when(projection <= -norm * cosine, -norm).otherwise(
                    projection * cosine - orthogonal_norm * sine
                ),
            )
        )

    # Each hash bucket's highest lower bound comes from a distinct item, so the depth-th highest of them is a safe
    # cut-off. Unlike the exact depth-th highest, it can be partially aggregated before the shuffle.
    cut_offs_df = (
        compute_score_bounds(cones_df.filter(F.col("depth") <= MAX_PRUNING_DEPTH))
        .groupBy("cell", "depth", F.pmod(F.hash("item"), F.col("depth") * 4))
        .agg(F.max("at_least").alias("cut_off"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("cut_off"))),
        )
        .filter("place = depth")
        .select("cell", "cut_off")
    )
    is_candidate = F.col("cut_off").isNull() | (
        F.col("at_most") + PRUNING_TOLERANCE * norm >= F.col("cut_off")
    )
    # Join the cut-offs to the cells before joining the items, so that pruned (cell, item) rows are never shuffled.
    candidates_df = compute_score_bounds(
        cones_df.join(materialize(cut_offs_df), "cell", "left")
    ).filter(is_candidate)
    return candidates_df.select("cell", "n_queries", "depth", "item", "vector")


def _score_blocks(queries_df: DataFrame, items_df: DataFrame, rank: int) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def select_top_items(query_table, item_table):
        def to_matrix(table):
            return np.asarray(table["vector"].combine_chunks().flatten()).reshape(
                -1, rank
            )

        if not query_table.num_rows or not item_table.num_rows:
            return pa.schema(
                {"query": pa.int64(), "item": pa.int64(), "score": pa.float64()}
            ).empty_table()
        item_table = item_table.sort_by("item")
        # Sum one component at a time, so identical vectors get bit-identical scores regardless of their position.
        scores = sum(map(np.outer, to_matrix(query_table).T, to_matrix(item_table).T))
        depths = np.minimum(query_table["depth"].to_numpy(), item_table.num_rows)
        top_scores = np.sort(np.partition(scores, -depths.max())[:, -depths.max() :])
        cut_offs = np.take_along_axis(top_scores, -depths[:, None], axis=1)
        is_above = scores > cut_offs
        is_tied = scores == cut_offs
        remaining_slots = depths - np.count_nonzero(is_above, axis=1)
        query_idx, item_idx = np.nonzero(
            is_above
            | (
                is_tied
                & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots[:, None])
            )
        )
        key_columns = {
            "query": query_table["query"].take(query_idx),
            "item": item_table["item"].take(item_idx),
        }
        return pa.table({**key_columns, "score": scores[query_idx, item_idx]})

    block_keys = ["cell", "query_slice", "item_slice"]
    query_blocks_df = queries_df.select(
        "cell",
        assign_slice("query", "n_queries", BLOCK_QUERIES).alias("query_slice"),
        explode_slices("n_items", BLOCK_ITEMS).alias("item_slice"),
        "query",
        "vector",
        "depth",
    )
    item_blocks_df = items_df.select(
        "cell",
        explode_slices("n_queries", BLOCK_QUERIES).alias("query_slice"),
        assign_slice("item", "n_items", BLOCK_ITEMS).alias("item_slice"),
        "item",
        "vector",
    )
    cogrouped = (
        repartition_full_width(query_blocks_df, *block_keys)
        .groupBy(*block_keys)
        .cogroup(
            repartition_full_width(item_blocks_df, *block_keys).groupBy(*block_keys)
        )
    )
    return cogrouped.applyInArrow(
        select_top_items, "query bigint, item bigint, score double"
    )
