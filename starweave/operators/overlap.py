"""Pairwise intersections of sparse vectors, the basis of every similarity computation.

Vectors come from ``RatingMatrix.vectors``. A pair is (entity_1, entity_2), plus size_1 and size_2 where a
function needs to identify the shorter vector. A self-join on a token is quadratic in the token's frequency,
so each function has its own way to keep the most common tokens out of that join while staying exact.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.ranking import top_k
from starweave.operators.skew import salted_join

ENTITY_PAIR = ["entity_1", "entity_2"]
SIZED_PAIR = [*ENTITY_PAIR, "size_1", "size_2"]


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Reorder each pair's entities and sizes so that entity_1 has the smaller code."""
    is_ordered = F.col("entity_1") <= F.col("entity_2")
    swapped = ["entity_2", "entity_1", "size_2", "size_1"]
    return pairs.withColumns(
        {
            name: F.when(is_ordered, F.col(name)).otherwise(F.col(other))
            for name, other in zip(SIZED_PAIR, swapped)
        }
    )


def join_on_tokens(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Join entries that have the same token and meet ``condition``. Other columns get the suffixes _1 and _2."""

    def add_suffix(entries: DataFrame, suffix: str) -> DataFrame:
        return entries.toDF(
            *[
                name if name in ("token", "token_size") else name + suffix
                for name in entries.columns
            ]
        )

    joined = salted_join(
        add_suffix(left, "_1"),
        add_suffix(right, "_2"),
        ["token"],
        "token_size",
        "entity_2",
    )
    return joined.filter(condition)


def shared_entries(
    pairs: DataFrame,
    vectors: DataFrame,
    one_longer_than: int = 0,
    keep_misses: bool = False,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair and shared token, adding token, value_1 and value_2.

    Each token of the shorter vector is looked up in the longer one. The cost per pair is therefore the smaller
    of its sizes, and a hot entity is only joined on the unique key (entity, token). If every pair is known to
    have a vector longer than some size, pass it as ``one_longer_than`` to shrink the lookup table. With
    ``keep_misses``, tokens found only in the shorter vector are also kept, with a null for the other value.
    ``extra_cols`` lists additional token columns to include.
    """
    first_is_short = F.col("size_1") <= F.col("size_2")

    def pick(if_first_is_short: str, otherwise: str) -> Column:
        return F.when(first_is_short, F.col(if_first_is_short)).otherwise(
            F.col(otherwise)
        )

    how = "left" if keep_misses else "inner"
    entries = vectors.select("entity", "token", "value")
    long_entries = (
        vectors.filter(F.col("size") > one_longer_than).select(*entries.columns)
        if one_longer_than
        else entries
    )
    return (
        pairs.withColumns(
            {
                "_short": pick("entity_1", "entity_2"),
                "_long": pick("entity_2", "entity_1"),
            }
        )
        .join(
            vectors.select(*entries.columns, *extra_cols).toDF(
                "_short", "token", "_short_value", *extra_cols
            ),
            "_short",
            how,
        )
        .join(
            long_entries.toDF("_long", "token", "_long_value"), ["_long", "token"], how
        )
        .select(
            *pairs.columns,
            "token",
            pick("_short_value", "_long_value").alias("value_1"),
            pick("_long_value", "_short_value").alias("value_2"),
            *extra_cols,
        )
    )


def overlap_sums(
    vectors: DataFrame, riders: int = 0, rider_weight: float = math.inf
) -> DataFrame:
    """Find overlapping pairs, smaller code first, and sum over all their shared tokens.

    Returns (entity_1, entity_2, size_1, size_2, n_shared, products, squares_1, squares_2).

    Up to ``riders`` of each entity's most common tokens, whose squared values sum to less than
    ``rider_weight``, are excluded from the probe side of the join. They are inlined as columns on the entity's
    other entries, so the sums are still complete for every pair found. A pair is only omitted if all its shared
    tokens are inlined on both sides; callers must choose limits that omit no pair they need.
    """
    is_ordered = F.col("entity_1") < F.col("entity_2")
    if riders:
        entries = _with_inlined_tokens(vectors, riders, rider_weight)
        matches = join_on_tokens(
            entries.filter(~F.col("rides")), entries, is_ordered | F.col("rides_2")
        )
    else:
        matches = join_on_tokens(vectors, vectors, is_ordered)
    return _aggregate_overlaps(matches, riders)


def long_overlap_sums(vectors: DataFrame, longer_than: int) -> DataFrame:
    """Compute ``overlap_sums`` only for pairs with a vector size above ``longer_than``. Such vectors should be rare."""
    is_first = (F.col("entity_1") < F.col("entity_2")) | (
        F.col("size_2") <= longer_than
    )
    return _aggregate_overlaps(
        join_on_tokens(vectors.filter(F.col("size") > longer_than), vectors, is_first),
        riders=0,
    )


def _aggregate_overlaps(matches: DataFrame, riders: int) -> DataFrame:
    is_ordered = F.col("entity_1") < F.col("entity_2")

    def order_sides(name: str, left: Column, right: Column) -> dict[str, Column]:
        return {
            f"{name}_1": F.when(is_ordered, left).otherwise(right),
            f"{name}_2": F.when(is_ordered, right).otherwise(left),
        }

    def build_terms(left: str, right: str) -> dict[str, Column]:
        x, y = F.col(left), F.col(right)
        return {
            "n_shared": F.lit(1),
            "products": x * y,
            **order_sides("squares", x * x, y * y),
        }

    aggs = {
        name: F.max(size)
        for name, size in order_sides("size", F.col("size_1"), F.col("size_2")).items()
    }
    inlined_matches = [
        (
            F.col(f"token{i}_1") == F.col(f"token{j}_2"),
            build_terms(f"value{i}_1", f"value{j}_2"),
        )
        for i, j in product(range(riders), repeat=2)
    ]
    for name, term in build_terms("value_1", "value_2").items():
        aggs[name] = F.sum(term)
        if riders:
            # Every row of a pair has the same inlined tokens, so use max to count their contribution once.
            aggs[name] += F.max(
                sum(
                    F.when(is_match, terms[name]).otherwise(0)
                    for is_match, terms in inlined_matches
                )
            )
    pair_key = [
        F.least(*ENTITY_PAIR).alias("entity_1"),
        F.greatest(*ENTITY_PAIR).alias("entity_2"),
    ]
    return matches.groupBy(*pair_key).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )


def most_common_entries(vectors: DataFrame, count: int) -> DataFrame:
    """Return the entries for each entity's ``count`` most common tokens, ranked from 1."""
    return top_k(vectors, ["entity"], [F.desc("token_size"), "token"], count)


def _with_inlined_tokens(
    vectors: DataFrame, riders: int, rider_weight: float
) -> DataFrame:
    """Flag inlined tokens in ``rides`` and add them to every entry of their entity as token0, value0, token1, ..."""
    cumulative_weight = F.sum(F.col("value") ** 2).over(
        Window.partitionBy("entity").orderBy("rank")
    )
    inlined_tokens = (
        most_common_entries(vectors, riders)
        .withColumn(
            "rider",
            F.when(cumulative_weight < rider_weight, F.struct("token", "value")),
        )
        .groupBy("entity", "size")
        .agg(F.collect_list("rider").alias("riders"))
    )
    return salted_join(inlined_tokens, vectors, ["entity"], "size", "token").select(
        *vectors.columns,
        F.array_contains("riders.token", F.col("token")).alias("rides"),
        *[
            F.get("riders", i)[field].alias(f"{field}{i}")
            for i in range(riders)
            for field in ("token", "value")
        ],
    )


def symmetrize_pairs(
    pairs: DataFrame, pair_cols: list[str], source: str, target: str
) -> DataFrame:
    """Expand each unordered pair into two (source, target) rows, so it can be looked up by either entity."""
    first, second = pair_cols
    other_cols = [name for name in pairs.columns if name not in pair_cols]
    return pairs.select(
        F.stack(F.lit(2), first, second, second, first).alias(source, target),
        *other_cols,
    )
