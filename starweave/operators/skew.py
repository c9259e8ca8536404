"""Skew-aware joins and explodes that spread a hot key across many tasks.

Adaptive query execution (AQE) splits a join whose *input* is skewed, and plain joins to stored tables rely on
that. It cannot detect a join whose small input produces a large output, nor split a side that is still being
aggregated. Those joins are salted here, with a number of salt buckets (slices) proportional to each group's
known size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.numeric import as_column
from starweave.workspace import materialize

# Target rows per slice: the members of one group that a single task joins to the other side.
SLICE_ROWS = 128
# Target rows per band: the other side's rows joined to one slice in a single task, when both sides are salted.
BAND_ROWS = 4096
# Rows of one group that a window function may sort in a single task.
LANE_ROWS = 50_000
# Maximum number of keys to broadcast when pre-filtering a table before a shuffle.
MAX_BROADCAST_KEYS = 500_000


def task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, raised to at least one task per core."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_full_width(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so AQE won't coalesce before an expensive step."""
    return df.repartition(task_count(df), *keys)


def prefilter_by_keys(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Semi-join ``df`` on ``key`` to the single column of ``wanted``; return it unfiltered if too many keys to broadcast."""
    keys_df = materialize(wanted.toDF(key).distinct())
    return (
        df.join(F.broadcast(keys_df), key, "left_semi").select(df.columns)
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else df
    )


def slice_count(size: Column | str, rows: int) -> Column:
    return F.greatest(F.ceil(as_column(size) / rows), F.lit(1))


def assign_slice(member: Column | str, size: Column | str, rows: int) -> Column:
    """Hash ``member`` to a slice number, splitting its group of ``size`` rows into slices of about ``rows``."""
    return F.pmod(F.xxhash64(member), slice_count(size, rows))


def explode_slices(size: Column | str, rows: int) -> Column:
    """Return a generator expression that emits one row per slice of a group of ``size`` rows."""
    return F.explode(F.sequence(F.lit(0).cast("long"), slice_count(size, rows) - 1))


def salted_join(
    df: DataFrame,
    members_df: DataFrame,
    on: Sequence[str],
    size: str,
    member: str,
    slice_col: str | None = None,
    slice_sums: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Inner join each row of ``df`` to all rows of its group in ``members_df``, salting by group size.

    Both sides must have the join key ``on`` and the group's member count ``size``. Members are hashed to
    slices by their ``member`` column, and only the rows of ``df`` that match a large group are replicated.
    ``slice_col`` keeps the slice number; grouping by it, ``on`` and ``size`` then needs no further shuffle.
    Each entry of ``slice_sums`` adds an array column with the sums of its expressions over the slice's members.
    """
    salt_col = slice_col or "_slice"
    join_keys = [*on, size, salt_col]
    replicated_df = repartition_full_width(
        df.withColumn(salt_col, explode_slices(size, SLICE_ROWS)), *join_keys
    )
    salted_df = repartition_full_width(
        members_df.withColumn(salt_col, assign_slice(member, size, SLICE_ROWS)),
        *join_keys,
    )
    for sum_col, exprs in (slice_sums or {}).items():
        salted_df = salted_df.withColumn(
            sum_col,
            F.array(
                *[F.sum(expr).over(Window.partitionBy(*join_keys)) for expr in exprs]
            ),
        )
    joined_df = replicated_df.join(salted_df.hint("merge"), join_keys)
    return joined_df if slice_col else joined_df.drop(salt_col)


def tiled_join(
    df: DataFrame,
    members_df: DataFrame,
    key: str,
    size: str,
    member: str,
    row: str,
    **slice_sums: Sequence[Column],
) -> DataFrame:
    """Run ``salted_join`` with both sides salted, for a ``df`` with its own skew (e.g. many requests for a new business).

    A group's rows in ``df`` are hashed to bands by their ``row`` column, and its members are replicated to each band.
    The result includes the band number as ``band`` and the slice number as ``lane``.
    """
    banded_df, hot_keys_df = with_bands(df, key, row)
    replicated_df = members_df.join(hot_keys_df, key, "left").withColumn(
        "band", explode_slices("_rows", BAND_ROWS)
    )
    return salted_join(
        banded_df,
        replicated_df.drop("_rows"),
        [key, "band"],
        size,
        member,
        "lane",
        slice_sums,
    )


def with_bands(df: DataFrame, key: str, row: str) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``band`` salt column, and the (key, _rows) counts of the keys that span several bands."""
    hot_keys_df = materialize(
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > BAND_ROWS)
    )
    return (
        df.join(hot_keys_df, key, "left")
        .withColumn("band", assign_slice(row, "_rows", BAND_ROWS))
        .drop("_rows"),
        hot_keys_df,
    )


def explode_range(
    df: DataFrame, key: Sequence[str], stop: Column | str, name: str
) -> DataFrame:
    """Repeat each row with ``name`` = 0 .. stop - 1, splitting long ranges across tasks. ``stop`` must be positive."""
    sliced_df = repartition_full_width(
        df.withColumn("_slice", explode_slices(stop, SLICE_ROWS)), *key, "_slice"
    )
    start = F.col("_slice") * SLICE_ROWS
    indices = F.sequence(start, F.least(start + SLICE_ROWS, as_column(stop)) - 1)
    # Hint a sort-merge join: the optimiser estimates a generator's output at its input size and would broadcast it.
    return sliced_df.withColumn(name, F.explode(indices)).drop("_slice").hint("merge")
