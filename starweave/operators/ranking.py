"""Skew-resistant ranking within groups. A hot group is never sorted in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.operators.skew import LANE_ROWS, task_count
from starweave.workspace import materialize

# A monotonic id stores the row number within a run (a sorted partition) in this many low bits, and the run id in the rest.
RUN_BITS = 33


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``. ``order`` must end in a unique tie-breaker.

    Spark pushes a small limit below the shuffle automatically. A larger limit is first applied within salted
    partitions of the group, so in both cases a group sends at most ``k`` rows per task to its final sort.
    Salting is skipped if ``max_group_size`` is at most ``LANE_ROWS``.
    """
    is_small_limit = k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if max_group_size > LANE_ROWS and not is_small_limit:
        # Sums of doubles can differ in the last bit when a task is retried, so they must not determine the salt.
        stable_cols = [
            name for name, dtype in df.dtypes if dtype in ("string", "bigint", "int")
        ]
        salted_window = Window.partitionBy(
            *by, F.pmod(F.xxhash64(*stable_cols), F.lit(task_count(df)))
        ).orderBy(*order)
        df = df.withColumn("rank", F.row_number().over(salted_window)).filter(
            F.col("rank") <= k
        )
    group_window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(group_window)).filter(
        F.col("rank") <= k
    )


def with_monotonic_id(
    df: DataFrame, order: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Materialize ``df`` with an id that increases with ``order``. The ids are unique but not consecutive."""
    return materialize(
        df.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id())
    )


def get_run_id(serial: str) -> Column:
    """Extract the run id from a ``with_monotonic_id`` column. Ids within a run are consecutive."""
    return F.shiftright(serial, RUN_BITS)


def position_in_run(serial: str) -> Column:
    return F.col(serial).bitwiseAND((1 << RUN_BITS) - 1)


def run_offsets(sorted_df: DataFrame, by: Sequence[str], serial: str) -> DataFrame:
    """Return, per group and ``_run``, the ``_offset`` that converts a ``serial`` id to a position in the group."""
    runs = sorted_df.groupBy(*by, "_run").agg(
        F.count("*").alias("length"), F.min(serial).alias("first")
    )
    rows_before = F.sum("length").over(Window.partitionBy(*by).orderBy("_run")) - F.col(
        "length"
    )
    return runs.select(*by, "_run", (rows_before - F.col("first")).alias("_offset"))


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, or within the whole table if ``by`` is empty.

    Range partitioning splits large groups into consecutive runs. The window that computes the offsets only
    processes the run lengths, one row per group and partition.
    """
    sorted_df = _sort_into_runs(df, by, order)
    offsets = run_offsets(sorted_df, by, "_serial")
    position = F.col("_serial") + F.col("_offset")
    return sorted_df.join(offsets, [*by, "_run"]).select(
        *df.columns, position.alias("position")
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, or null if there are none.

    ``sums`` and ``maxima`` map output names to source columns. Like ``with_position``, this aggregates within
    runs and carries one summary row per run forward to later runs.
    """
    agg_specs = [
        (name, source, F.sum, _null_safe_add) for name, source in (sums or {}).items()
    ]
    agg_specs += [
        (name, source, F.max, F.greatest) for name, source in (maxima or {}).items()
    ]
    sorted_df = _sort_into_runs(df, by, order)
    preceding_runs = (
        Window.partitionBy(*by)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*by, "_run")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = sorted_df.groupBy(*by, "_run").agg(
        *[
            agg_fn(agg_fn(source)).over(preceding_runs).alias(name)
            for name, source, agg_fn, _ in agg_specs
        ]
    )
    return sorted_df.join(prefix_aggs, [*by, "_run"]).select(
        *df.columns,
        *[
            merge_fn(F.col(name), agg_fn(source).over(preceding_rows)).alias(name)
            for name, source, agg_fn, merge_fn in agg_specs
        ],
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _sort_into_runs(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    id_cols = {
        "_run": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*by, *order).withColumns(id_cols))
