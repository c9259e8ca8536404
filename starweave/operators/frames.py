"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_category_grid(spark: SparkSession, **categories: Sequence) -> DataFrame:
    """Return the Cartesian product of the given values, for reports that must also list categories without data."""
    df = spark.range(1, numPartitions=1).drop("id")
    for name, values in categories.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df
