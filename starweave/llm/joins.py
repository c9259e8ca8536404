"""Join narrow results back to wide rows, and run lookups that stay balanced when one key has a third of the rows.

Operators compute their results on narrow tables of hashes, then join them back to the texts once, on a row key. The
row key is uniformly distributed regardless of skew in the sources or duplicate clusters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.workspace import materialize

# Rows share this key only if both their ids and their texts are equal. Neither column is ever null.
ROW_KEY = ["id_hash", "text_hash"]

# A key is hot if it has over 1/HOT_KEYS of the rows. There are thus fewer than HOT_KEYS, few enough to broadcast.
HOT_KEYS = 20_000


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    return [
        F.xxhash64(source).alias(name)
        for source, name in zip((id_column, text_column), ROW_KEY)
    ]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the row key and nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def anti_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``keys``.

    The keys are materialized first so Spark knows their size and can broadcast a small set without shuffling the texts.
    """
    return (
        wrap_rows(docs)
        .join(materialize(keys.select(ROW_KEY).distinct()), ROW_KEY, "left_anti")
        .select("row.*")
    )


def select_hot_keys(df: DataFrame, weight: str) -> DataFrame:
    """Filter a table with one row per key to its hot keys. The ``weight`` column holds each key's row count."""
    return df.filter(F.col(weight) > df.agg(F.sum(weight) / HOT_KEYS).scalar())


def split_by_key_count(
    rows: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those whose non-null ``key`` occurs at most ``limit`` times and the rest (None if empty)."""
    hot_keys = materialize(rows.groupBy(key).count().filter(F.col("count") > limit))
    if hot_keys.isEmpty():
        return rows, None
    return rows.join(hot_keys, key, "left_anti"), rows.join(hot_keys, key, "left_semi")


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, weight: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a materialized lookup table, broadcasting the hot keys to avoid skew.

    ``lookup`` must have one row per ``key``, with a ``weight`` column holding that key's count in ``rows``.
    """
    hot_keys = F.broadcast(select_hot_keys(lookup, weight))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(lookup, key, how)
    )
