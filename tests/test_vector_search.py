"""Tests for the shuffle volume of top-k dot product search."""

from pyspark.sql import functions as F

from starweave.operators.vector_search import top_by_dot_product
from tests.support import sum_shuffle_metric


def test_items_are_pruned_before_shuffle_to_cells(spark, tmp_path):
    session, n_items = spark.newSession(), 2000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    items = session.range(n_items).select(
        F.col("id").alias("item"), F.array(*map(F.randn, (0, 9, 18))).alias("vector")
    )
    queries = items.selectExpr("item AS query", "vector", "1 AS depth")
    assert (
        sum_shuffle_metric(lambda: top_by_dot_product(queries, items, rank=3), tmp_path)
        < 30 * n_items
    )
