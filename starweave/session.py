"""SparkSession helpers and the settings that the jobs are tuned for."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every shuffle partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each sort and aggregation in a task allocates a full memory page up front, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # A prediction generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Arbitrarily late events are accepted, so streaming state is never evicted and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every AQE re-plan sends the full plan description to the listeners, and the verbose form is slow to render.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "starweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session; ``settings`` take precedence over the recommended ones."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with ``settings`` overriding the parent's; ``spark`` is not modified."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | settings).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session on the same SparkContext, without triggering computation."""
    if df.sparkSession is session:
        return df
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
