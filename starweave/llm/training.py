"""Label resolution and sampling of training data for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLING_RESOLUTION = 1 << 52


def resolve_document_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (doc_id, label) row per document from the 0/1 ``column`` of ``labels``.

    Null ids and values other than 0 and 1 are ignored. Conflicts are resolved by majority vote, and a tie gives 1.
    """
    raw_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    valid_labels = raw_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )


def balanced_sample(
    df: DataFrame, max_examples: int, **projections: Column
) -> DataFrame:
    """Return a hash-based sample of at most ``max_examples`` rows, roughly balanced across ``label`` values.

    A class within its quota is kept in full. The added ``weight`` column is the inverse sampling probability.
    ``projections`` replace columns of unbounded size with a compact form before the final sort and limit.
    """
    class_counts = dict(
        df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_examples)
        .collect()
    )
    if not class_counts:
        return df.withColumns({"weight": F.lit(1.0), **projections})
    class_quota = max_examples // len(class_counts)
    weights = [max(1.0, count / class_quota) for count in class_counts.values()]
    weighted = df.withColumn(
        "weight",
        F.map_from_arrays(F.lit(list(class_counts)), F.lit(weights))[F.col("label")],
    )
    sample_key = (
        F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
        * F.col("weight")
    )
    return (
        weighted.filter(sample_key < 1)
        .withColumns(projections)
        .orderBy(sample_key, *df.columns)
        .limit(max_examples)
    )
