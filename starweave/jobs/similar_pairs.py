"""Jobs that compute, ingest and audit lists of similar business pairs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.jaccard import jaccard_pairs
from starweave.operators.matrix import RatingMatrix
from starweave.operators.pair_lists import (
    BUSINESS_PAIR,
    audit_pairs,
    merge_listed_pairs,
    precision_and_recall,
    symmetrize,
)
from starweave.operators.ratings import BUSINESS
from starweave.sources.delimited import read_ratings
from starweave.sources.exports import read_pairs, write_pairs, write_json_record
from starweave.sources.tables import overwrite_table
from starweave.workspace import materialize

logger = logging.getLogger(__name__)


def run_jaccard_pairs(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    threshold: float = 0.5,
    strict: bool = False,
) -> DataFrame:
    """Find business pairs whose rater sets have a Jaccard similarity of at least ``threshold``.

    Overwrites ``pairs`` (sorted CSV) and ``quarantine`` under ``output``.
    """
    matrix = RatingMatrix.build(
        materialize(read_ratings(spark, ratings_path, f"{output}/quarantine", strict))
    )
    decoded_pairs = matrix.decode_pairs(
        jaccard_pairs(matrix.vectors(BUSINESS), threshold), BUSINESS
    )
    pairs = materialize(decoded_pairs.select(*BUSINESS_PAIR, "similarity"))
    write_pairs(pairs, f"{output}/pairs")
    return pairs


def load_similar_pairs(
    spark: SparkSession, pairs_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``similarities`` (the deduplicated pairs) and ``quarantine``. Return each pair in both directions."""
    unique_pairs = merge_listed_pairs(
        read_pairs(spark, pairs_path, f"{output}/quarantine", strict)
    )
    return symmetrize(overwrite_table(unique_pairs, f"{output}/similarities"))


def run_pairs_audit(
    listed_pairs: DataFrame, train: DataFrame, output: str, threshold: float = 0.5
) -> DataFrame:
    """Validate supplied pairs against the ratings. Overwrites ``verdicts`` and ``metrics`` (precision and recall)."""
    audit = audit_pairs(
        merge_listed_pairs(listed_pairs), RatingMatrix.build(train), threshold
    )
    verdicts = overwrite_table(audit, f"{output}/verdicts")
    metrics = precision_and_recall(verdicts).first()
    write_json_record(train.sparkSession, metrics.asDict(), f"{output}/metrics")
    logger.info(
        "The list has precision %s and recall %s", metrics.precision, metrics.recall
    )
    return verdicts
