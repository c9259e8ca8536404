"""Approximate search for pairs of businesses with similar raters, using MinHash LSH (Broder, 1997).

Signatures have a fixed size and are unaffected by duplicates, so a single aggregation computes them from raw rows.
Unlike the exact search, this needs no indexed matrix and only joins the ratings of candidate pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.operators.jaccard import exact_threshold, jaccard_pairs, reaches
from starweave.operators.matrix import RatingMatrix
from starweave.operators.overlap import ENTITY_PAIR, join_on_tokens
from starweave.operators.ratings import BUSINESS, filter_valid_rows
from starweave.workspace import materialize

# Larger buckets use the exact search instead of a self-join. Both find the same pairs.
MAX_BUCKET_SIZE = 2000

# Each rater sets one bit of a 256-bit bitmap. The Hamming distance between two businesses' bitmaps is a lower
# bound on the number of raters they differ in.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


def minhash_pairs(
    df: DataFrame, threshold: float = 0.5, miss_rate: float = 0.015, band_width: int = 2
) -> DataFrame:
    """Return (business_id_1, business_id_2, similarity) for pairs that meet ``threshold`` and collide in some band.

    The false negative rate is ``miss_rate`` for a pair exactly at the threshold, lower for more similar pairs, and
    zero for identical rater sets. Every candidate is verified, so the Jaccard similarities are exact and there are
    no false positives.
    """
    df = filter_valid_rows(df)
    signatures = materialize(_compute_signatures(df, threshold, miss_rate, band_width))
    buckets = signatures.withColumn("token", F.explode("bands")).drop("bands")
    bucket_sizes = materialize(
        buckets.groupBy("token")
        .agg(F.count("*").alias("token_size"))
        .filter("token_size > 1")
    )
    is_oversized = F.col("token_size") > MAX_BUCKET_SIZE
    members = buckets.join(bucket_sizes.filter(~is_oversized), "token")
    candidates = join_on_tokens(
        members, members, _may_reach_threshold(threshold)
    ).select(*ENTITY_PAIR)
    if not bucket_sizes.filter(is_oversized).isEmpty():
        oversized_members = materialize(
            buckets.join(bucket_sizes.filter(is_oversized), "token")
            .select("entity")
            .distinct()
        )
        candidates = candidates.union(
            _search_oversized_buckets(df, oversized_members, signatures, threshold)
        )
    return _verify_candidates(materialize(candidates.distinct()), df, threshold)


def _compute_signatures(
    df: DataFrame, threshold: float, miss_rate: float, band_width: int
) -> DataFrame:
    collision_prob = float(exact_threshold(threshold)) ** band_width
    n_bands = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
    min_hashes = [
        F.expr(f"min(xxhash64({seed}, rater))") for seed in range(n_bands * band_width)
    ]
    bit = f"pmod(rater, {64 * len(_BITMAP_COLUMNS)})"
    words = [
        F.expr(f"bit_or(IF({bit} div 64 = {i}, shiftleft(1L, int({bit} % 64)), 0L))")
        for i in range(len(_BITMAP_COLUMNS))
    ]
    return (
        df.selectExpr("business_id AS entity", "xxhash64(user_id) AS rater")
        .groupBy("entity")
        .agg(
            F.array(
                *[
                    F.xxhash64(F.lit(band), *min_hashes[band::n_bands])
                    for band in range(n_bands)
                ]
            ).alias("bands"),
            F.count("*").alias("n_rows"),
            *[word.alias(name) for name, word in zip(_BITMAP_COLUMNS, words)],
        )
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Return a bitmap prefilter with no false negatives. Duplicate rows only make it less selective."""
    total_rows = F.col("n_rows_1") + F.col("n_rows_2")
    hamming = F.expr(
        " + ".join(f"bit_count({name}_1 ^ {name}_2)" for name in _BITMAP_COLUMNS)
    )
    return (F.col("entity_1") < F.col("entity_2")) & reaches(
        total_rows - hamming, total_rows + hamming, threshold
    )


def _search_oversized_buckets(
    df: DataFrame, members: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs among the members of oversized buckets using prefix filtering.

    A hot rater puts many dissimilar businesses in one bucket. Prefix filtering is not affected by that skew.
    """
    matrix = RatingMatrix.build(
        df.join(members.toDF("business_id"), "business_id", "left_semi")
    )
    similar_pairs = jaccard_pairs(matrix.vectors(BUSINESS), threshold).select(
        *ENTITY_PAIR
    )
    pairs = matrix.decode_pairs(similar_pairs, BUSINESS).toDF(*ENTITY_PAIR)
    for side in ("1", "2"):
        pairs = pairs.join(
            signatures.select("entity", "bands").toDF(
                f"entity_{side}", f"bands_{side}"
            ),
            f"entity_{side}",
        )
    return pairs.filter(F.arrays_overlap("bands_1", "bands_2")).select(*ENTITY_PAIR)


def _verify_candidates(
    candidates: DataFrame, df: DataFrame, threshold: float
) -> DataFrame:
    exploded_pairs = candidates.withColumn(
        "business_id", F.explode(F.array(*ENTITY_PAIR))
    )
    is_first = F.col("business_id") == F.col("entity_1")
    raters = df.join(exploded_pairs, "business_id").groupBy(*ENTITY_PAIR, "user_id")
    counts = (
        raters.agg((F.min(is_first) != F.max(is_first)).alias("is_shared"))
        .groupBy(*ENTITY_PAIR)
        .agg(F.count_if("is_shared").alias("n_shared"), F.count("*").alias("n_either"))
    )
    return counts.filter(
        reaches(F.col("n_shared"), F.col("n_either"), threshold)
    ).selectExpr(
        "entity_1 AS business_id_1",
        "entity_2 AS business_id_2",
        "n_shared / n_either AS similarity",
    )
