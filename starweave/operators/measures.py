"""Similarity measures for profile search: an exact scorer, and an upper bound for all holders in a bounding box.

A holder is an entity that has the token being searched. A bound is an aggregate expression over one row per token
shared by the query and at least one holder in the box, with these columns:

value, nth
    The query's value for the token, and the token's 1-based position in the query.
low, high, everywhere
    The minimum and maximum of the holders' values, and whether every holder has the token.
shortest, widest
    The minimum profile norm and maximum token count among the holders that have the token.

Bounds are expressed as ranking scores (``grade``). No holder in the box scores higher than the bound.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.numeric import EPSILON, clip, ranking_score
from starweave.operators.block_scoring import BlockScorer, cosine_scores, mean_scores

# Recovering an angle from its cosine loses half of the significant digits.
_ANGLE_ERROR = 1e-6


@dataclass(frozen=True)
class SimilarityMeasure:
    """A scorer and its upper bound. With ``by_direction``, bounding boxes and queries are L2-normalized.

    ``unrelated`` is the ranking score of a holder that shares no token with the query. ``highest`` is the maximum
    possible ranking score.
    """

    scorer: BlockScorer
    bound: Column
    by_direction: bool
    unrelated: float
    highest: float


def co_rated_cosine(max_overlap: int | None) -> SimilarityMeasure:
    """Return the measure for cosine similarity over the first ``max_overlap`` shared tokens."""
    is_always_shared = F.col("everywhere") & (F.col("nth") <= (max_overlap or math.inf))
    bound = F.least(
        _cosine_bound_by_ranges(is_always_shared),
        _cosine_bound_by_gap(is_always_shared),
    )
    scorer = BlockScorer([(1, 1), (2, 0), (0, 2)], cosine_scores, max_overlap)
    return SimilarityMeasure(
        scorer, ranking_score(bound), by_direction=True, unrelated=0.0, highest=1e9
    )


def weighted_mean_measure() -> SimilarityMeasure:
    """Return the measure for the mean of a holder's values, weighted by the query's positive values.

    Ties are broken in favour of more shared tokens.
    """
    weight = F.col("value")
    high = F.col("high")
    everywhere = F.col("everywhere")
    shared_mean = F.try_divide(
        _sum_where(everywhere, weight * high), _sum_where(everywhere, weight)
    )
    bound = ranking_score(
        F.greatest(shared_mean, F.max(F.when(~everywhere, high)))
    ) + F.count("*") / (F.count("*") + 1)
    scorer = BlockScorer([(1, 1), (1, 0), (0, 0)], mean_scores)
    return SimilarityMeasure(
        scorer, bound, by_direction=False, unrelated=-math.inf, highest=math.inf
    )


def _cosine_bound_by_ranges(is_always_shared: Column) -> Column:
    """Bound the cosine by bounding the dot product and both norms independently.

    The bound is exact for identical profiles and can be negative.
    """
    x = F.col("value")
    low = F.col("low")
    high = F.col("high")
    max_dot = F.sum(F.greatest(x * low, x * high, F.when(~is_always_shared, 0.0)))
    min_denominator = F.sqrt(
        _sum_where(is_always_shared, x * x)
        * _sum_where(is_always_shared, _clamp_to_box(F.lit(0.0)) ** 2)
    )
    max_denominator = F.sqrt(F.sum(x * x) * F.sum(F.greatest(low * low, high * high)))
    # A negative dot product that is only floating-point noise before normalization gives a similarity of 0.
    is_negative = max_dot * F.min("shortest") * F.max("length") < -2 * EPSILON
    return (
        F.when(
            max_dot > 0, F.coalesce(F.try_divide(max_dot, min_denominator), F.lit(1.0))
        )
        .when(is_negative, max_dot / max_denominator)
        .otherwise(0.0)
    )


def _cosine_bound_by_gap(is_always_shared: Column) -> Column:
    """Bound the cosine using the gap vector from the query to the nearest point of the bounding box.

    Every holder has a larger projection onto the gap than the query does, so the angle between the query and any
    holder is at least the difference of their angles to the gap.
    """
    x = F.col("value")
    gap = _clamp_to_box(x) - x
    gap_norm = F.sqrt(_sum_where(is_always_shared, gap * gap))
    query_dot = _sum_where(is_always_shared, gap * x)
    holder_dot = query_dot + gap_norm * gap_norm
    # Only shared tokens count, and either vector's norm may be less than 1 when restricted to them.
    covers_all_tokens = F.count_if(is_always_shared) == F.max("widest")
    holder_norm = F.when((holder_dot >= 0) | covers_all_tokens, 1.0).otherwise(
        F.sqrt(_sum_where(is_always_shared, _clamp_to_box(F.lit(0.0)) ** 2))
    )
    query_norm = F.sqrt(
        F.when(query_dot >= 0, _sum_where(is_always_shared, x * x)).otherwise(
            F.sum(x * x)
        )
    )

    def angle_to_gap(dot: Column, norm: Column, default_cosine: float) -> Column:
        return F.acos(
            clip(
                F.coalesce(F.try_divide(dot, norm * gap_norm), F.lit(default_cosine)),
                -1.0,
                1.0,
            )
        )

    min_angle = (
        angle_to_gap(query_dot, query_norm, 1.0)
        - angle_to_gap(holder_dot, holder_norm, -1.0)
        - _ANGLE_ERROR
    )
    return F.cos(clip(min_angle, 0.0, math.pi / 2))


def _clamp_to_box(value: Column) -> Column:
    return F.least(F.greatest(value, "low"), "high")


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0.0))
