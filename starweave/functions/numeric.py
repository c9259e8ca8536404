"""Numeric column expressions with consistent handling of nulls and floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute values below this tolerance are floating-point noise: they are treated as zero and never affect a ranking.
EPSILON = 1e-9

# An ASCII decimal number with optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"

EXACT_PARTS_SCHEMA = "magnitude int, n bigint, amount decimal(38, 18)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < math.inf


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. Stricter than a cast, which also accepts '4.0f' or 'NaN'."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def snap_to_zero(value: Column | str) -> Column:
    """Return exactly 0 if the absolute value is below ``EPSILON``, otherwise ``value``."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(as_column(value))


def ranking_score(score: Column | str) -> Column:
    """Return a sort key: the score scaled by 1e9 and rounded, so that floating-point noise can't break ties."""
    return F.rint(as_column(score) * 1e9)


def score_desc(score: Column | str) -> Column:
    return ranking_score(score).desc()


def cosine_from_sums(
    dot_product: Column, sum_squares_x: Column, sum_squares_y: Column
) -> Column:
    """Compute cosine similarity from precomputed sums; 0 if the dot product is null or within ``EPSILON`` of zero."""
    return F.when(
        F.abs(dot_product) >= EPSILON,
        dot_product / F.sqrt(sum_squares_x * sum_squares_y),
    ).otherwise(0.0)


def cosine_similarity(x: Column, y: Column) -> Column:
    """Aggregate function: return the cosine similarity of two columns within a group."""
    return cosine_from_sums(F.sum(x * y), F.sum(x * x), F.sum(y * y))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate function: return sum(weight * value) / sum(abs(weight)), or null if all weights are zero."""
    return F.try_divide(
        F.sum(as_column(weight) * as_column(value)), F.sum(F.abs(weight))
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))


def exact_parts(value: Column | str, sign: Column) -> list[Column]:
    """Return the ``EXACT_PARTS_SCHEMA`` columns that add a value to a running mean, or retract it if ``sign`` is -1.

    When summed by ``magnitude``, the decimal amounts cancel exactly, so retracting a value leaves no residual
    rounding error, regardless of its size.
    """
    magnitude = (F.floor(F.log10(F.greatest(F.abs(value), F.lit(1.0))) / 6) * 6).cast(
        "int"
    )
    amount = (sign * as_column(value) / F.pow(10.0, magnitude)).cast("decimal(38, 18)")
    return [
        magnitude.alias("magnitude"),
        sign.cast("long").alias("n"),
        amount.alias("amount"),
    ]


def exact_mean() -> Column:
    """Aggregate function: return the mean from ``exact_parts`` summed to one row per magnitude; null if empty."""
    return F.try_divide(
        F.sum(F.col("amount").cast("double") * F.pow(10.0, "magnitude")), F.sum("n")
    )


def clip(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def uniform_hash(*values: Column | str) -> Column:
    """Hash the values to a number in [0, 1). The result is deterministic across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)
