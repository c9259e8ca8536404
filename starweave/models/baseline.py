"""Bias baseline model: global mean rating plus user bias plus business bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import snap_to_zero
from starweave.models.alternating import rating_layout
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ratings import BUSINESS, PAIR_KEY, USER
from starweave.workspace import materialize


def fit_biases(
    matrix: RatingMatrix, iterations: int = 10, damping: float = 5.0
) -> tuple[DataFrame, DataFrame]:
    """Fit (user, user_bias) and (business, business_bias) by alternating updates from zero, businesses first.

    ``damping`` is added to each id's rating count, which shrinks the biases of ids with few ratings towards 0.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")

    def build_bias_update(kind: str, _: DataFrame) -> list[str]:
        bias_sql = f"sum(stars - {matrix.mean_stars!r}D - bias) / (count(*) + {float(damping)!r}D)"
        return [
            f"SELECT `{kind}` AS idx, count(*) AS n_ratings, {bias_sql} AS bias FROM {{}} GROUP BY `{kind}`"
        ]

    initial_biases = matrix.users.selectExpr(
        "user AS idx", "user_degree AS n_ratings", "0D AS bias"
    )
    with rating_layout(
        matrix.entries, {kind: matrix.largest_degree(kind) for kind in (USER, BUSINESS)}
    ) as layout:
        business_biases, user_biases = layout.alternate(
            initial_biases, build_bias_update, iterations
        )
        user_biases = materialize(
            user_biases.selectExpr("idx AS user", "bias AS user_bias")
        )
    return user_biases, business_biases.selectExpr(
        "idx AS business", "bias AS business_bias"
    )


def predict_bias_baseline(
    matrix: RatingMatrix, pairs: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return (user_id, business_id, user_bias, business_bias, prediction) per distinct pair. Untrained ids have bias 0."""
    user_biases, business_biases = fit_biases(matrix, iterations, damping)
    bias_cols = ["user_bias", "business_bias"]
    prediction = matrix.mean_stars + F.col("user_bias") + F.col("business_bias")
    return (
        matrix.look_up(pairs)
        .join(business_biases, "business", "left")
        .join(user_biases, "user", "left")
        .fillna(0.0, bias_cols)
        .select(
            *PAIR_KEY,
            *[snap_to_zero(name).alias(name) for name in bias_cols],
            snap_to_zero(prediction).alias("prediction"),
        )
    )
