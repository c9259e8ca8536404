"""Explain factor model predictions as per-rating contributions (after Hu et al., ICDM 2008).

A user's vector solves A p = V^T r, where V holds the vectors of the businesses they rated, r holds their stars, and
A = V^T V + penalty * n * I. The prediction q^T p for a business with vector q is therefore a sum with one term for each
of the user's ratings: stars * (A^-1 q)^T v. Each term requires one small linear solve and a dot product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.vectors import dot
from starweave.models.alternating import normal_equations, with_solution
from starweave.models.factors import FactorModel
from starweave.operators import skew
from starweave.operators.ratings import (
    BUSINESS,
    PAIR_KEY,
    USER,
    distinct_pairs,
    select_kind,
    filter_valid_rows,
)
from starweave.workspace import materialize


def explain_predictions(
    model: FactorModel, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Decompose the prediction for each distinct pair into the contribution of each of its user's ``ratings``.

    Returns (user_id, business_id, rated_id, stars, contribution, prediction, business_features, rated_features), with
    one row per rating, however long the history. ``prediction`` is the sum of the pair's contributions. It matches
    the model's prediction if ``ratings`` is the training data. Otherwise it is what the model would predict after
    recomputing the user's vector, so new users and edited histories can be explained without a refit.

    Every valid rating of a trained business is used, including duplicates. A pair produces no rows if its business is
    untrained or its user has no such rating. In an implicit model, a rating has weight 1 + ``stars``.

    ``ratings`` may be the model's own encoded ``TrainingSet.ratings``, which are much smaller than rows with raw ids.
    """
    rank = model.settings.rank
    penalty = model.settings.penalty
    implicit = model.settings.implicit
    businesses = select_kind(
        model.factors, BUSINESS, business="idx", features="features"
    )
    if "user_id" in ratings.columns:
        valid_ratings = filter_valid_rows(ratings).select(
            F.col("user_id").alias(USER), "business_id", "stars"
        )
        history = materialize(valid_ratings.join(businesses, "business_id"))
        user_degrees = materialize(
            history.groupBy(USER).agg(F.count("*").alias("user_degree"))
        )
        history = history.join(user_degrees, USER)
        users = user_degrees.withColumn("user_id", F.col(USER))
    else:
        history = ratings.join(businesses, BUSINESS)
        users = select_kind(model.factors, USER, user="idx", user_degree="n_ratings")
    history = history.select(
        USER, "user_degree", F.col("business_id").alias("rated_id"), "stars", "features"
    )

    # Single-slice explicit histories are aggregated in the join. Other systems are precomputed and joined to the requests.
    history_to_precompute = history.filter(
        (F.col("user_degree") > skew.SLICE_ROWS) | F.lit(implicit)
    )
    systems = materialize(
        normal_equations(
            history_to_precompute, USER, rank, penalty, businesses if implicit else None
        )
    )
    requested_pairs = distinct_pairs(pairs).join(
        select_kind(model.factors, BUSINESS, business_features="features"),
        "business_id",
    )
    requests = materialize(
        requested_pairs.join(
            users.join(systems.drop("n_ratings"), USER, "left"), "user_id"
        )
    )
    v = [F.col("features")[i] for i in range(rank)]
    slice_sums = {
        "slice_matrix": [
            v[i] * v[j] + penalty * (i == j)
            for i in range(rank)
            for j in range(i, rank)
        ],
        "slice_right_side": [component * F.col("stars") for component in v],
    }
    terms = skew.tiled_join(
        requests,
        history,
        USER,
        "user_degree",
        member="rated_id",
        row="business_id",
        **slice_sums,
    )
    terms = terms.withColumns(
        {name: F.coalesce(name, f"slice_{name}") for name in ("matrix", "right_side")}
    )

    rating_weight = F.col("stars") + 1 if implicit else F.col("stars")
    return with_solution(terms, "business_features", rank, "weights").select(
        *PAIR_KEY,
        "rated_id",
        "stars",
        (rating_weight * dot("weights", "features", rank)).alias("contribution"),
        # The right-hand side already sums over the history, so a request's terms never need shuffling to one task.
        dot("weights", "right_side", rank).alias("prediction"),
        "business_features",
        F.col("features").alias("rated_features"),
    )
