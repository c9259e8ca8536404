"""Evaluation metrics for predictions and recommendation lists, measured on held-out ratings.

*Scored* rows have both ``stars`` and ``prediction``. *Logged* predictions are raw rows of
(model_name, user_id, business_id, prediction) and may contain duplicate pairs.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import exp, factorial, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import (
    score_desc,
    ranking_score,
    root_mean_square,
    uniform_hash,
)
from starweave.operators.frames import build_category_grid, union_all
from starweave.operators.ranking import top_k
from starweave.operators.ratings import PAIR_KEY, average_duplicates, filter_valid_rows
from starweave.operators.skew import repartition_full_width
from starweave.operators.statistics import with_degrees
from starweave.workspace import materialize

MIN_LIKED_STARS = 4.0
ACTIVITY_BANDS = (0, 1, 5, 20, 100)
MAX_ERROR_BAND = 4


def error() -> Column:
    return F.col("stars") - F.col("prediction")


def score(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each valid test row to its pair's prediction. A test pair that occurs m times yields m rows."""
    return filter_valid_rows(test).join(predictions, PAIR_KEY)


def rmse(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return (n, mse, rmse), overall or per group. For empty input, n is 0 and the errors are null."""
    mse = F.avg(error() * error())
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n"), mse.alias("mse"), F.sqrt(mse).alias("rmse")
    )


def rmse_with_fallbacks(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return (n, n_fallback, rmse) per group, for predictions with ``is_fallback``. The RMSE includes fallbacks."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if("is_fallback").alias("n_fallback"),
        root_mean_square(error()).alias("rmse"),
    )


def average_predictions(logged: DataFrame) -> DataFrame:
    """Return the mean of the valid predictions for each model and pair."""
    return (
        filter_valid_rows(logged, "prediction")
        .groupBy("model_name", *PAIR_KEY)
        .agg(F.avg("prediction").alias("prediction"))
    )


def error_and_coverage(logged: DataFrame, test: DataFrame) -> DataFrame:
    """Per model, count matched and unmatched test rows and extra predictions, and compute the error on the matches."""
    test = filter_valid_rows(test)
    n = F.count("stars")
    mse = F.avg(error() * error())
    per_model = (
        average_predictions(logged)
        .join(test, PAIR_KEY, "left")
        .groupBy("model_name")
        .agg(n.alias("n"), (F.count("*") - n).alias("n_extra"), mse.alias("mse"))
    )
    n_missing = test.agg(F.count("*")).scalar() - F.col("n")
    return per_model.select(
        "model_name",
        "n",
        n_missing.alias("n_missing"),
        "n_extra",
        "mse",
        F.sqrt("mse").alias("rmse"),
    )


def error_bands(logged: DataFrame, test: DataFrame) -> DataFrame:
    """Return a histogram of absolute error per model, in one-star bands.

    The last band is open-ended, and empty bands are included.
    """
    band = F.floor(F.round(F.least(F.abs(error()), F.lit(float(MAX_ERROR_BAND))), 9))
    counts = F.array(
        *[F.count_if(F.col("band") == i) for i in range(MAX_ERROR_BAND + 1)]
    )
    return (
        score(test, average_predictions(logged))
        .withColumn("band", band)
        .groupBy("model_name")
        .agg(counts.alias("counts"), F.count("*").alias("total"))
        .select("model_name", "total", F.posexplode("counts").alias("band", "n"))
        .select("model_name", "band", "n", (F.col("n") / F.col("total")).alias("share"))
    )


def error_by_activity(
    logged: DataFrame,
    test: DataFrame,
    train: DataFrame,
    bands: Sequence[int] = ACTIVITY_BANDS,
) -> DataFrame:
    """Compute each model's error by the user's and business's training rating counts. ``bands`` are lower bounds."""

    def bucketize(degree_col: str) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(degree_col) >= start, start)
                for start in sorted(bands, reverse=True)
            ]
        )

    return (
        score(with_degrees(test, train), average_predictions(logged))
        .groupBy(
            "model_name",
            bucketize("user_degree").alias("user_band"),
            bucketize("business_degree").alias("business_band"),
        )
        .agg(
            F.count("*").alias("n"),
            root_mean_square(error()).alias("rmse"),
            F.avg(F.abs(error())).alias("mae"),
        )
    )


def ranking_quality(logged: DataFrame, test: DataFrame, k: int = 10) -> DataFrame:
    """Compute NDCG@k and mean reciprocal rank per model, over users with 2+ scored test pairs, at least one liked."""
    user_keys = ["model_name", "user_id"]
    is_liked = F.col("stars") >= MIN_LIKED_STARS
    scored = materialize(
        score(average_duplicates(test).drop("n_rows"), average_predictions(logged))
    )
    sort_key = F.struct(-ranking_score("prediction"), "business_id")
    eligible_users = materialize(
        scored.groupBy(*user_keys)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_liked).alias("n_liked"),
            F.min(F.when(is_liked, sort_key)).alias("first_liked"),
        )
        .filter("n >= 2 AND n_liked >= 1")
    )
    # The first liked pair may rank outside the top k, so its position is counted instead of read from a sorted list.
    positions = (
        scored.join(eligible_users, user_keys)
        .groupBy(*user_keys, "n_liked")
        .agg(F.count_if(sort_key <= F.col("first_liked")).alias("first_position"))
    )
    dcg = (
        top_k(scored, user_keys, [score_desc("prediction"), "business_id"], k)
        .groupBy(*user_keys)
        .agg(
            F.sum(F.when(is_liked, 1 / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias(
                "gain"
            )
        )
    )
    ideal_dcg_values = list(
        accumulate(1 / log2(position + 1) for position in range(1, k + 1))
    )
    ideal_dcg = F.element_at(
        F.lit(ideal_dcg_values), F.least("n_liked", F.lit(k)).cast("int")
    )
    return (
        positions.join(dcg, user_keys)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_users"),
            F.avg(F.col("gain") / ideal_dcg).alias("ndcg"),
            F.avg(1 / F.col("first_position")).alias("mrr"),
        )
    )


def rmse_intervals(
    logged: DataFrame,
    test: DataFrame,
    confidence: float = 0.95,
    resamples: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Compute each model's RMSE with a user-level bootstrap confidence interval.

    Uses the Poisson bootstrap (Chamandy et al., 2012): each user gets a Poisson(1) weight in each resample. This
    approximates sampling users with replacement and gives the same interval on every run. Resamples are partially
    aggregated within each task, so only one row per task and resample is shuffled.
    """
    user_errors = (
        score(test, average_predictions(logged))
        .groupBy("model_name", "user_id")
        .agg(F.count("*").alias("n"), F.sum(error() ** 2).alias("squares"))
        .withColumns({"n_users": F.lit(1), "user": F.xxhash64(F.lit(seed), "user_id")})
    )
    poisson_cdf = accumulate(exp(-1) / factorial(k) for k in range(12))
    # Resample 0 includes every user exactly once and yields the point estimates.
    is_full_sample = F.col("resample") == 0
    weight = F.when(is_full_sample, 1).otherwise(
        sum((F.col("draw") >= cutoff).cast("int") for cutoff in poisson_cdf)
    )
    resampled = (
        repartition_full_width(user_errors, "user")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("draw", uniform_hash("user", "resample"))
        .withColumn("times", weight)
        .groupBy("model_name", "resample")
        .agg(
            *[
                F.sum(F.col("times") * F.col(name)).alias(name)
                for name in ("n_users", "n", "squares")
            ]
        )
        .withColumn("rmse", F.sqrt(F.try_divide("squares", "n")))
    )

    def point_estimate(name: str) -> Column:
        return F.max(F.when(is_full_sample, F.col(name)))

    def quantile(probability: float) -> Column:
        return F.percentile(F.when(~is_full_sample, F.col("rmse")), probability)

    return resampled.groupBy("model_name").agg(
        *[point_estimate(name).alias(name) for name in ("n", "n_users", "rmse")],
        quantile((1 - confidence) / 2).alias("rmse_low"),
        quantile((1 + confidence) / 2).alias("rmse_high"),
    )


def recommendation_list_quality(
    lists: Mapping[str, DataFrame], test: DataFrame, train: DataFrame
) -> DataFrame:
    """Compute hit rate, recall and the number of distinct recommended businesses per method.

    The targets are the liked test pairs that do not appear in the training data.
    """
    liked = average_duplicates(test).filter(F.col("stars") >= MIN_LIKED_STARS)
    targets = liked.join(filter_valid_rows(train), PAIR_KEY, "left_anti").withColumn(
        "method", F.explode(F.lit(list(lists)))
    )
    labeled_dfs = [
        df.select(F.lit(method).alias("method"), *PAIR_KEY)
        for method, df in lists.items()
    ]
    recommendations = materialize(union_all(labeled_dfs))
    hit_metrics = (
        targets.join(
            recommendations.withColumn("hit", F.lit(True)),
            ["method", *PAIR_KEY],
            "left",
        )
        .groupBy("method", "user_id")
        .agg(F.count("*").alias("n_targets"), F.count("hit").alias("n_hits"))
        .groupBy("method")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n_hits").alias("n_hits"),
            F.avg((F.col("n_hits") > 0).cast("double")).alias("hit_rate"),
            F.avg(F.col("n_hits") / F.col("n_targets")).alias("recall"),
        )
    )
    coverage = recommendations.groupBy("method").agg(
        F.count_distinct("business_id").alias("n_businesses")
    )
    methods = build_category_grid(test.sparkSession, method=list(lists))
    return (
        methods.join(hit_metrics, "method", "left")
        .join(coverage, "method", "left")
        .fillna(0, ["n_users", "n_hits", "n_businesses"])
    )
