"""ALS training that checkpoints every iteration, so it can be resumed after an interruption and inspected later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.vectors import dot
from starweave.models import alternating
from starweave.models.als import VECTORS_SCHEMA, TrainingSet, half_step
from starweave.models.factors import AlsSettings
from starweave.models.rating_blocks import rating_blocks
from starweave.operators.encoding import encode_ids
from starweave.operators.frames import build_category_grid, union_all
from starweave.operators.matrix import other_kind
from starweave.operators.ratings import (
    BUSINESS,
    USER,
    average_by_business,
    union_splits,
    filter_valid_rows,
)
from starweave.operators.skew import repartition_full_width
from starweave.sources.folders import CommittableFolder
from starweave.workspace import materialize

SPLITS = ("train", "test")


def fit_with_checkpoints(
    training_set: TrainingSet, settings: AlsSettings, checkpoint_dir: str
) -> list[DataFrame]:
    """Return the factor vectors after each iteration, reusing checkpoints committed under ``checkpoint_dir``.

    Checkpoints are keyed by a fingerprint of the ratings and settings, so changed input restarts training. User
    vectors include the ``squares`` column (sum of squared errors) from ``half_step``.
    """
    spark = training_set.ratings.sparkSession
    checksum = training_set.ratings.agg(
        F.sum(F.xxhash64(USER, BUSINESS, "stars").cast("decimal(38, 0)"))
    ).first()[0]
    run_key = f"rank{settings.rank}-penalty{settings.penalty}-seed{settings.seed}-{int(checksum or 0) % 2**64:016x}"
    factors = {USER: training_set.start_vectors(settings)}
    history = []
    with rating_blocks(training_set.ratings, training_set.largest_degree) as layout:
        for iteration in range(1, settings.iterations + 1):
            for kind in (BUSINESS, USER):
                checkpoint = CommittableFolder(
                    spark, f"{checkpoint_dir}/{run_key}/step-{iteration:04d}-{kind}"
                )
                if not checkpoint.is_committed():
                    vectors = half_step(
                        layout, kind, factors[other_kind(kind)], settings
                    )
                    (
                        vectors if kind == USER else vectors.drop("squares")
                    ).write.parquet(checkpoint.path, "overwrite")
                    checkpoint.commit()
                factors[kind] = spark.read.schema(
                    f"{VECTORS_SCHEMA}, squares double"
                ).parquet(checkpoint.path)
            history.append(union_all(factors.values()))
    return history


def compute_training_curve(
    train: DataFrame,
    test: DataFrame,
    checkpoint_dir: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Return (round_no, n_train, n_test, objective, train_rmse, test_rmse) per iteration of explicit-feedback ALS.

    The objective is the training loss: the sum of squared training errors plus all regularisation terms.
    """
    if settings.implicit:
        raise ValueError(
            "the curve measures errors in stars, which an implicit fit does not predict"
        )
    training_set = TrainingSet.encode(average_by_business(train))
    snapshots = fit_with_checkpoints(training_set, settings, checkpoint_dir)
    history = union_all(
        snapshot.withColumn("round_no", F.lit(i))
        for i, snapshot in enumerate(snapshots, start=1)
    )
    weighted_squared_norm = F.col("n_ratings") * dot(
        "features", "features", settings.rank
    )
    # Training already aggregated the squared errors locally for all users except hot (skewed) ones.
    is_preaggregated = (F.col("kind") == USER) & (
        F.col("n_ratings") <= alternating.LANE_ROWS
    )
    fit_terms = history.select(
        "round_no",
        (settings.penalty * weighted_squared_norm).alias("penalties"),
        F.when(is_preaggregated, F.col("n_ratings")).alias("n_train"),
        F.when(is_preaggregated, F.col("squares")).alias("train_squares"),
    )
    terms = union_all(
        [
            fit_terms,
            _test_and_hot_user_errors(training_set, history, test, settings.rank),
        ]
    )
    sums = terms.groupBy("round_no").agg(
        *[F.sum(name).alias(name) for name in terms.columns[1:]]
    )
    rmse_exprs = [
        f"sqrt({split}_squares / n_{split}) AS {split}_rmse" for split in SPLITS
    ]
    return (
        build_category_grid(
            train.sparkSession, round_no=range(1, settings.iterations + 1)
        )
        .join(sums, "round_no", "left")
        .selectExpr(
            "round_no",
            "n_train",
            "n_test",
            "train_squares + penalties AS objective",
            *rmse_exprs,
        )
        .fillna(0, ["n_train", "n_test", "objective"])
    )


def _test_and_hot_user_errors(
    training_set: TrainingSet, history: DataFrame, test: DataFrame, rank: int
) -> DataFrame:
    """Return the per-iteration n_<split> and <split>_squares terms for test rows and hot users' training ratings."""
    encoded_test = encode_ids(filter_valid_rows(test), training_set.dictionary)
    ratings = union_splits(
        training_set.ratings.filter(
            F.col("user_degree") > alternating.LANE_ROWS
        ).select(USER, BUSINESS, "stars"),
        encoded_test.selectExpr(
            "user_idx AS user", "business_idx AS business", "stars"
        ),
    )
    users, businesses = (
        history.filter(F.col("kind") == kind).selectExpr(
            f"idx AS {kind}", "round_no", "features"
        )
        for kind in (USER, BUSINESS)
    )
    # Collect each user's vectors into one array, so the ratings are joined once instead of once per iteration.
    vector_history = F.sort_array(F.collect_list(F.struct("round_no", "features")))[
        "features"
    ]
    user_histories = (
        repartition_full_width(users, USER)
        .groupBy(USER)
        .agg(vector_history.alias("track"))
    )
    if training_set.largest_degree[USER] > alternating.LANE_ROWS:
        # AQE only splits a skewed join key when the other side is a materialized table.
        user_histories = materialize(user_histories)
    residual = F.col("stars") - dot("track[round_no - 1]", "features", rank)
    terms = [
        F.when(F.col("split") == split, term).alias(name)
        for split in SPLITS
        for name, term in (
            (f"n_{split}", F.lit(1)),
            (f"{split}_squares", residual * residual),
        )
    ]
    return (
        ratings.join(user_histories, USER)
        .join(businesses, BUSINESS)
        .select("round_no", *terms)
    )
