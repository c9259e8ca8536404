"""Exact summary statistics for rating tables. All functions take raw rows and filter out the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.frames import build_category_grid
from starweave.operators.ratings import (
    BUSINESS,
    PAIR_KEY,
    USER,
    unpivot_by_kind,
    distinct_pairs,
    select_kind,
    union_splits,
    filter_valid_rows,
)
from starweave.workspace import materialize

SPLITS = ("train", "test", "all")


def degrees(ratings_df: DataFrame) -> DataFrame:
    """Return (kind, id, degree), counting distinct businesses per user and distinct users per business."""
    return (
        unpivot_by_kind(distinct_pairs(filter_valid_rows(ratings_df)))
        .groupBy("kind", "id")
        .agg(F.count("*").alias("degree"))
    )


def with_degrees(pairs_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``user_degree`` and ``business_degree`` from the training data, using 0 for ids not seen in training."""
    degrees_df = materialize(degrees(train_df))
    return (
        pairs_df.join(
            select_kind(degrees_df, BUSINESS, business_degree="degree"),
            "business_id",
            "left",
        )
        .join(select_kind(degrees_df, USER, user_degree="degree"), "user_id", "left")
        .fillna(0, ["user_degree", "business_degree"])
    )


def summarize_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return row count, distinct pair, user and business counts, mean stars and density for each split and their union."""
    valid_df = filter_valid_rows(union_splits(train_df, test_df))
    pair_totals_df = valid_df.groupBy(*PAIR_KEY).agg(
        *[
            F.count_if(F.col("split") == split).alias(f"{split}_rows")
            for split in SPLITS[:2]
        ],
        *[
            F.sum(F.when(F.col("split") == split, F.col("stars")).otherwise(0)).alias(
                f"{split}_stars"
            )
            for split in SPLITS[:2]
        ],
    )
    per_split_df = pair_totals_df.selectExpr(
        *PAIR_KEY,
        """stack(3, 'train', train_rows, train_stars, 'test', test_rows, test_stars,
                    'all', train_rows + test_rows, train_stars + test_stars) AS (split, n_rows, total_stars)""",
    ).filter("n_rows > 0")
    id_totals_df = (
        unpivot_by_kind(per_split_df, "split", "n_rows", "total_stars")
        .groupBy("split", "kind", "id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_stars").alias("total_stars"),
        )
    )
    is_user = F.col("kind") == USER
    split_totals_df = id_totals_df.groupBy("split").agg(
        *[
            F.sum(F.when(is_user, F.col(name))).alias(name)
            for name in ("n_rows", "n_pairs", "total_stars")
        ],
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_businesses"),
    )
    count_cols = ["n_rows", "n_pairs", "n_users", "n_businesses"]
    return (
        build_category_grid(train_df.sparkSession, split=SPLITS)
        .join(split_totals_df, "split", "left")
        .select(
            "split",
            *count_cols,
            (F.col("total_stars") / F.col("n_rows")).alias("mean_stars"),
            (
                F.col("n_pairs")
                / (F.col("n_users").cast("double") * F.col("n_businesses"))
            ).alias("density"),
        )
        .fillna(0, count_cols)
    )


def compute_request_coverage(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each distinct test pair with its row count and whether its user, business and the pair appear in training."""
    test_pairs_df = (
        filter_valid_rows(test_df).groupBy(*PAIR_KEY).agg(F.count("*").alias("n_rows"))
    )
    train_pairs_df = distinct_pairs(filter_valid_rows(train_df)).withColumn(
        "trained", F.lit(True)
    )
    return with_degrees(
        test_pairs_df.join(train_pairs_df, PAIR_KEY, "left"), train_df
    ).select(
        *PAIR_KEY,
        "n_rows",
        (F.col("user_degree") > 0).alias("known_user"),
        (F.col("business_degree") > 0).alias("known_business"),
        F.col("trained").isNotNull().alias("in_training"),
    )


def degree_classes(ratings_df: DataFrame) -> DataFrame:
    """Count ids, ratings and co-rating pairs per kind and power-of-two degree bucket."""
    degree_from = F.expr("shiftleft(1L, length(bin(degree)) - 1)")
    return (
        degrees(ratings_df)
        .groupBy("kind", degree_from.alias("degree_from"))
        .agg(
            F.count("*").alias("n_ids"),
            F.sum("degree").alias("n_ratings"),
            F.max("degree").alias("max_degree"),
            F.expr("sum(degree * (degree - 1) div 2)").alias("n_co_ratings"),
        )
    )
