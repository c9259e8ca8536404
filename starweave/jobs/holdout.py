"""Split rating files into training and test sets for the prediction jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.ranking import with_position
from starweave.operators.ratings import PAIR_KEY, average_duplicates, union_splits
from starweave.sources.delimited import read_ratings
from starweave.sources.exports import write_ratings
from starweave.workspace import run_concurrently, materialize, scratch_scope


def assign_holdout_split(raw_ratings: DataFrame, one_in: int = 5) -> DataFrame:
    """Return (user_id, business_id, stars, split) for each distinct pair, averaging duplicate ratings.

    One in ``one_in`` of each user's pairs, rounded down, is sampled for 'test', ordered by an MD5 hash of both ids.
    If all of a business's ratings are sampled, the last in hash order stays in 'train'. As a result, every test id
    appears in 'train', but no test pair does.
    """
    if one_in < 2:
        raise ValueError(f"one_in must be at least 2, not {one_in}")
    ratings = average_duplicates(raw_ratings).withColumn(
        "lot", F.md5(F.concat_ws(":", *PAIR_KEY))
    )
    ranked = with_position(ratings, ["user_id"], ["lot", "business_id"])
    quotas = materialize(
        ranked.groupBy("user_id").agg(F.expr(f"count(*) div {one_in:d}").alias("quota"))
    )
    flagged = materialize(
        ranked.join(quotas, "user_id").withColumn(
            "is_drawn", F.expr("position < quota")
        )
    )
    forced_train_pairs = (
        flagged.groupBy("business_id")
        .agg(
            F.every("is_drawn").alias("is_put_back"),
            F.max(F.struct("lot", "user_id"))["user_id"].alias("user_id"),
        )
        .filter("is_put_back")
    )
    split = F.when(F.col("is_drawn") & F.isnull("is_put_back"), "test").otherwise(
        "train"
    )
    return flagged.join(forced_train_pairs, PAIR_KEY, "left").select(
        *PAIR_KEY, "stars", split.alias("split")
    )


def run_holdout_split(
    spark: SparkSession,
    ratings_path: str,
    train_output: str,
    test_output: str,
    one_in: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Overwrite both output directories with the splits from ``assign_holdout_split`` and return the written rows.

    Malformed lines go to ``<train_output>.quarantine``. With ``strict``, they fail the job before any output changes.
    """
    with scratch_scope():
        pairs = assign_holdout_split(
            read_ratings(
                spark, ratings_path, f"{train_output.rstrip('/')}.quarantine", strict
            ),
            one_in,
        )
        run_concurrently(
            spark,
            lambda: write_ratings(pairs.filter("split = 'train'"), train_output),
            lambda: write_ratings(pairs.filter("split = 'test'"), test_output),
        )
    return union_splits(
        read_ratings(spark, train_output), read_ratings(spark, test_output)
    ).select(pairs.columns)
