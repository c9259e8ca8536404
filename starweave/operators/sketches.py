"""Estimates from fixed-size sketches, for sizing a job before running it. All functions take raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.frames import build_category_grid
from starweave.operators.matrix import other_kind
from starweave.operators.ratings import (
    BUSINESS,
    PAIR_KEY,
    USER,
    unpivot_by_kind,
    distinct_pairs,
    union_splits,
    filter_valid_rows,
)
from starweave.operators.skew import salted_join
from starweave.operators.statistics import SPLITS
from starweave.workspace import materialize


def estimate_cardinalities(
    train: DataFrame, test: DataFrame, precision: int = 16
) -> DataFrame:
    """Estimate distinct users, businesses and pairs per split in one scan, shuffling only HyperLogLog sketches.

    The relative standard error is about 1 / sqrt(2 ** precision).
    """
    # Hash the keys first, because sketches skip empty strings, which are valid ids.
    keys = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_pairs": PAIR_KEY,
    }
    sketches = (
        filter_valid_rows(union_splits(train, test))
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(F.xxhash64(*columns), precision).alias(name)
                for name, columns in keys.items()
            ],
        )
    )
    estimates = (
        sketches.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys
            ],
        )
    )
    return (
        build_category_grid(train.sparkSession, split=SPLITS)
        .join(estimates, "split", "left")
        .fillna(0)
    )


def find_hot_ids(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return (kind, id, n_rows, n_total) for the ids that account for at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per kind and a second scan counts only
    those, so the full set of ids is never shuffled.
    """
    valid_df = filter_valid_rows(df)
    frequent_users, frequent_businesses = valid_df.freqItems(
        PAIR_KEY, min_share / 2
    ).first()
    # Map all other ids to a single null id per kind, so their rows still count toward the total.
    candidates = valid_df.select(
        F.when(F.col("user_id").isin(frequent_users), F.col("user_id")).alias(
            "user_id"
        ),
        F.when(
            F.col("business_id").isin(frequent_businesses), F.col("business_id")
        ).alias("business_id"),
    )
    return (
        unpivot_by_kind(candidates)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n_total", F.expr("sum(n_rows) OVER (PARTITION BY kind)"))
        .filter(
            F.col("id").isNotNull() & (F.col("n_rows") / F.col("n_total") >= min_share)
        )
    )


def estimate_neighborhood_sizes(df: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate each id's neighbor count, returning (kind, id, n_ratings, n_neighbors).

    Neighbors are users who rated the same business, or businesses rated by the same user. Each id of the other kind
    gets a HyperLogLog sketch of at most ``2 ** precision`` bytes, and each id unions the sketches it is linked to.
    The cost is linear in the number of ratings, whereas enumerating the pairs would be quadratic.
    """
    pairs = materialize(distinct_pairs(filter_valid_rows(df)))

    def estimate_for_kind(kind: str) -> DataFrame:
        id_col = f"{kind}_id"
        other_id_col = f"{other_kind(kind)}_id"
        sketch = F.hll_sketch_agg(F.xxhash64(id_col), precision).alias("sketch")
        sketches = materialize(
            pairs.groupBy(other_id_col).agg(F.count("*").alias("size"), sketch)
        )
        sized_pairs = pairs.join(sketches.drop("sketch"), other_id_col)
        n_neighbors = F.greatest(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1, F.lit(0)
        )
        return (
            salted_join(sketches, sized_pairs, [other_id_col], "size", id_col)
            .groupBy(F.lit(kind).alias("kind"), F.col(id_col).alias("id"))
            .agg(F.count("*").alias("n_ratings"), n_neighbors.alias("n_neighbors"))
        )

    return estimate_for_kind(USER).unionByName(estimate_for_kind(BUSINESS))
