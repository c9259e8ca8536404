"""Validation and deduplication of raw rating rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import is_finite
from starweave.operators.skew import LANE_ROWS, assign_slice

PAIR_KEY = ["user_id", "business_id"]
USER, BUSINESS = "user", "business"

# The nominal rating scale. Values outside it are kept; it only bounds predictions when clipping is enabled.
LOWEST_STARS = 1.0
MIDDLE_STARS = 3.0
HIGHEST_STARS = 5.0

# Hot businesses are detected by sampling one pair in this many. This only affects partitioning.
SPOT_ONE_IN = 1024
# Salt column that, together with business_id, determines a rating's partition after ``average_by_business``.
BUSINESS_SALT = "business_lane"


def as_ratings(df: DataFrame, user: str, business: str, stars: str) -> DataFrame:
    """Project a table onto the (user_id, business_id, stars) schema. Non-numeric ratings become null."""
    return df.select(
        F.col(user).cast("string").alias("user_id"),
        F.col(business).cast("string").alias("business_id"),
        F.col(stars).try_cast("double").alias("stars"),
    )


def has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("business_id").isNotNull()


def missing_id_reason() -> Column:
    """Return the rejection reason for a row with a null id. Further ``when`` branches can be chained on."""
    return F.when(F.col("user_id").isNull(), "null_user_id").when(
        F.col("business_id").isNull(), "null_business_id"
    )


def filter_valid_rows(rows: DataFrame, value: str = "stars") -> DataFrame:
    """Return the rows with both ids and a finite ``value``."""
    return rows.filter(has_both_ids() & is_finite(value))


def filter_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the rating rows that ``filter_valid_rows`` rejects, each with a ``reason``."""
    reason = (
        missing_id_reason()
        .when(F.col("stars").isNull(), "null_stars")
        .when(~is_finite("stars"), "not_finite")
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def average_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate to one rating per user and business by averaging the valid rows, counted in ``n_rows``."""
    return (
        filter_valid_rows(rows)
        .groupBy(*PAIR_KEY)
        .agg(F.avg("stars").alias("stars"), F.count("*").alias("n_rows"))
    )


def average_by_business(rows: DataFrame, keep_lanes: bool = False) -> DataFrame:
    """Deduplicate like ``average_duplicates``, partitioning the result by business and salting hot businesses.

    Counting and indexing the businesses then shuffles each id once instead of once per rating. ``rows`` is read twice.
    ``keep_lanes`` retains the ``BUSINESS_SALT`` column for use by ``replace_ids``.
    """
    rows = filter_valid_rows(rows).select(*PAIR_KEY, "stars")
    sampled = rows.filter(F.xxhash64(*PAIR_KEY) % SPOT_ONE_IN == 0).groupBy(
        "business_id"
    )
    hot_businesses = sampled.agg((F.count("*") * SPOT_ONE_IN).alias("size")).filter(
        F.col("size") > LANE_ROWS
    )
    salt = assign_slice("user_id", "size", LANE_ROWS).alias(BUSINESS_SALT)
    salted = rows.join(F.broadcast(hot_businesses), "business_id", "left").select(
        *rows.columns, salt
    )
    pairs = salted.repartition("business_id", BUSINESS_SALT).groupBy(
        *PAIR_KEY, BUSINESS_SALT
    )
    averaged = pairs.agg(F.avg("stars").alias("stars"), F.count("*").alias("n_rows"))
    return averaged if keep_lanes else averaged.drop(BUSINESS_SALT)


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, business_id) pairs without labels, as input for a predictor."""
    return rows.filter(has_both_ids()).select(*PAIR_KEY).distinct()


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables, keeping duplicates, and prepend a ``split`` column."""
    return train.select(F.lit("train").alias("split"), "*").unionByName(
        test.select(F.lit("test").alias("split"), "*")
    )


def unpivot_by_kind(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Unpivot each row into two (kind, id) rows, so users and businesses can be processed in one pass."""
    return rows.select(
        F.stack(F.lit(2), F.lit(USER), "user_id", F.lit(BUSINESS), "business_id").alias(
            "kind", "id"
        ),
        *extra_cols,
    )


def select_kind(df: DataFrame, kind: str, **aliases: str) -> DataFrame:
    """Filter a (kind, id) table to one kind, selecting the join key ``<kind>_id`` and each ``new_name="column"``."""
    columns = [F.col(column).alias(name) for name, column in aliases.items()]
    return df.filter(F.col("kind") == kind).select(
        F.col("id").alias(f"{kind}_id"), *columns
    )


def replace_ids(
    rows: DataFrame, ids: DataFrame, index_col: str, **extra_cols: str
) -> DataFrame:
    """Replace both ids with columns from a (kind, id) lookup table, which must contain every id.

    ``index_col`` becomes user and business, and each ``name="column"`` becomes user_<name> and business_<name>.
    Rows are shuffled with 8-byte hashes in place of their ids, unless there is a hash collision within a kind. Rows
    that have a ``BUSINESS_SALT`` column are joined to their business without a reshuffle, and that column is dropped.
    """
    collisions = ids.groupBy("kind", _id_hash("id")).count().filter(F.col("count") > 1)
    join_key = F.col if collisions.count() else _id_hash

    def build_lookup(kind: str) -> DataFrame:
        return select_kind(
            ids,
            kind,
            **{kind: index_col},
            **{f"{kind}_{name}": column for name, column in extra_cols.items()},
        )

    is_salted = BUSINESS_SALT in rows.columns
    kinds = [USER] if is_salted else [BUSINESS, USER]
    rows = rows.withColumns({f"{kind}_id": join_key(f"{kind}_id") for kind in kinds})
    if is_salted:
        rows = _salted_business_join(rows, build_lookup(BUSINESS))
    for kind in kinds:
        rows = rows.join(
            build_lookup(kind).withColumn(f"{kind}_id", join_key(f"{kind}_id")),
            f"{kind}_id",
        ).drop(f"{kind}_id")
    return rows


def _salted_business_join(rows: DataFrame, businesses: DataFrame) -> DataFrame:
    """Replace the business id and salt with the business's columns. Only the few hot businesses have nonzero salts."""
    join_keys = ["business_id", BUSINESS_SALT]
    extra_salts = rows.filter(F.col(BUSINESS_SALT) > 0).select(join_keys).distinct()
    zero_salted = businesses.withColumn(BUSINESS_SALT, F.lit(0).cast("long"))
    replicas = zero_salted.unionByName(
        businesses.join(F.broadcast(extra_salts), "business_id")
    )
    # A sort-merge join keeps each business's ratings contiguous, so its columns compress well in the next shuffle.
    return rows.join(replicas.hint("merge"), join_keys).drop(*join_keys)


def _id_hash(name: str) -> Column:
    return F.xxhash64(name)


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Return (kind, id, n_ratings, mean_stars) for every user and every business."""
    rows = unpivot_by_kind(ratings, "stars")
    return rows.groupBy("kind", "id").agg(
        F.count("*").alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )
