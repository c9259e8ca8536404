"""Fitted factor model: persistence, scoring, recommendations, similarity search and user fold-in."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.vectors import dot, l2_normalize
from starweave.models.alternating import solve_vectors
from starweave.operators.encoding import (
    DICTIONARY_SCHEMA,
    encode_ids,
    build_new_entries,
)
from starweave.operators.frames import union_all
from starweave.operators.ranking import top_k
from starweave.operators.ratings import (
    BUSINESS,
    PAIR_KEY,
    USER,
    distinct_pairs,
    missing_id_reason,
    select_kind,
)
from starweave.operators.skew import LANE_ROWS, assign_slice
from starweave.operators.vector_search import top_by_dot_product
from starweave.sources.exports import write_json_record
from starweave.sources.folders import CommittableFolder
from starweave.workspace import materialize

FACTORS_SCHEMA = f"{DICTIONARY_SCHEMA}, n_ratings bigint, features array<double>"
SETTINGS_SCHEMA = (
    "rank int, iterations int, penalty double, seed bigint, implicit boolean"
)
# The leading underscore makes readers skip the settings when loading the model folder as a Parquet table.
SETTINGS_FOLDER = "_model/settings"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``penalty`` is the L2 regularisation strength, scaled by each id's rating count.

    With ``implicit``, stars are treated as interaction counts rather than explicit ratings.
    """

    rank: int = 3
    iterations: int = 10
    penalty: float = 0.1
    seed: int = 42
    implicit: bool = False

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.penalty <= 0:
            raise ValueError(f"rank, iterations and penalty must be positive: {self}")


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. ``factors`` is (kind, id, idx, n_ratings, features): the id dictionary with a vector per entry."""

    factors: DataFrame
    settings: AlsSettings

    def save(self, path: str) -> None:
        """Overwrite the model at ``path``. It cannot be loaded until all its parts are written and committed."""
        spark = self.factors.sparkSession
        self.factors.write.mode("overwrite").parquet(path)
        write_json_record(spark, asdict(self.settings), f"{path}/{SETTINGS_FOLDER}")
        CommittableFolder(spark, path).commit()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        if not CommittableFolder(spark, path).is_committed():
            raise FileNotFoundError(f"{path} holds no complete factor model")
        settings = (
            spark.read.schema(SETTINGS_SCHEMA).json(f"{path}/{SETTINGS_FOLDER}").first()
        )
        return cls(
            spark.read.schema(FACTORS_SCHEMA).parquet(path),
            AlsSettings(**settings.asDict()),
        )

    def stored_at(self, path: str) -> Self:
        """Save the model and return the reloaded copy."""
        self.save(path)
        return self.load(self.factors.sparkSession, path)

    @property
    def dictionary(self) -> DataFrame:
        return self.factors.select("kind", "id", "idx")

    def with_predictions(self, rows: DataFrame) -> DataFrame:
        """Add user_features, business_features and their dot product as ``prediction``; null for an untrained id."""
        return (
            rows.join(
                select_kind(self.factors, BUSINESS, business_features="features"),
                "business_id",
                "left",
            )
            .join(
                select_kind(self.factors, USER, user_features="features"),
                "user_id",
                "left",
            )
            .withColumn(
                "prediction",
                dot("user_features", "business_features", self.settings.rank),
            )
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Apply ``with_predictions`` and drop the rows with an untrained user or business."""
        return self.with_predictions(rows).filter(
            "user_features IS NOT NULL AND business_features IS NOT NULL"
        )

    def unscorable(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``score`` drops, each with a ``reason``."""
        reason = (
            missing_id_reason()
            .when(F.col("user_features").isNull(), "untrained_user")
            .otherwise("untrained_business")
        )
        return (
            self.with_predictions(rows)
            .filter("prediction IS NULL")
            .select(*rows.columns, reason.alias("reason"))
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return (user_id, business_id, prediction) per distinct pair of trained ids. Predictions are not clipped."""
        return self.score(distinct_pairs(pairs)).select(*PAIR_KEY, "prediction")

    def recommend(
        self, rated_pairs: DataFrame, n: int = 10, hits: DataFrame | None = None
    ) -> DataFrame:
        """Recommend each user's top ``n`` businesses by score, excluding the pairs in ``rated_pairs``.

        Returns (user_id, rank, business_id, prediction, user_features, business_features). If ``hits`` is given, an
        ``is_hit`` column flags the pairs it contains. ``rated_pairs`` may be the model's own ``TrainingSet.ratings``,
        whose ids are already encoded.
        """

        def encode_pairs(pairs: DataFrame) -> DataFrame:
            return encode_ids(pairs, self.dictionary).selectExpr(
                "user_idx AS query", "business_idx AS item"
            )

        seen = (
            materialize(encode_pairs(distinct_pairs(rated_pairs)))
            if "user_id" in rated_pairs.columns
            else rated_pairs[[USER, BUSINESS]]
        )
        seen = seen.toDF("query", "item")
        users = select_kind(self.factors, USER, query="idx", user_features="features")
        businesses = select_kind(
            self.factors, BUSINESS, item="idx", business_features="features"
        )
        search_depth = (F.coalesce("count", F.lit(0)) + n).alias("depth")
        queries = users.join(seen.groupBy("query").count(), "query", "left")
        queries = materialize(
            queries.select(
                "query", F.col("user_features").alias("vector"), search_depth
            )
        )
        candidates = top_by_dot_product(
            queries,
            businesses.selectExpr("item", "business_features AS vector"),
            self.settings.rank,
        )

        # A single shuffle co-locates each pair's score and flags, and the ranking reuses its partitioning.
        pairs_by_flag = {"is_seen": seen} | (
            {} if hits is None else {"is_hit": encode_pairs(hits.select(*PAIR_KEY))}
        )
        rows = union_all(
            [
                candidates,
                *[
                    pairs.withColumn(name, F.lit(True))
                    for name, pairs in pairs_by_flag.items()
                ],
            ]
        )
        skewed_queries = queries.filter(F.col("depth") > max(LANE_ROWS, 2 * n)).select(
            "query", "depth"
        )
        unseen = (
            rows.join(F.broadcast(skewed_queries), "query", "left")
            .select(
                *rows.columns, assign_slice("item", "depth", LANE_ROWS).alias("lane")
            )
            .repartition("query", "lane")
            .groupBy("query", "lane", "item")
            .agg(
                F.max("score").alias("prediction"),
                *[(F.count(name) > 0).alias(name) for name in pairs_by_flag],
            )
            .filter("prediction IS NOT NULL AND NOT is_seen")
        )
        order = [F.desc("prediction"), "item"]
        top_per_salt = (
            top_k(unseen, ["query", "lane"], order, n)
            .join(businesses, "item")
            .join(users, "query")
        )
        output_cols = [
            "user_id",
            "rank",
            "business_id",
            "prediction",
            "user_features",
            "business_features",
            *pairs_by_flag,
        ]
        return (
            top_k(top_per_salt, ["query"], order, n).select(output_cols).drop("is_seen")
        )

    def similar_businesses(self, n: int = 10) -> DataFrame:
        """Return each business's ``n`` nearest others by cosine: (business_id, rank, neighbor_id, similarity, features)."""
        businesses = select_kind(self.factors, BUSINESS, idx="idx", features="features")
        unit_vectors = businesses.select(
            "idx", l2_normalize("features", self.settings.rank).alias("vector")
        )
        # Businesses with the same single rater have the same unit vector. Identical vectors tie for every query, so
        # only their n + 1 smallest ids can appear in the results.
        items = top_k(unit_vectors, ["vector"], ["idx"], n + 1).selectExpr(
            "idx AS item", "vector"
        )
        queries = unit_vectors.select(
            F.col("idx").alias("query"), "vector", F.lit(n + 1).alias("depth")
        )
        candidates = top_by_dot_product(
            queries, materialize(items), self.settings.rank
        ).filter("query != item")
        return (
            top_k(candidates, ["query"], [F.desc("score"), "item"], n)
            .join(
                businesses.selectExpr("idx AS item", "business_id AS neighbor_id"),
                "item",
            )
            # Join the query business's id and vector last to avoid shuffling them with each of its neighbours.
            .join(businesses.withColumnRenamed("idx", "query"), "query")
            .selectExpr(
                "business_id", "rank", "neighbor_id", "score AS similarity", "features"
            )
        )

    def newcomer_ratings(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings of trained businesses by untrained users."""
        known_business_ratings = ratings.join(
            select_kind(self.factors, BUSINESS), "business_id", "left_semi"
        )
        return known_business_ratings.join(
            select_kind(self.factors, USER), "user_id", "left_anti"
        )

    def fold_in_users(self, ratings: DataFrame) -> Self:
        """Return a model extended with the untrained users in ``ratings`` (one row per pair). Other vectors are unchanged."""
        new_user_ratings = self.newcomer_ratings(ratings)
        observations = new_user_ratings.join(
            select_kind(self.factors, BUSINESS, features="features"), "business_id"
        )
        vectors = solve_vectors(
            observations, "user_id", self.settings.rank, self.settings.penalty
        )
        new_factors = build_new_entries(self.dictionary, new_user_ratings).join(
            vectors.withColumnRenamed("user_id", "id"), "id"
        )
        return type(self)(self.factors.unionByName(new_factors), self.settings)
