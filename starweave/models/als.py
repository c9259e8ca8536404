"""Fit factor models by alternating least squares (Zhou et al., AAIM 2008), without bias terms.

Each iteration solves for the business factors and then the user factors. Two solvers minimise the same objective:

``joins``
    The default at every scale. The half-steps of ``models.rating_blocks`` split hot keys and are resumable. User
    vectors are initialized in roughly the same direction, so weakly connected regions of the matrix start aligned.
``spark_ml``
    Spark ML's ALS, as a baseline. It holds all ratings of an id in one task's memory and uses 32-bit indices.
    Its initial vectors have random signs, which also depend on the number of ``blocks``.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import uniform_hash
from starweave.models.alternating import solve_vectors
from starweave.models.factors import AlsSettings, FactorModel
from starweave.models.rating_blocks import RatingBlocks, rating_blocks
from starweave.operators.frames import union_all
from starweave.operators.matrix import RatingMatrix
from starweave.operators.ranking import get_run_id, run_offsets, with_position
from starweave.operators.ratings import (
    BUSINESS,
    PAIR_KEY,
    USER,
    unpivot_by_kind,
    replace_ids,
    filter_valid_rows,
)
from starweave.workspace import cached, run_concurrently, materialize, scratch_scope

JOINS, SPARK_ML = SOLVERS = ("joins", "spark_ml")
SPARK_ML_BLOCKS = 4
# Two concurrent fits use each other's idle time. More would only keep more shuffle files at once.
MAX_CONCURRENT_FITS = 2

VECTORS_SCHEMA = "kind string, idx bigint, n_ratings bigint, features array<double>"


@dataclass(frozen=True)
class TrainingSet:
    """Observations with ids encoded as dense indices, reusable across fits.

    dictionary: (kind, id, idx, n_ratings)
    ratings: (user, business, stars, user_degree, business_degree)
    largest_degree: the maximum number of observations per id, for each kind
    """

    dictionary: DataFrame
    ratings: DataFrame
    largest_degree: dict[str, int]

    @classmethod
    def encode(
        cls, observations: DataFrame, also_number: DataFrame | None = None
    ) -> Self:
        """Encode all valid rows, including duplicates. Ids in ``also_number`` are indexed but add no ratings."""
        with cached(
            filter_valid_rows(observations).select(*PAIR_KEY, "stars")
        ) as observations:
            rows = (
                observations
                if also_number is None
                else union_all([observations, also_number.select(*PAIR_KEY)])
            )
            id_counts = (
                unpivot_by_kind(rows, "stars")
                .groupBy("kind", "id")
                .agg(F.count("stars").alias("n_ratings"))
            )
            dictionary = materialize(
                with_position(id_counts, ["kind"], ["id"]).withColumnRenamed(
                    "position", "idx"
                )
            )
            ratings, max_degrees = run_concurrently(
                observations.sparkSession,
                lambda: materialize(
                    replace_ids(observations, dictionary, "idx", degree="n_ratings")
                ),
                dictionary.groupBy("kind").agg(F.max("n_ratings")).collect,
            )
        return cls(dictionary, ratings, {USER: 0, BUSINESS: 0} | dict(max_degrees))

    @classmethod
    def of_matrix(cls, matrix: RatingMatrix) -> Self:
        """Like ``encode``, but for a matrix. Compacts its codes into dense indices without shuffling the ratings."""
        offsets = materialize(
            run_offsets(
                matrix.ids.withColumn("_run", get_run_id("code")), ["kind"], "code"
            )
        )

        def reindex(df: DataFrame, code_col: str) -> DataFrame:
            df = df.withColumn("_run", get_run_id(code_col)).join(
                F.broadcast(offsets), ["kind", "_run"]
            )
            return df.withColumn(code_col, F.col(code_col) + F.col("_offset")).drop(
                "_offset"
            )

        ratings = matrix.entries
        max_degrees = {kind: matrix.largest_degree(kind) for kind in (USER, BUSINESS)}
        for kind in max_degrees:
            ratings = reindex(ratings.withColumn("kind", F.lit(kind)), kind)
        dictionary = reindex(matrix.ids, "code").selectExpr(
            "kind", "id", "n_ratings", "code AS idx"
        )
        return cls(
            dictionary,
            ratings.select(USER, BUSINESS, "stars", "user_degree", "business_degree"),
            max_degrees,
        )

    def fit(
        self,
        settings: AlsSettings = AlsSettings(),
        solver: str = JOINS,
        blocks: int = SPARK_ML_BLOCKS,
        path: str | None = None,
    ) -> FactorModel:
        """Fit one model. Given a ``path``, the last half-step writes directly there and the saved model is loaded."""
        return self._fit([settings], solver, blocks, path)[0]

    def fit_each(
        self,
        all_settings: Sequence[AlsSettings],
        solver: str = JOINS,
        blocks: int = SPARK_ML_BLOCKS,
    ) -> list[FactorModel]:
        """Fit one model per entry in ``all_settings``. The fits run two at a time and share the cached ratings."""
        return self._fit(all_settings, solver, blocks, path=None)

    def _fit(
        self,
        all_settings: Sequence[AlsSettings],
        solver: str,
        blocks: int,
        path: str | None,
    ) -> list[FactorModel]:
        if solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}, not {solver!r}")
        spark = self.ratings.sparkSession

        def fit_all(
            compute_vectors: Callable[[AlsSettings], DataFrame],
        ) -> list[FactorModel]:
            def fit_one(settings: AlsSettings) -> FactorModel:
                factors = self.dictionary.drop("n_ratings").join(
                    compute_vectors(settings), ["kind", "idx"]
                )
                factors = factors.select("kind", "id", "idx", "n_ratings", "features")
                if path is None:
                    return FactorModel(materialize(factors), settings)
                return FactorModel(factors, settings).stored_at(path)

            fits = [partial(fit_one, settings) for settings in all_settings]
            return [
                model
                for batch in batched(fits, MAX_CONCURRENT_FITS)
                for model in run_concurrently(spark, *batch)
            ]

        if not self.largest_degree[USER]:
            return fit_all(lambda _: spark.createDataFrame([], VECTORS_SCHEMA).limit(0))
        if solver == SPARK_ML:
            return fit_all(partial(self._fit_with_spark_ml, blocks))
        with rating_blocks(self.ratings, self.largest_degree) as layout:
            return fit_all(partial(self._fit_with_joins, layout))

    def start_vectors(self, settings: AlsSettings) -> DataFrame:
        """Return the initial user vectors for the ``joins`` solver."""
        users = self.dictionary.filter(
            (F.col("kind") == USER) & (F.col("n_ratings") > 0)
        )
        return users.select(
            "kind", "idx", "n_ratings", initial_vector("id", settings).alias("features")
        )

    def _fit_with_joins(self, layout: RatingBlocks, settings: AlsSettings) -> DataFrame:
        businesses, users = layout.alternate(self.start_vectors(settings), settings)
        return _with_kind(businesses, BUSINESS).union(_with_kind(users, USER))

    def _fit_with_spark_ml(self, blocks: int, settings: AlsSettings) -> DataFrame:
        als_model = ALS(
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.penalty,
            seed=settings.seed,
            implicitPrefs=settings.implicit,
            numUserBlocks=blocks,
            numItemBlocks=blocks,
            userCol=USER,
            itemCol=BUSINESS,
            ratingCol="stars",
        ).fit(self.ratings.selectExpr("int(user)", "int(business)", "stars"))
        businesses = materialize(
            als_model.itemFactors.selectExpr(
                "bigint(id) AS business", "CAST(features AS array<double>)"
            )
        )
        # Spark ML uses single precision, so recompute its last half-step in double precision.
        gram_vectors = businesses if settings.implicit else None
        users = solve_vectors(
            self.ratings.join(businesses, BUSINESS),
            USER,
            settings.rank,
            settings.penalty,
            gram_vectors,
        )
        users = users.withColumnRenamed(USER, "idx").withColumn("kind", F.lit(USER))
        business_counts = self.dictionary.filter(F.col("kind") == BUSINESS).drop("id")
        return users.unionByName(
            business_counts.join(businesses.withColumnRenamed(BUSINESS, "idx"), "idx")
        )


def fit_als(
    observations: DataFrame,
    settings: AlsSettings = AlsSettings(),
    solver: str = JOINS,
    path: str | None = None,
) -> FactorModel:
    """Fit a factor model to (user_id, business_id, stars) rows. Each valid row is one observation.

    Given a ``path``, the model overwrites any model stored there, and the fit's scratch tables are cleaned up.
    """
    with nullcontext() if path is None else scratch_scope():
        return TrainingSet.encode(observations).fit(settings, solver, path=path)


def initial_vector(id_col: str, settings: AlsSettings) -> Column:
    """Return an initial vector close to the first axis, perturbed by a hash of the id."""
    noise = [
        uniform_hash(F.lit(settings.seed), F.lit(i), id_col) - 0.5
        for i in range(1, settings.rank)
    ]
    return F.array(F.lit(2.0), *noise)


def half_step(
    layout: RatingBlocks, kind: str, fixed_vectors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve for one kind's vectors. Returns ``VECTORS_SCHEMA`` plus ``squares`` from ``RatingBlocks.half_steps``."""
    return _with_kind(
        layout.half_steps(fixed_vectors, [kind], settings), kind, "squares"
    )


def _with_kind(vectors: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    return vectors.select(
        F.lit(kind).alias("kind"), "idx", "n_ratings", "features", *extra_cols
    )
