"""Periodic factor model refresh: merge rating events, retrain, and publish the new model if it passes validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.ingest import RatingStore
from starweave.models.als import fit_als
from starweave.models.experiments import factor_errors
from starweave.models.factors import AlsSettings, FactorModel
from starweave.operators.frames import build_category_grid
from starweave.operators.ratings import PAIR_KEY, USER, filter_valid_rows
from starweave.sources.folders import CommittableFolder
from starweave.sources.tables import overwrite_table
from starweave.sources.versioned import VersionedTable
from starweave.workspace import (
    materialize_sequentially,
    materialize,
    cleanup_shuffle_files,
    scratch_scope,
)


class ModelPointer:
    """A pointer to the published model. It is updated atomically and only references fully committed models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.pointer = VersionedTable(spark, path, "model_path string", ["model_path"])

    def path(self) -> str | None:
        current = self.pointer.read().first()
        return current.model_path if current else None

    def load(self) -> FactorModel:
        path = self.path()
        if path is None:
            raise FileNotFoundError(
                f"no model has been published at {self.pointer.path}"
            )
        return FactorModel.load(self.spark, path)

    def point_to(self, model_path: str) -> None:
        if not CommittableFolder(self.spark, model_path).is_committed():
            raise FileNotFoundError(f"{model_path} holds no complete factor model")
        if self.path() != model_path:
            self.pointer.replace(
                build_category_grid(self.spark, model_path=[model_path])
            )


def refresh_model(
    train: DataFrame,
    events: DataFrame,
    test: DataFrame,
    output: str,
    settings: AlsSettings = AlsSettings(),
    tolerance: float = 1.05,
    pointer_path: str | None = None,
) -> DataFrame:
    """Train models on the base ratings ('old') and the merged ratings ('new'), compare them and publish one.

    The new model is published if its test RMSE is at most ``tolerance`` times the old model's, on the test rows that
    both can score and neither was trained on. ``output`` must be unique to this refresh: a rerun skips the merge and
    any fits that already completed. Successive refreshes share ``pointer_path``, by default ``output/published``.
    """
    spark = train.sparkSession
    store = RatingStore(spark, output)
    store.initialize(train)
    if store.table.next_version() == 1:
        store.merge(events)
    ratings = {"old": store.ratings(as_of=0), "new": store.ratings(as_of=1)}
    pointer = ModelPointer(spark, pointer_path or f"{output}/published")

    def load_or_fit(version: str) -> FactorModel:
        path = f"{output}/models/{version}"
        if not CommittableFolder(spark, path).is_committed():
            cleanup_shuffle_files(spark)
            with scratch_scope():
                fit_als(ratings[version], settings).save(path)
        if version == "old" and pointer.path() is None:
            pointer.point_to(path)
        return FactorModel.load(spark, path)

    models = {version: load_or_fit(version) for version in ratings}
    eval_set = filter_valid_rows(test)
    for version, model in models.items():
        eval_set = (
            model.score(eval_set)
            .select(*PAIR_KEY, "stars")
            .join(ratings[version], PAIR_KEY, "left_anti")
        )
    eval_set = materialize(eval_set)

    def evaluate(version: str) -> DataFrame:
        is_user = F.col("kind") == USER
        counts = models[version].factors.agg(
            F.struct(
                F.coalesce(F.sum(F.when(is_user, F.col("n_ratings"))), F.lit(0)).alias(
                    "n_ratings"
                ),
                F.count_if(is_user).alias("n_users"),
                F.count_if(~is_user).alias("n_businesses"),
            )
        )
        errors = factor_errors(models[version], ratings[version], eval_set)
        metrics = errors.withColumns(
            {"version": F.lit(version), "sizes": counts.scalar()}
        )
        return metrics.select("version", "sizes.*", *errors.columns)

    old_metrics, new_metrics = materialize_sequentially(
        spark, partial(evaluate, "old"), partial(evaluate, "new")
    )
    report = overwrite_table(old_metrics.union(new_metrics), f"{output}/report")
    test_rmse = dict(report.select("version", "test_rmse").take(len(ratings)))
    within_tolerance = (
        test_rmse["new"] is not None
        and test_rmse["new"] <= tolerance * test_rmse["old"]
    )
    selected_version = "new" if within_tolerance else "old"
    pointer.point_to(f"{output}/models/{selected_version}")
    return report.withColumn("is_published", F.col("version") == selected_version)
