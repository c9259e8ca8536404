"""Batch prediction jobs: read rating files, predict the test ratings, report the RMSE and write the results.

Each job overwrites three outputs under its output path: ``predictions`` (CSV), ``metrics`` (JSON) and
``quarantine`` (Parquet, the malformed lines). With ``strict``, a malformed line fails the job instead.
Scratch tables are cleaned up when the job ends, whether or not it succeeds.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.jobs.ingest import load_rating_files
from starweave.models import item_based, user_based
from starweave.models.als import JOINS, TrainingSet
from starweave.models.factors import AlsSettings
from starweave.operators.evaluation import rmse, score
from starweave.operators.matrix import RatingMatrix
from starweave.sources.exports import (
    PREDICTION_COLUMNS,
    read_predictions,
    write_predictions,
    write_json_record,
)
from starweave.workspace import (
    run_concurrently,
    materialize,
    create_scratch_path,
    scratch_scope,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionRun:
    """The written predictions and their RMSE over ``n`` test rows. ``rmse`` is None when ``n`` is 0."""

    predictions: DataFrame
    n: int
    rmse: float | None

    def as_frame(self) -> DataFrame:
        """Return the predictions with ``n`` and ``rmse`` added as constant columns."""
        return self.predictions.withColumns(
            {"n": F.lit(self.n).cast("long"), "rmse": F.lit(self.rmse).cast("double")}
        )


@scratch_scope()
def run_user_based(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    k: int = user_based.NEIGHBORS,
    max_overlap: int | None = user_based.MAX_OVERLAP,
    strict: bool = False,
) -> PredictionRun:
    """Run user-based collaborative filtering. Pairs with no usable neighbours get 0, which counts in the RMSE."""
    train, test = _load_train_test(spark, train_path, test_path, output, strict)
    model = user_based.UserBasedModel(RatingMatrix.build(train), k, max_overlap)
    return _write_prediction_outputs(model.predict(test), test, output)


@scratch_scope()
def run_item_based(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    k: int = item_based.NEIGHBORS,
    max_overlap: int | None = item_based.MAX_OVERLAP,
    overflow_threshold: float | None = 1.0,
    strict: bool = False,
) -> PredictionRun:
    """Run item-based collaborative filtering. Pairs with no usable neighbours get 0, which counts in the RMSE.

    By default, users with ``k`` or more other ratings also get 0. Pass ``overflow_threshold=None`` to
    predict their ratings from the top ``k`` neighbours.
    """
    train, test = _load_train_test(spark, train_path, test_path, output, strict)
    model = item_based.ItemBasedModel(
        RatingMatrix.build(train), k, max_overlap, overflow_threshold
    )
    return _write_prediction_outputs(model.predict(test), test, output)


@scratch_scope()
def run_als(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    settings: AlsSettings = AlsSettings(),
    solver: str = JOINS,
    strict: bool = False,
) -> PredictionRun:
    """Predict with an ALS model. Cold-start pairs (an id unseen in training) are excluded from the output and RMSE."""
    train, test = _load_train_test(spark, train_path, test_path, output, strict)
    model = TrainingSet.encode(train, also_number=test).fit(settings, solver)
    return _write_prediction_outputs(
        model.predict(test), test, output, spaced_header=True
    )


def _load_train_test(
    spark: SparkSession, train_path: str, test_path: str, output: str, strict: bool
) -> tuple[DataFrame, DataFrame]:
    return load_rating_files(
        spark,
        train_path,
        test_path,
        create_scratch_path(spark),
        f"{output}/quarantine",
        strict,
    )


def _write_prediction_outputs(
    predictions: DataFrame, test: DataFrame, output: str, spaced_header: bool = False
) -> PredictionRun:
    spark = predictions.sparkSession
    predictions = materialize(predictions.select(*PREDICTION_COLUMNS))
    metrics, _ = run_concurrently(
        spark,
        rmse(score(test, predictions)).first,
        lambda: write_predictions(predictions, f"{output}/predictions", spaced_header),
    )
    write_json_record(spark, metrics.asDict(), f"{output}/metrics")
    logger.info("RMSE %s over %d test ratings", metrics.rmse, metrics.n)
    return PredictionRun(
        read_predictions(spark, f"{output}/predictions", spaced_header),
        metrics.n,
        metrics.rmse,
    )
