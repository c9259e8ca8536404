"""Streaming jobs that monitor rating events and the model's prediction error on them."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.instants import MICROS_PER_HOUR, micros_between, utc_date
from starweave.models.item_based import ItemBasedModel
from starweave.operators.evaluation import error, score
from starweave.operators.events import DELETE, RATE, rate_events, valid_events
from starweave.operators.ratings import PAIR_KEY, average_duplicates
from starweave.sources.versioned import VersionedTable
from starweave.streaming.job import StreamJob
from starweave.workspace import materialize


class DailyActivity(StreamJob):
    """Aggregate events by UTC event date: counts by kind, distinct users, mean stars and late arrivals."""

    @property
    def table(self) -> VersionedTable:
        schema = "event_date date, n_rates bigint, n_deletes bigint, n_users bigint, mean_stars double, n_late bigint"
        return self._table("days", schema, ["event_date"])

    def start(self, events: DataFrame, late_after: int = MICROS_PER_HOUR) -> Self:
        """Start the job. An event is late if it arrives more than ``late_after`` microseconds after its event time."""
        dated_events = valid_events(events).withColumn(
            "event_date", utc_date("event_time")
        )
        is_event = ~F.col("is_user")
        daily_stats = (
            _deduplicate_events_and_users(dated_events, ["event_date"])
            .groupBy("event_date")
            .agg(
                F.count_if(is_event & (F.col("event_kind") == RATE)).alias("n_rates"),
                F.count_if(is_event & (F.col("event_kind") == DELETE)).alias(
                    "n_deletes"
                ),
                F.count_if("is_user").alias("n_users"),
                F.avg(F.when(is_event, F.col("stars"))).alias("mean_stars"),
                F.count_if(
                    is_event & (micros_between("event_time", "arrived_at") > late_after)
                ).alias("n_late"),
            )
        )
        self._process(daily_stats, self.table.upsert)
        return self


class RatingBursts(StreamJob):
    """Detect sliding windows in which many users rated one business, and attach its mean training rating."""

    @property
    def table(self) -> VersionedTable:
        schema = "business_id string, window_start timestamp, n_users bigint, mean_stars double, train_mean double"
        return self._table("bursts", schema, ["business_id", "window_start"])

    def start(
        self,
        events: DataFrame,
        train: DataFrame,
        min_users: int = 10,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ) -> Self:
        means = materialize(
            average_duplicates(train)
            .groupBy("business_id")
            .agg(F.avg("stars").alias("train_mean"))
        )
        ratings = valid_events(events).filter(F.col("event_kind") == RATE)
        windowed = ratings.withColumn(
            "window_start",
            F.window("event_time", window_duration, slide_duration)["start"],
        )
        # A window's user count never decreases, so a flagged window never needs to be retracted.
        bursts = (
            _deduplicate_events_and_users(windowed, self.table.key)
            .groupBy(*self.table.key)
            .agg(
                F.count_if("is_user").alias("n_users"),
                F.avg(F.when(~F.col("is_user"), F.col("stars"))).alias("mean_stars"),
            )
            .filter(F.col("n_users") >= min_users)
        )
        self._process(
            bursts,
            lambda df, version: self.table.upsert(
                df.join(means, "business_id", "left"), version
            ),
        )
        return self


class DailyPredictionError(StreamJob):
    """Track the item-based model's error on incoming ratings by UTC date. Events never update the model."""

    SUMS = ("n", "n_fallback", "squares", "squares_with_evidence")

    @property
    def table(self) -> VersionedTable:
        schema = "event_date date, n bigint, n_fallback bigint, squares double, squares_with_evidence double"
        return self._table("days", schema, ["event_date"])

    def start(self, events: DataFrame, model: ItemBasedModel) -> Self:
        def accumulate_errors(batch: DataFrame, version: int) -> None:
            squared_error = error() * error()
            error_terms = score(batch, model.predict(batch)).select(
                "event_date",
                F.lit(1),
                F.col("is_fallback").cast("long"),
                squared_error,
                F.when(~F.col("is_fallback"), squared_error),
            )
            combined = self.table.read(as_of=version - 1).union(error_terms)
            self.table.replace(
                combined.groupBy("event_date").agg(
                    *[F.sum(name).alias(name) for name in self.SUMS]
                ),
                version,
            )

        # Prune columns early: streaming deduplication shuffles every input column, and each batch is stored in full.
        ratings = rate_events(
            events.select("event_id", *PAIR_KEY, "event_kind", "stars", "event_time")
        )
        self._process(
            ratings.select(
                *PAIR_KEY, "stars", utc_date("event_time").alias("event_date")
            ),
            accumulate_errors,
        )
        return self

    def result(self) -> DataFrame:
        """Return (event_date, n, n_fallback, rmse, rmse_with_evidence); the last excludes fallback predictions."""
        return self.table.read().selectExpr(
            "event_date",
            "n",
            "n_fallback",
            "sqrt(squares / n) AS rmse",
            "sqrt(try_divide(squares_with_evidence, n - n_fallback)) AS rmse_with_evidence",
        )


def _deduplicate_events_and_users(
    events: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Within each group, keep the first delivery of each event, plus each user's first event flagged ``is_user``.

    Streaming aggregations don't support distinct counts. After this step, a regular count gives the same result.
    """
    exploded = events.withColumn("is_user", F.explode(F.lit([False, True])))
    dedup_key = F.when(F.col("is_user"), F.col("user_id")).otherwise(
        F.col("event_id").cast("string")
    )
    return exploded.withColumn("identity", dedup_key).dropDuplicates(
        [*group_cols, "is_user", "identity"]
    )
