"""Streaming jobs that score prediction requests and join them to subsequent ratings."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.instants import MICROS_PER_DAY
from starweave.models.item_based import ItemBasedModel
from starweave.operators.events import first_feedback, rate_events, valid_events
from starweave.operators.frames import union_all
from starweave.operators.ratings import PAIR_KEY, has_both_ids, missing_id_reason
from starweave.sources.tables import PREDICTION_REQUESTS_SCHEMA
from starweave.sources.versioned import VersionedTable
from starweave.streaming.history import touched_rows, with_history
from starweave.streaming.job import StreamJob


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with a missing user or business ID and deduplicate the rest by ``request_id``."""
    return requests.filter(has_both_ids()).dropDuplicates(["request_id"])


class RequestScoring(StreamJob):
    """Score each request with the item-based model and write the prediction exactly once."""

    @property
    def table(self) -> VersionedTable:
        schema = "request_id bigint, user_id string, business_id string, prediction double, is_fallback boolean"
        return self._table("answers", schema, ["request_id"])

    def start(self, requests: DataFrame, model: ItemBasedModel) -> Self:
        def upsert_predictions(batch: DataFrame, version: int) -> None:
            self.table.upsert(batch.join(model.predict(batch), PAIR_KEY), version)

        self._process(deduplicate_requests(requests), upsert_predictions)
        self._quarantine(
            requests.filter(~has_both_ids()).withColumn("reason", missing_id_reason())
        )
        return self


class RequestFeedback(StreamJob):
    """Left-join each request to the first rating of its user-business pair within the feedback window.

    The rating columns are null until a match arrives.

    A stream-stream outer join requires watermarks, which would drop late rows and delay unmatched requests.
    Instead, each batch loads all earlier rows for its pairs from the state store and recomputes their matches.
    """

    @property
    def table(self) -> VersionedTable:
        schema = f"{PREDICTION_REQUESTS_SCHEMA}, event_id bigint, event_time timestamp, stars double"
        return self._table("links", schema, ["request_id"])

    def start(
        self,
        requests: DataFrame,
        events: DataFrame,
        window_micros: int = 7 * MICROS_PER_DAY,
    ) -> Self:
        """Start the job. A rating matches from the request time to ``window_micros`` after it, inclusive."""

        def upsert_feedback(batch: DataFrame, version: int) -> None:
            affected_rows = touched_rows(batch)
            unique_requests = deduplicate_requests(
                affected_rows.filter(F.isnotnull("request_id"))
            )
            self.table.upsert(
                first_feedback(
                    unique_requests, rate_events(affected_rows), window_micros
                ),
                version,
            )

        requests_and_events = union_all(
            [
                requests.filter(has_both_ids()),
                valid_events(events).dropna(subset="stars"),
            ]
        )
        self._process(
            with_history(requests_and_events, PAIR_KEY), upsert_feedback, "append"
        )
        return self

    def result(self) -> DataFrame:
        return self.table.read().drop("requested_at")
