"""Point-in-time features for replaying requests or training on them without leaking future data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.numeric import snap_to_zero, exact_mean, exact_parts
from starweave.operators.events import valid_events
from starweave.operators.frames import union_all
from starweave.operators.ranking import with_running_aggregates
from starweave.operators.ratings import (
    BUSINESS,
    PAIR_KEY,
    USER,
    unpivot_by_kind,
    has_both_ids,
)
from starweave.workspace import materialize


def profiles_as_of(
    requests: DataFrame, ratings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each distinct request with its point-in-time user and business rating count and mean, and ``known_stars``.

    Each request sees ``ratings`` (one row per pair) updated by the events whose event time and arrival time are
    both strictly before it. Requests and changes are unioned and sorted by time, first per pair and then per id,
    which avoids a many-to-many join.
    """
    valid_requests = (
        requests.filter(has_both_ids())
        .select("request_id", *PAIR_KEY, F.col("requested_at").alias("at"))
        .distinct()
    )
    changes = union_all([valid_events(events), ratings]).select(
        *PAIR_KEY,
        F.greatest("event_time", "arrived_at").alias("at"),
        F.struct("event_time", "event_id", "stars").alias("new"),
    )
    # Base ratings have a null timestamp, so they sort first. Requests sort before changes with the same timestamp.
    order = ["at", F.isnull("request_id")]
    timeline = materialize(
        with_running_aggregates(
            union_all([valid_requests, changes]), PAIR_KEY, order, maxima={"old": "new"}
        )
    )
    valid_requests = timeline.filter(F.isnotnull("request_id"))

    signed_changes = timeline.filter(
        "new IS NOT NULL AND (old IS NULL OR new > old)"
    ).select(
        *PAIR_KEY,
        "at",
        F.stack(F.lit(2), "new.stars", F.lit(1), "old.stars", F.lit(-1)).alias(
            "stars", "sign"
        ),
    )
    sum_key = ["kind", "id", "magnitude"]
    deltas = materialize(
        unpivot_by_kind(
            signed_changes.dropna(subset="stars"),
            "at",
            *exact_parts("stars", F.col("sign")),
        )
        .groupBy(*sum_key, "at")
        .agg(F.sum("n").alias("added_n"), F.sum("amount").alias("added_amount"))
    )
    lookups = unpivot_by_kind(valid_requests, "request_id", "at").join(
        materialize(deltas.select(sum_key).distinct()), ["kind", "id"]
    )
    profiles = (
        with_running_aggregates(
            union_all([lookups, deltas]),
            sum_key,
            order,
            sums={"n": "added_n", "amount": "added_amount"},
        )
        .filter(F.isnotnull("request_id"))
        .groupBy("request_id", "kind")
        .agg(F.sum("n").alias("count"), snap_to_zero(exact_mean()).alias("mean"))
    )
    stat_columns = {
        f"{kind}_{name}": (kind, name)
        for kind in (USER, BUSINESS)
        for name in ("count", "mean")
    }
    pivoted = profiles.groupBy("request_id").agg(
        *[
            F.max(F.when(F.col("kind") == kind, F.col(name))).alias(column)
            for column, (kind, name) in stat_columns.items()
        ]
    )
    return (
        valid_requests.join(pivoted, "request_id", "left")
        .select(
            "request_id",
            *PAIR_KEY,
            *stat_columns,
            F.col("old.stars").alias("known_stars"),
        )
        .fillna(0, ["user_count", "business_count"])
    )
