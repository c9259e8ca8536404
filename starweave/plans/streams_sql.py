"""Expected final results of the streaming jobs, as batch queries in DuckDB SQL."""

from starweave.plans.evaluation_sql import ERROR_METRICS
from starweave.plans.inputs_sql import (
    EVENTS,
    TRAIN,
    TRAIN_FILES,
    unpivot_by_kind,
    build_query,
)
from starweave.plans.maintenance_sql import MERGED
from starweave.plans.neighborhood_sql import item_based_ctes

DISTINCT_REQUESTS = "asked AS (SELECT DISTINCT * FROM prediction_requests WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"

INGESTED_RATINGS = build_query(
    TRAIN_FILES,
    select="SELECT user_id, business_id, stars, n_rows AS n_lines FROM ratings",
)

CURRENT_RATINGS = build_query(
    EVENTS,
    select="""
    SELECT user_id, business_id, stars, event_time, event_id FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY event_time DESC, event_id DESC) = 1
        AND event_kind = 'rate'""",
)

RATING_MEANS = build_query(
    MERGED,
    select=f"SELECT kind, id, count(*) AS n_ratings, avg(stars) AS mean_stars FROM {unpivot_by_kind('merged')} GROUP BY 1, 2",
)

DAILY_ACTIVITY = build_query(
    EVENTS,
    select="""
    SELECT event_date, count(*) FILTER (event_kind = 'rate') AS n_rates,
           count(*) FILTER (event_kind = 'delete') AS n_deletes, count(DISTINCT user_id) AS n_users,
           avg(stars) FILTER (event_kind = 'rate') AS mean_stars,
           count(*) FILTER (arrived_at > event_time + INTERVAL 1 HOUR) AS n_late
    FROM valid_events GROUP BY 1""",
)

RATING_BURSTS = build_query(
    TRAIN,
    EVENTS,
    "windowed AS (SELECT *, floor(epoch(event_time) / 900) - unnest(range(4)) AS quarter FROM rates)",
    select="""
    SELECT business_id, to_timestamp(quarter * 900) AS window_start, count(DISTINCT user_id) AS n_users,
           avg(stars) AS mean_stars, max(train_mean) AS train_mean
    FROM windowed LEFT JOIN (SELECT business_id, avg(stars) AS train_mean FROM ratings GROUP BY 1) USING (business_id)
    GROUP BY 1, 2 HAVING n_users >= 10""",
)

REQUEST_ANSWERS = build_query(
    TRAIN,
    DISTINCT_REQUESTS,
    item_based_ctes("model", requests="asked"),
    select="""
    SELECT request_id, user_id, business_id, prediction, is_fallback
    FROM asked JOIN model USING (user_id, business_id)""",
)

REQUEST_FEEDBACK = build_query(
    EVENTS,
    DISTINCT_REQUESTS,
    select="""
    SELECT request_id, q.user_id, q.business_id, event_id, event_time, stars
    FROM asked q LEFT JOIN rates e ON e.user_id = q.user_id AND e.business_id = q.business_id
                                  AND event_time BETWEEN requested_at AND requested_at + INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time, event_id) = 1""",
)

DAILY_PREDICTION_ERROR = build_query(
    TRAIN,
    EVENTS,
    item_based_ctes("model", requests="rates"),
    select=f"""
    SELECT event_date, {ERROR_METRICS}, sqrt(avg(pow(stars - prediction, 2)) FILTER (NOT is_fallback)) AS rmse_with_evidence
    FROM rates JOIN model USING (user_id, business_id) GROUP BY 1""",
)
