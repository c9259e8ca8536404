"""DuckDB SQL reference implementations of the evaluation queries."""

from itertools import product

from starweave.plans.inputs_sql import (
    EVENTS,
    LOGGED,
    TEST,
    TRAIN,
    merged_ratings_cte,
    build_query,
)
from starweave.plans.neighborhood_sql import (
    ITEM_BASED_RECOMMENDATIONS,
    POPULAR_RECOMMENDATIONS,
    USER_BASED_RECOMMENDATIONS,
    item_based_ctes,
    user_based_ctes,
)
from starweave.plans.similarity_sql import DEVIATIONS

MATCHED = "matched AS (SELECT *, stars - prediction AS miss FROM logged JOIN test USING (user_id, business_id))"
ERROR_METRICS = "count(*) AS n, count(*) FILTER (is_fallback) AS n_fallback, sqrt(avg(pow(stars - prediction, 2))) AS rmse"
SWEEP_GRID = list(product((5, 14, 50), repeat=2))
FOLDS = range(5)

PREDICTION_RMSE = build_query(
    TEST,
    LOGGED,
    select="""
    SELECT model_name, count(stars) AS n, (SELECT count(*) FROM test) - count(stars) AS n_missing,
           count(*) - count(stars) AS n_extra, avg(pow(stars - prediction, 2)) AS mse, sqrt(mse) AS rmse
    FROM logged LEFT JOIN test USING (user_id, business_id) GROUP BY 1""",
)

PREDICTION_ERROR_BANDS = build_query(
    TEST,
    LOGGED,
    MATCHED,
    select="""
    SELECT model_name, CAST(band AS INT) AS band, count(*) FILTER (least(floor(round(abs(miss), 9)), 4) = band) AS n,
           n / count(*) AS share
    FROM (SELECT *, unnest(range(5)) AS band FROM matched) GROUP BY model_name, band""",
)

PREDICTION_ERROR_BY_ACTIVITY = build_query(
    TRAIN,
    TEST,
    LOGGED,
    MATCHED,
    *[f"""{kind}_bands AS (
        SELECT {kind}_id, CASE WHEN count(*) >= 100 THEN 100 WHEN count(*) >= 20 THEN 20
                               WHEN count(*) >= 5 THEN 5 ELSE 1 END AS band
        FROM ratings GROUP BY 1)""" for kind in ("user", "business")],
    select="""
    SELECT model_name, coalesce(u.band, 0) AS user_band, coalesce(b.band, 0) AS business_band, count(*) AS n,
           sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM matched LEFT JOIN user_bands u USING (user_id) LEFT JOIN business_bands b USING (business_id)
    GROUP BY 1, 2, 3""",
)

PREDICTION_RANKING_QUALITY = build_query(
    TEST,
    LOGGED,
    """ordered AS (
        SELECT model_name, user_id, liked,
               row_number() OVER (viewer ORDER BY round(prediction, 9) DESC, business_id) AS place,
               row_number() OVER (viewer ORDER BY liked DESC) AS best_place
        FROM logged JOIN (SELECT user_id, business_id, avg(stars) >= 4 AS liked FROM test GROUP BY 1, 2)
                    USING (user_id, business_id)
        WINDOW viewer AS (PARTITION BY model_name, user_id))""",
    """viewers AS (
        SELECT model_name, coalesce(sum(1 / log2(place + 1)) FILTER (liked AND place <= 10), 0) AS gain,
               sum(1 / log2(best_place + 1)) FILTER (liked AND best_place <= 10) AS best_gain,
               min(place) FILTER (liked) AS first_liked
        FROM ordered GROUP BY model_name, user_id HAVING count(*) >= 2 AND bool_or(liked))""",
    select="""
    SELECT model_name, count(*) AS n_users, avg(gain / best_gain) AS ndcg, avg(1 / first_liked) AS mrr
    FROM viewers GROUP BY 1""",
)

NEIGHBOR_COUNT_SWEEP = build_query(
    TRAIN,
    TEST,
    DEVIATIONS,
    *[user_based_ctes(f"model_{k}_{overlap}", k, overlap) for k, overlap in SWEEP_GRID],
    select="\nUNION ALL ".join(
        f"""SELECT {k} AS k, {overlap} AS max_overlap, {ERROR_METRICS}
        FROM test JOIN model_{k}_{overlap} USING (user_id, business_id)"""
        for k, overlap in SWEEP_GRID
    ),
)

ITEM_BASED_CROSS_VALIDATION = build_query(
    TRAIN,
    """folded AS (
        SELECT *, CAST(CAST('0x' || md5(user_id || ':' || business_id)[1:8] AS BIGINT) % 5 AS INT) AS fold
        FROM ratings)""",
    *[
        f"""held_{fold} AS (SELECT * FROM folded WHERE fold = {fold}),
        rest_{fold} AS (SELECT * FROM folded WHERE fold <> {fold}),
        {item_based_ctes(f"model_{fold}", f"rest_{fold}", f"held_{fold}")}"""
        for fold in FOLDS
    ],
    select="\nUNION ALL ".join(
        f"SELECT fold, {ERROR_METRICS} FROM held_{fold} JOIN model_{fold} USING (user_id, business_id) GROUP BY 1"
        for fold in FOLDS
    ),
)

TEMPORAL_BACKTEST = build_query(
    TRAIN,
    EVENTS,
    """known AS (
        SELECT * FROM valid_events
        WHERE event_date < DATE '2024-04-01' AND epoch_us(arrived_at) < epoch_us(TIMESTAMP '2024-04-01'))""",
    "later AS (SELECT * FROM rates WHERE event_date >= DATE '2024-04-01')",
    merged_ratings_cte("at_cut_off", "known"),
    item_based_ctes("model", "at_cut_off", "later"),
    select=f"""
    SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, {ERROR_METRICS}
    FROM later JOIN model USING (user_id, business_id) GROUP BY 1""",
)

RECOMMENDATION_QUALITY = build_query(
    TRAIN,
    TEST,
    "methods AS (SELECT unnest(['item_based', 'user_based', 'popular']) AS method)",
    f"""lists AS (
        SELECT 'item_based' AS method, user_id, business_id, rank FROM ({ITEM_BASED_RECOMMENDATIONS})
        UNION ALL SELECT 'user_based', user_id, business_id, rank FROM ({USER_BASED_RECOMMENDATIONS})
        UNION ALL SELECT 'popular', user_id, business_id, rank FROM ({POPULAR_RECOMMENDATIONS}))""",
    """targets AS (
        SELECT user_id, business_id FROM test ANTI JOIN ratings USING (user_id, business_id)
        GROUP BY 1, 2 HAVING avg(stars) >= 4)""",
    """found AS (
        SELECT method, user_id, count(*) AS n_targets, count(rank) AS hits
        FROM (SELECT * FROM methods, targets) LEFT JOIN lists USING (method, user_id, business_id) GROUP BY 1, 2)""",
    select="""
    SELECT method, count(user_id) AS n_users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits,
           avg(CAST(hits > 0 AS INT)) AS hit_rate, avg(hits / n_targets) AS recall,
           (SELECT count(DISTINCT business_id) FROM lists WHERE lists.method = methods.method) AS n_businesses
    FROM methods LEFT JOIN found USING (method) GROUP BY methods.method""",
)
