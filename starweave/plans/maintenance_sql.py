"""DuckDB SQL reference for the maintenance queries, fully recomputing the state before and after the event feed."""

from starweave.plans.inputs_sql import (
    EVENTS,
    TRAIN,
    unpivot_by_kind,
    snap_to_zero,
    merged_ratings_cte,
    build_query,
)
from starweave.plans.similarity_sql import business_cosines, jaccard_pairs

MERGED = f"{TRAIN}, {EVENTS}, {merged_ratings_cte('merged', 'valid_events')}"

MERGED_RATINGS = build_query(MERGED, select="SELECT * FROM merged")

BUSINESS_SIMILARITY_CHANGES = build_query(
    MERGED,
    business_cosines("earlier", "ratings"),
    business_cosines("later", "merged"),
    select="""
    SELECT business_id_1, business_id_2,
           CASE WHEN a.n_shared IS NULL THEN 'added' WHEN b.n_shared IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           coalesce(a.n_shared, 0) AS old_shared, coalesce(b.n_shared, 0) AS new_shared,
           a.similarity AS old_similarity, b.similarity AS new_similarity
    FROM earlier a FULL JOIN later b USING (business_id_1, business_id_2)
    WHERE a.n_shared IS DISTINCT FROM b.n_shared OR abs(a.similarity - b.similarity) > 1e-9""",
)

JACCARD_PAIR_CHANGES = build_query(
    MERGED,
    jaccard_pairs("earlier", "ratings"),
    jaccard_pairs("later", "merged"),
    """compared AS (
        SELECT business_id_1, business_id_2, coalesce(a.similarity, 0.0) AS old_similarity,
               coalesce(b.similarity, 0.0) AS new_similarity
        FROM earlier a FULL JOIN later b USING (business_id_1, business_id_2))""",
    select="""
    SELECT business_id_1, business_id_2,
           CASE WHEN old_similarity < 0.5 THEN 'added' WHEN new_similarity < 0.5 THEN 'removed'
                ELSE 'changed' END AS change_kind,
           old_similarity, new_similarity
    FROM compared WHERE greatest(old_similarity, new_similarity) >= 0.5 AND old_similarity <> new_similarity""",
)

EXTENDED_DICTIONARIES = build_query(
    TRAIN,
    EVENTS,
    """sightings AS (
        SELECT user_id, business_id, false AS in_feed FROM train
        UNION ALL SELECT user_id, business_id, true FROM rates)""",
    select=f"""
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY is_new, id) - 1 AS idx, is_new
    FROM (SELECT kind, id, bool_and(in_feed) AS is_new FROM {unpivot_by_kind("sightings")} GROUP BY 1, 2)""",
)

PROFILES_AT_REQUEST_TIME = build_query(
    TRAIN,
    EVENTS,
    f"""asked AS (SELECT DISTINCT * FROM prediction_requests WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
changes AS (
    SELECT * REPLACE (CASE WHEN event_kind = 'rate' THEN stars END AS stars) FROM valid_events
    UNION ALL BY NAME SELECT user_id, business_id, stars FROM ratings),
known AS (
    SELECT request_id, kind, c.stars, c.user_id = a.user_id AND c.business_id = a.business_id AS is_own
    FROM {unpivot_by_kind("asked")} a JOIN {unpivot_by_kind("changes")} c USING (kind, id)
    WHERE event_id IS NULL OR (event_time < requested_at AND arrived_at < requested_at)
    QUALIFY row_number() OVER (
        PARTITION BY request_id, kind, c.user_id, c.business_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    ) = 1)""",
    select=f"""
SELECT request_id, user_id, business_id,
       count(stars) FILTER (kind = 'user') AS user_count,
       {snap_to_zero("avg(stars) FILTER (kind = 'user')")} AS user_mean,
       count(stars) FILTER (kind = 'business') AS business_count,
       {snap_to_zero("avg(stars) FILTER (kind = 'business')")} AS business_mean,
       max(stars) FILTER (is_own) AS known_stars
FROM asked LEFT JOIN known USING (request_id)
GROUP BY request_id, user_id, business_id""",
)
