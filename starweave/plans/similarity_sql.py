"""The similarity queries in DuckDB SQL, computed by brute-force comparison of all overlapping pairs."""

from starweave.plans.inputs_sql import (
    LISTED_PAIRS,
    TRAIN,
    cosine,
    snap_to_zero,
    build_query,
)

DEVIATIONS = f"""deviations AS (
    SELECT *, {snap_to_zero("stars - user_mean")} AS deviation, {snap_to_zero("stars - business_mean")} AS business_deviation
    FROM (SELECT user_id, business_id, stars, avg(stars) OVER (PARTITION BY user_id) AS user_mean,
                 avg(stars) OVER (PARTITION BY business_id) AS business_mean FROM ratings))"""


def cosine_pairs(
    name: str, table: str, entity: str, token: str, value: str, max_overlap: int | None
) -> str:
    """Build a CTE of (<entity>_1, <entity>_2, n_shared, similarity), with the smaller id first."""
    return f"""{name} AS (
        SELECT {entity}_1, {entity}_2, max(n_shared) AS n_shared, {cosine("x", "y")} AS similarity
        FROM (SELECT a.{entity} AS {entity}_1, b.{entity} AS {entity}_2, a.{value} AS x, b.{value} AS y,
                     count(*) OVER (PARTITION BY a.{entity}, b.{entity}) AS n_shared,
                     row_number() OVER (PARTITION BY a.{entity}, b.{entity} ORDER BY a.{token}) AS nth
              FROM {table} a JOIN {table} b ON a.{token} = b.{token} AND a.{entity} < b.{entity})
        WHERE nth <= {max_overlap or "n_shared"} GROUP BY 1, 2)"""


def business_cosines(name: str, table: str) -> str:
    return cosine_pairs(name, table, "business_id", "user_id", "stars", 4000)


def jaccard_pairs(
    name: str, table: str, entity: str = "business_id", token: str = "user_id"
) -> str:
    """Build a CTE of (<entity>_1, <entity>_2, n_shared, n_either, similarity) for overlapping pairs, smaller id first."""
    return f"""{name}_sets AS (SELECT {entity}, {token}, count(*) OVER (PARTITION BY {entity}) AS size FROM {table}),
    {name} AS (
        SELECT a.{entity} AS {entity}_1, b.{entity} AS {entity}_2, count(*) AS n_shared,
               max(a.size + b.size) - count(*) AS n_either, count(*) / (max(a.size + b.size) - count(*)) AS similarity
        FROM {name}_sets a JOIN {name}_sets b ON a.{token} = b.{token} AND a.{entity} < b.{entity} GROUP BY 1, 2)"""


def nearest_neighbors_cte(
    pairs: str, entity: str, predicate: str, k: int, score: str = "round(similarity, 9)"
) -> str:
    return f"""nearest AS (
        SELECT {entity}, neighbor_id,
               CAST(row_number() OVER (PARTITION BY {entity} ORDER BY {score} DESC, neighbor_id) AS INT) AS rank,
               n_shared, similarity
        FROM (SELECT {entity}_1 AS {entity}, {entity}_2 AS neighbor_id, n_shared, similarity FROM {pairs}
              UNION ALL SELECT {entity}_2, {entity}_1, n_shared, similarity FROM {pairs})
        WHERE {predicate} QUALIFY rank <= {k})"""


USER_COSINES = f"{DEVIATIONS}, {cosine_pairs('pairs', 'deviations', 'user_id', 'business_id', 'deviation', 14)}"
BUSINESS_COSINES = business_cosines("pairs", "ratings")
BUSINESS_JACCARD = jaccard_pairs("pairs", "ratings")
NEIGHBOR_FILTER = "n_shared >= 3 AND similarity > 0"

USER_SIMILARITY = build_query(
    TRAIN, USER_COSINES, select="SELECT * FROM pairs WHERE n_shared >= 3"
)

SIMILAR_USERS_TOP_K = build_query(
    TRAIN,
    USER_COSINES,
    nearest_neighbors_cte("pairs", "user_id", NEIGHBOR_FILTER, 14),
    select="SELECT * FROM nearest",
)

BUSINESS_SIMILARITY = build_query(TRAIN, BUSINESS_COSINES, select="SELECT * FROM pairs")

BUSINESS_SIMILARITY_CENTERED = build_query(
    TRAIN,
    DEVIATIONS,
    cosine_pairs(
        "pairs", "deviations", "business_id", "user_id", "business_deviation", None
    ),
    select="SELECT * FROM pairs WHERE n_shared >= 3",
)

RELATED_BUSINESSES = build_query(
    TRAIN,
    BUSINESS_JACCARD,
    nearest_neighbors_cte("pairs", "business_id", "true", 10, "similarity"),
    select="SELECT * FROM nearest",
)

LOOKALIKE_USERS = build_query(
    TRAIN,
    "active AS (SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)",
    jaccard_pairs("pairs", "active", "user_id", "business_id"),
    select="SELECT user_id_1, user_id_2, n_shared, similarity FROM pairs WHERE 2 * n_shared >= n_either",
)

JACCARD_PAIRS = build_query(
    TRAIN, BUSINESS_JACCARD, select="SELECT * FROM pairs WHERE 2 * n_shared >= n_either"
)

JACCARD_THRESHOLD_SWEEP = build_query(
    TRAIN,
    BUSINESS_JACCARD,
    "ends AS (SELECT unnest([business_id_1, business_id_2]) AS business_id, n_shared, n_either FROM pairs)",
    select="""
    SELECT CAST(percent AS INT) AS threshold_percent, count(business_id) // 2 AS n_pairs,
           count(DISTINCT business_id) AS n_businesses
    FROM range(20, 101, 10) thresholds(percent) LEFT JOIN ends ON 100 * n_shared >= percent * n_either GROUP BY 1""",
)

SIMILAR_PAIRS_AUDIT = build_query(
    TRAIN,
    LISTED_PAIRS,
    BUSINESS_JACCARD,
    select="""
    SELECT business_id_1, business_id_2, coalesce(pairs.similarity, 0.0) AS similarity,
           CASE WHEN n_lines IS NULL THEN 'missed' WHEN 2 * n_shared >= n_either THEN 'confirmed'
                ELSE 'wrong' END AS verdict
    FROM listed FULL JOIN pairs USING (business_id_1, business_id_2)
    WHERE n_lines IS NOT NULL OR 2 * n_shared >= n_either""",
)

SIMILAR_BUSINESS_GROUPS = build_query(
    f"RECURSIVE {TRAIN}",
    BUSINESS_JACCARD,
    """links AS (
        SELECT unnest([business_id_1, business_id_2]) AS a, unnest([business_id_2, business_id_1]) AS b
        FROM pairs WHERE 2 * n_shared >= n_either)""",
    """reach(business_id, member) AS (
        SELECT a, a FROM links UNION SELECT business_id, b FROM reach JOIN links ON a = member)""",
    select="""
    SELECT business_id, min(member) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE a = business_id) AS n_links
    FROM reach GROUP BY business_id""",
)

WHOLE_VECTOR_COSINE_PAIRS = build_query(
    TRAIN,
    """units AS (
        SELECT user_id, business_id,
               stars / nullif(sqrt(sum(stars * stars) OVER (PARTITION BY business_id)), 0) AS value
        FROM ratings)""",
    select="""
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, sum(a.value * b.value) AS similarity
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.business_id < b.business_id
    GROUP BY 1, 2 HAVING similarity >= 0.5 - 1e-9""",
)
