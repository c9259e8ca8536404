"""The rating matrix queries in DuckDB SQL."""

from starweave.plans.inputs_sql import TEST, TRAIN, unpivot_by_kind, build_query
from starweave.plans.similarity_sql import DEVIATIONS

ALL_ROWS = "all_rows AS (SELECT 'train' AS split, * FROM train UNION ALL SELECT 'test', * FROM test)"
DICTIONARY = f"""dictionary AS (
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
    FROM (SELECT DISTINCT kind, id FROM {unpivot_by_kind("all_rows")}))"""

RATING_MATRIX = build_query(TRAIN, select="SELECT * FROM ratings")

USER_PROFILES = build_query(
    TRAIN,
    select="""
    SELECT user_id, count(*) AS n_ratings, sum(stars) AS total_stars, avg(stars) AS mean_stars,
           string_agg(business_id, ',' ORDER BY business_id) AS business_ids
    FROM ratings GROUP BY 1""",
)

BUSINESS_PROFILES = build_query(
    TRAIN,
    select="""
    SELECT business_id, count(*) AS n_ratings, sum(stars) AS total_stars, avg(stars) AS mean_stars
    FROM ratings GROUP BY 1""",
)

BUSINESS_RATER_INDEX = build_query(
    TRAIN,
    select="""
    SELECT business_id, block_no, count(*) AS n_users, string_agg(user_id, ',' ORDER BY user_id) AS user_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 AS block_no
          FROM ratings)
    GROUP BY 1, 2""",
)

CENTERED_RATINGS = build_query(
    TRAIN,
    DEVIATIONS,
    select="SELECT user_id, business_id, stars, user_mean, business_mean, deviation AS centered FROM deviations",
)

MATRIX_SUMMARY = build_query(
    TRAIN,
    TEST,
    ALL_ROWS,
    select="""
    SELECT name AS split, count(stars) AS n_rows,
           count(DISTINCT (user_id, business_id)) FILTER (stars IS NOT NULL) AS n_pairs,
           count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses, avg(stars) AS mean_stars,
           n_pairs / nullif(n_users * n_businesses, 0) AS density
    FROM (VALUES ('train'), ('test'), ('all')) splits(name) LEFT JOIN all_rows ON name IN (all_rows.split, 'all')
    GROUP BY name""",
)

ID_DICTIONARIES = build_query(
    TRAIN, TEST, ALL_ROWS, DICTIONARY, select="SELECT * FROM dictionary"
)

ENCODED_RATINGS = build_query(
    TRAIN,
    TEST,
    ALL_ROWS,
    DICTIONARY,
    select="""
    SELECT split, u.idx AS user_idx, b.idx AS business_idx, user_id, business_id, stars
    FROM all_rows
    JOIN dictionary u ON u.kind = 'user' AND u.id = user_id
    JOIN dictionary b ON b.kind = 'business' AND b.id = business_id""",
)

REQUEST_COVERAGE = build_query(
    TRAIN,
    TEST,
    select="""
    SELECT user_id, business_id, count(*) AS n_rows, user_id IN (SELECT user_id FROM train) AS known_user,
           business_id IN (SELECT business_id FROM train) AS known_business,
           count(ratings.stars) > 0 AS in_training
    FROM test LEFT JOIN ratings USING (user_id, business_id) GROUP BY 1, 2""",
)

DEGREE_DISTRIBUTION = build_query(
    TRAIN,
    f"degrees AS (SELECT kind, id, count(*) AS d FROM {unpivot_by_kind('ratings')} GROUP BY 1, 2)",
    select="""
    SELECT kind, CAST(pow(2, floor(log2(d + 0.5))) AS BIGINT) AS degree_from, count(*) AS n_ids,
           CAST(sum(d) AS BIGINT) AS n_ratings, max(d) AS max_degree,
           CAST(sum(d * (d - 1) // 2) AS BIGINT) AS n_co_ratings
    FROM degrees GROUP BY 1, 2""",
)

RATING_GRAPH_ISLANDS = build_query(
    f"RECURSIVE {TRAIN}",
    """links AS (
        SELECT DISTINCT a.business_id AS a, b.business_id AS b FROM ratings a JOIN ratings b USING (user_id))""",
    """reach(business_id, seed) AS (
        SELECT a, a FROM links GROUP BY a HAVING a = min(b)
        UNION SELECT b, seed FROM reach JOIN links ON a = business_id)""",
    select="""
    SELECT island_id, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
           count(*) AS n_ratings
    FROM ratings JOIN (SELECT business_id, min(seed) AS island_id FROM reach GROUP BY 1) USING (business_id)
    GROUP BY 1""",
)

HOT_IDS = build_query(
    TRAIN,
    select=f"""
    SELECT kind, id, count(*) AS n_rows, (SELECT count(*) FROM train) AS n_total
    FROM {unpivot_by_kind("train")} GROUP BY 1, 2 HAVING 500 * count(*) >= (SELECT count(*) FROM train)""",
)
