"""DuckDB SQL reference implementations of the file-based jobs, reading the archived lines directly."""

from starweave.plans.inputs_sql import (
    LISTED_PAIRS,
    LOGGED,
    TEST_FILES,
    TRAIN_FILES,
    build_query,
)
from starweave.plans.neighborhood_sql import item_based_ctes, user_based_ctes
from starweave.plans.similarity_sql import BUSINESS_JACCARD, DEVIATIONS

WITH_RMSE = """
SELECT user_id, business_id, prediction, (SELECT count(*) FROM test) AS n,
       (SELECT sqrt(avg(pow(stars - prediction, 2))) FROM test JOIN predicted USING (user_id, business_id)) AS rmse
FROM predicted"""

USER_BASED_JOB = build_query(
    TRAIN_FILES, TEST_FILES, DEVIATIONS, user_based_ctes("predicted"), select=WITH_RMSE
)

ITEM_BASED_JOB = build_query(
    TRAIN_FILES,
    TEST_FILES,
    item_based_ctes("model"),
    """predicted AS (
        SELECT user_id, business_id, CASE WHEN rank IS NULL THEN prediction ELSE 0.0 END AS prediction
        FROM model LEFT JOIN (SELECT * FROM model_neighbors WHERE rank = 4000) USING (user_id, business_id))""",
    select=WITH_RMSE,
)

JACCARD_PAIRS_JOB = build_query(
    TRAIN_FILES,
    BUSINESS_JACCARD,
    select="SELECT business_id_1, business_id_2, similarity FROM pairs WHERE 2 * n_shared >= n_either",
)

LOADED_RATING_FILES = build_query(
    TRAIN_FILES,
    TEST_FILES,
    select="SELECT 'train' AS split, * FROM train UNION ALL SELECT 'test', * FROM test",
)

RATING_FILES_VALIDATION = build_query(
    TRAIN_FILES,
    TEST_FILES,
    select="""
    SELECT split, file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'blank') AS n_blank, count(*) FILTER (status = 'header') AS n_header,
           count(*) FILTER (status = 'short') AS n_short, count(*) FILTER (status = 'empty_id') AS n_empty_id,
           count(*) FILTER (status = 'bad_number') AS n_bad_stars, count(*) FILTER (status = 'good') AS n_good,
           min(line_no) FILTER (status IN ('short', 'empty_id', 'bad_number')) AS first_bad_line,
           first_bad_line IS NULL AS passes
    FROM (SELECT 'train' AS split, * FROM train_parsed UNION ALL SELECT 'test', * FROM test_parsed) GROUP BY 1, 2""",
)

LOADED_SIMILAR_PAIRS = build_query(
    LISTED_PAIRS, select="SELECT * FROM listed_both_ways"
)

EXPORTED_PREDICTIONS = build_query(LOGGED, select="SELECT * FROM logged")

HOLDOUT_SPLIT = build_query(
    TRAIN_FILES,
    """drawn AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY lot, business_id)
              <= count(*) OVER (PARTITION BY user_id) // 5 AS is_drawn
    FROM (SELECT *, md5(user_id || ':' || business_id) AS lot FROM ratings))""",
    select="""
SELECT user_id, business_id, stars,
       CASE WHEN bool_and(is_drawn) OVER (PARTITION BY business_id)
                 AND row_number() OVER (PARTITION BY business_id ORDER BY lot DESC, user_id DESC) = 1 THEN 'train'
            WHEN is_drawn THEN 'test' ELSE 'train' END AS split
FROM drawn""",
)
