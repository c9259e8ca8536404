"""Shared common table expressions (CTEs) and helpers for building the reference SQL queries."""


def build_query(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(cte.strip() for cte in ctes) + "\n" + select.strip()


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0.0 ELSE {expr} END"


def cosine(x: str, y: str) -> str:
    """Return an aggregate expression for the cosine similarity of ``x`` and ``y`` over a group's rows."""
    return f"""CASE WHEN abs(sum({x} * {y})) >= 1e-9
        THEN sum({x} * {y}) / sqrt(sum({x} * {x}) * sum({y} * {y})) ELSE 0.0 END"""


def valid_rows_cte(name: str, table: str, value_col: str = "stars") -> str:
    return f"""{name} AS (
        SELECT * FROM {table} WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite({value_col}))"""


def parsed_lines_cte(name: str, table: str, header: str = "user_id") -> str:
    """Return a CTE that parses the lines of ``table`` into first_id, second_id, number and status."""
    return rf"""{name} AS (
        SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank'
                       WHEN first_id = '{header}' THEN 'header'
                       WHEN len(fields) < 3 THEN 'short'
                       WHEN first_id = '' OR second_id = '' THEN 'empty_id'
                       WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                            AND isfinite(number) THEN 'good'
                       ELSE 'bad_number' END AS status
        FROM (SELECT *, fields[1] AS first_id, fields[2] AS second_id, TRY_CAST(trim(fields[3]) AS DOUBLE) AS number
              FROM (SELECT *, string_split(line, ',') AS fields FROM {table})))"""


def accepted_rows_cte(name: str, table: str) -> str:
    return f"""{parsed_lines_cte(f"{name}_parsed", table)},
    {name} AS (
        SELECT first_id AS user_id, second_id AS business_id, number AS stars
        FROM {name}_parsed WHERE status = 'good')"""


def merged_ratings_cte(name: str, events_table: str) -> str:
    """Return a CTE that upserts or deletes ``ratings`` using the latest valid event per pair in ``events_table``."""
    return f"""{name} AS (
        SELECT user_id, business_id, CASE WHEN e.event_id IS NULL THEN r.stars ELSE e.stars END AS stars,
               CASE WHEN e.event_id IS NULL THEN 'kept'
                    WHEN r.stars IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
               e.event_id
        FROM ratings r FULL JOIN (
            SELECT * FROM {events_table}
            QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY event_time DESC, event_id DESC) = 1
        ) e USING (user_id, business_id)
        WHERE e.event_kind IS DISTINCT FROM 'delete')"""


def unpivot_by_kind(table: str) -> str:
    """Return a subquery that emits each row twice, once keyed by its user and once by its business."""
    return f"""(SELECT 'user' AS kind, user_id AS id, * FROM {table}
        UNION ALL SELECT 'business', business_id, * FROM {table})"""


AVERAGED_RATINGS = """ratings AS (
    SELECT user_id, business_id, avg(stars) AS stars, count(*) AS n_rows FROM train GROUP BY user_id, business_id)"""
TEST_REQUESTS = "requests AS (SELECT DISTINCT user_id, business_id FROM test)"

TRAIN = f"{valid_rows_cte('train', 'train_ratings')}, {AVERAGED_RATINGS}"
TEST = f"{valid_rows_cte('test', 'test_ratings')}, {TEST_REQUESTS}"
TRAIN_FILES = f"{accepted_rows_cte('train', 'train_lines')}, {AVERAGED_RATINGS}"
TEST_FILES = f"{accepted_rows_cte('test', 'test_lines')}, {TEST_REQUESTS}"

LISTED_PAIRS = f"""{parsed_lines_cte("pair_parsed", "pair_lines", "business_id_1")},
listed AS (
    SELECT least(first_id, second_id) AS business_id_1, greatest(first_id, second_id) AS business_id_2,
           max(number) AS similarity, count(*) AS n_lines
    FROM pair_parsed WHERE status = 'good' AND first_id <> second_id GROUP BY 1, 2),
listed_both_ways AS (
    SELECT business_id_1 AS business_id, business_id_2 AS neighbor_id, similarity, n_lines FROM listed
    UNION ALL SELECT business_id_2, business_id_1, similarity, n_lines FROM listed)"""

LOGGED = f"""{valid_rows_cte("logged_rows", "logged_predictions", "prediction")},
logged AS (SELECT model_name, user_id, business_id, avg(prediction) AS prediction FROM logged_rows GROUP BY 1, 2, 3)"""

EVENTS = """valid_events AS (
    SELECT DISTINCT *, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS event_date FROM rating_events
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND event_time IS NOT NULL
      AND (event_kind = 'delete' OR (event_kind = 'rate' AND isfinite(stars)))),
rates AS (SELECT * FROM valid_events WHERE event_kind = 'rate')"""
