"""The neighbourhood and baseline queries in DuckDB SQL, computed by brute-force scoring of every candidate."""

from starweave.plans.inputs_sql import (
    LISTED_PAIRS,
    TEST,
    TRAIN,
    cosine,
    snap_to_zero,
    build_query,
)
from starweave.plans.similarity_sql import (
    BUSINESS_COSINES,
    DEVIATIONS,
    USER_COSINES,
    NEIGHBOR_FILTER,
    business_cosines,
    nearest_neighbors_cte,
)


def user_based_ctes(name: str, k: int = 14, max_overlap: int = 14) -> str:
    """Build the user-based CTEs ``<name>_neighbors`` and ``<name>`` (predictions) from ``deviations`` and ``requests``."""
    return f"""{name}_shared AS (
        SELECT q.user_id, q.business_id, rater.user_id AS neighbor_id, mine.deviation AS x, theirs.deviation AS y
        FROM requests q
        JOIN deviations rater ON rater.business_id = q.business_id
        JOIN deviations mine ON mine.user_id = q.user_id AND mine.business_id <> q.business_id
        JOIN deviations theirs ON theirs.user_id = rater.user_id AND theirs.business_id = mine.business_id
        QUALIFY row_number() OVER (PARTITION BY q.user_id, q.business_id, rater.user_id
                                   ORDER BY mine.business_id) <= {max_overlap}),
    {name}_similarities AS (
        SELECT user_id, business_id, neighbor_id, {cosine("x", "y")} AS similarity FROM {name}_shared GROUP BY 1, 2, 3),
    {name}_neighbors AS (
        SELECT q.user_id, q.business_id, rater.user_id AS neighbor_id,
               CAST(row_number() OVER (PARTITION BY q.user_id, q.business_id
                    ORDER BY round(coalesce(s.similarity, 0), 9) DESC, rater.user_id) AS INT) AS rank,
               coalesce(s.similarity, 0.0) AS similarity, rater.deviation
        FROM requests q
        JOIN deviations rater ON rater.business_id = q.business_id
        LEFT JOIN {name}_similarities s
               ON s.user_id = q.user_id AND s.business_id = q.business_id AND s.neighbor_id = rater.user_id
        WHERE q.user_id IN (SELECT user_id FROM deviations) QUALIFY rank <= {k}),
    {name} AS (
        SELECT user_id, business_id, coalesce({snap_to_zero("user_mean + shift")}, 0.0) AS prediction,
               shift IS NULL AS is_fallback
        FROM requests
        LEFT JOIN (SELECT user_id, business_id, sum(similarity * deviation) / nullif(sum(abs(similarity)), 0) AS shift
                   FROM {name}_neighbors GROUP BY 1, 2) USING (user_id, business_id)
        LEFT JOIN (SELECT user_id, max(user_mean) AS user_mean FROM deviations GROUP BY 1) USING (user_id))"""


def item_based_ctes(
    name: str, ratings: str = "ratings", requests: str = "requests"
) -> str:
    """Build the item-based CTEs ``<name>_neighbors`` and ``<name>`` (predictions)."""
    return f"""{business_cosines(f"{name}_pairs", ratings)},
    {name}_requests AS (SELECT DISTINCT user_id, business_id FROM {requests}),
    {name}_neighbors AS (
        SELECT q.user_id, q.business_id, r.business_id AS neighbor_id,
               CAST(row_number() OVER (PARTITION BY q.user_id, q.business_id
                    ORDER BY round(coalesce(p.similarity, 0), 9) DESC, r.business_id) AS INT) AS rank,
               coalesce(p.similarity, 0.0) AS similarity, r.stars
        FROM {name}_requests q
        JOIN {ratings} r ON r.user_id = q.user_id AND r.business_id <> q.business_id
        LEFT JOIN {name}_pairs p ON p.business_id_1 = least(q.business_id, r.business_id)
                                AND p.business_id_2 = greatest(q.business_id, r.business_id)
        QUALIFY rank <= 4000),
    {name} AS (
        SELECT user_id, business_id, coalesce(estimate, 0.0) AS prediction, estimate IS NULL AS is_fallback
        FROM {name}_requests
        LEFT JOIN (SELECT user_id, business_id, sum(similarity * stars) / nullif(sum(abs(similarity)), 0) AS estimate
                   FROM {name}_neighbors GROUP BY 1, 2) USING (user_id, business_id))"""


def bias_ctes(iterations: int) -> str:
    """Build the CTEs ``user_bias_<n>`` and ``business_bias_<n>`` for n up to ``iterations``."""
    ctes = [
        "user_bias_0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS bias FROM ratings)"
    ]
    for step in range(1, iterations + 1):
        for kind, other_kind, other_step in (
            ("business", "user", step - 1),
            ("user", "business", step),
        ):
            ctes.append(
                f"""{kind}_bias_{step} AS MATERIALIZED (
                SELECT {kind}_id, sum(stars - {GLOBAL_MEAN} - bias) / (count(*) + 5) AS bias
                FROM ratings JOIN {other_kind}_bias_{other_step} USING ({other_kind}_id) GROUP BY 1)"""
            )
    return ",\n".join(ctes)


GLOBAL_MEAN = "(SELECT coalesce(avg(stars), 3) FROM ratings)"

TOP_UNRATED = """
SELECT user_id, business_id,
       CAST(row_number() OVER (PARTITION BY user_id
            ORDER BY round(prediction, 9) DESC, n_support DESC, business_id) AS INT) AS rank,
       prediction, n_support
FROM candidates ANTI JOIN ratings USING (user_id, business_id) QUALIFY rank <= 10"""

USER_NEIGHBORS = build_query(
    TRAIN,
    TEST,
    DEVIATIONS,
    user_based_ctes("model"),
    select="SELECT * FROM model_neighbors",
)

USER_BASED_PREDICTIONS = build_query(
    TRAIN, TEST, DEVIATIONS, user_based_ctes("model"), select="SELECT * FROM model"
)

ITEM_NEIGHBORS = build_query(
    TRAIN, TEST, item_based_ctes("model"), select="SELECT * FROM model_neighbors"
)

ITEM_BASED_PREDICTIONS = build_query(
    TRAIN, TEST, item_based_ctes("model"), select="SELECT * FROM model"
)

PREDICTIONS_FROM_STORED_PAIRS = build_query(
    TRAIN,
    TEST,
    LISTED_PAIRS,
    """estimates AS (
        SELECT q.user_id, q.business_id, sum(similarity * stars) / sum(abs(similarity)) AS estimate, count(*) AS n
        FROM requests q
        JOIN listed_both_ways s ON s.business_id = q.business_id AND similarity <> 0
        JOIN ratings r ON r.user_id = q.user_id AND r.business_id = s.neighbor_id GROUP BY 1, 2)""",
    select="""
    SELECT user_id, business_id, coalesce(estimate, 0.0) AS prediction, coalesce(n, 0) AS n_neighbors
    FROM requests LEFT JOIN estimates USING (user_id, business_id)""",
)

COLD_START_PREDICTIONS = build_query(
    TRAIN,
    TEST,
    item_based_ctes("model"),
    select=f"""
    SELECT user_id, business_id,
           least(5, greatest(1, CASE WHEN is_fallback THEN coalesce(user_mean, business_mean, {GLOBAL_MEAN})
                                     ELSE prediction END)) AS prediction,
           CASE WHEN NOT is_fallback THEN 'item_based' WHEN user_mean IS NOT NULL THEN 'user_mean'
                WHEN business_mean IS NOT NULL THEN 'business_mean' ELSE 'global_mean' END AS source
    FROM model
    LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM ratings GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM ratings GROUP BY 1) USING (business_id)""",
)

BIAS_BASELINE_PREDICTIONS = build_query(
    TRAIN,
    TEST,
    bias_ctes(10),
    """fitted AS (
        SELECT user_id, business_id, coalesce(u.bias, 0) AS of_user, coalesce(b.bias, 0) AS of_business
        FROM requests LEFT JOIN user_bias_10 u USING (user_id) LEFT JOIN business_bias_10 b USING (business_id))""",
    select=f"""
    SELECT user_id, business_id, {snap_to_zero("of_user")} AS user_bias, {snap_to_zero("of_business")} AS business_bias,
           {snap_to_zero(f"{GLOBAL_MEAN} + of_user + of_business")} AS prediction
    FROM fitted""",
)

ITEM_BASED_RECOMMENDATIONS = build_query(
    TRAIN,
    BUSINESS_COSINES,
    nearest_neighbors_cte("pairs", "business_id", NEIGHBOR_FILTER, 14),
    """candidates AS (
        SELECT user_id, neighbor_id AS business_id, sum(similarity * stars) / sum(similarity) AS prediction,
               count(*) AS n_support
        FROM ratings JOIN nearest USING (business_id) GROUP BY 1, 2)""",
    select=TOP_UNRATED,
)

USER_BASED_RECOMMENDATIONS = build_query(
    TRAIN,
    USER_COSINES,
    nearest_neighbors_cte("pairs", "user_id", NEIGHBOR_FILTER, 14),
    "means AS (SELECT user_id, avg(stars) AS own_mean FROM ratings GROUP BY 1)",
    f"""candidates AS (
        SELECT n.user_id, business_id,
               {snap_to_zero("max(own_mean) + sum(similarity * deviation) / sum(similarity)")} AS prediction,
               count(*) AS n_support
        FROM nearest n JOIN means USING (user_id) JOIN deviations d ON d.user_id = n.neighbor_id GROUP BY 1, 2)""",
    select=TOP_UNRATED,
)

POPULAR_RECOMMENDATIONS = build_query(
    TRAIN,
    TEST,
    "chart AS (SELECT business_id, count(*) AS n_raters FROM ratings GROUP BY 1)",
    "everyone AS (SELECT user_id FROM train UNION SELECT user_id FROM test)",
    select="""
    SELECT user_id, business_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, business_id) AS INT) AS rank, n_raters
    FROM (SELECT * FROM everyone, chart) ANTI JOIN ratings USING (user_id, business_id) QUALIFY rank <= 10""",
)
