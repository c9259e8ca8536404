"""Shared half-step for alternating optimisation: fix one side's parameters and solve for the other side's.

A half-step is a join followed by an aggregation. Sums are partially aggregated before the shuffle and hot keys are
salted, so no task ever holds all ratings of one user or business. Nothing is broadcast or collected, so
many half-steps run as the stages of a single job.

Parameters are a table (idx, n_ratings, ...) for the ids of one kind. A half-step is a list of SQL query templates,
each of which reads the previous one through ``FROM {}``. A job nests them as subqueries in one statement, which Spark
analyses much faster than a separate DataFrame for each.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.matrix import other_kind
from starweave.operators.ratings import BUSINESS, USER
from starweave.operators.skew import (
    LANE_ROWS,
    assign_slice,
    repartition_full_width,
    task_count,
)
from starweave.session import rebind_to_session, create_child_session
from starweave.workspace import IterationCheckpoint

# Checkpoint interval in half-steps, which bounds the recomputation after an executor is lost.
STEPS_PER_JOB = 7

_SPARK_CONF = {
    # The layout already handles partition sizes and skew, so re-planning after each stage only adds overhead.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.exchange.reuse": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Aggregations by id have too many distinct keys to benefit from the small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The analyser needs one pass per nested subquery.
    "spark.sql.analyzer.maxIterations": "10000",
    # These two settings let all half-steps of all fits reuse the same generated classes.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Maps a kind and a job's initial parameters to the query templates that solve for that kind. Their input is each
# rating (user, business, stars) joined to the parameters of the fixed side.
Solver = Callable[[str, DataFrame], list[str]]


@dataclass(frozen=True)
class RatingLayout:
    """Two cached copies of the ratings, partitioned and sorted by user and by business, so half-steps never shuffle them.

    They are registered as the temp views ``by_user`` and ``by_business`` in a ``session`` dedicated to this layout.
    """

    session: SparkSession
    is_sliced: dict[str, bool]

    def half_steps(
        self, params: DataFrame, kinds: Sequence[str], solver: Solver
    ) -> DataFrame:
        """Return the parameters after solving for each of ``kinds`` in order, as a single job."""
        queries = []
        for kind in kinds:
            fixed_kind = other_kind(kind)
            join_sql = (
                f"SELECT * FROM {{}} JOIN by_{fixed_kind} ON idx = `{fixed_kind}`"
            )
            if self.is_sliced[fixed_kind]:
                queries.append(
                    f"SELECT *, explode(sequence(0, (n_ratings - 1) div {LANE_ROWS})) AS copy FROM {{}}"
                )
                join_sql += " AND copy = slice"
            queries += [join_sql, *solver(kind, params)]
        return self.session.sql(
            _nest_subqueries(queries), rows=rebind_to_session(params, self.session)
        )

    def alternate(
        self,
        initial_users: DataFrame,
        solver: Solver,
        iterations: int,
        steps_per_job: int | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return checkpointed business parameters and lazy user parameters, in the session of ``initial_users``."""
        spark = initial_users.sparkSession
        params = initial_users
        checkpoint = IterationCheckpoint()
        for kinds in batched(
            [BUSINESS, *[USER, BUSINESS] * (iterations - 1)],
            steps_per_job or STEPS_PER_JOB,
        ):
            params = checkpoint.replace(self.half_steps(params, kinds, solver))
        return rebind_to_session(params, spark), rebind_to_session(
            self.half_steps(params, [USER], solver), spark
        )


@contextmanager
def rating_layout(
    ratings: DataFrame, largest_degree: Mapping[str, int]
) -> Iterator[RatingLayout]:
    """Partition and cache (user, business, stars, user_degree, business_degree) until the context exits."""
    shuffle_conf = {"spark.sql.shuffle.partitions": str(task_count(ratings))}
    session = create_child_session(ratings.sparkSession, _SPARK_CONF | shuffle_conf)
    ratings = rebind_to_session(ratings, session)
    # If a kind needs no salting, its parameters are already co-partitioned with the ratings after they are solved.
    is_sliced = {kind: degree > LANE_ROWS for kind, degree in largest_degree.items()}

    def partition_ratings(kind: str) -> DataFrame:
        salt = assign_slice(other_kind(kind), f"{kind}_degree", LANE_ROWS)
        salt_cols = {"slice": salt} if is_sliced[kind] else {}
        rows = ratings.withColumns(salt_cols).select(
            USER, BUSINESS, "stars", *salt_cols
        )
        return repartition_full_width(rows, kind, *salt_cols).sortWithinPartitions(
            kind, *salt_cols
        )

    try:
        for kind in is_sliced:
            partition_ratings(kind).persist().createTempView(f"by_{kind}")
        yield RatingLayout(session, is_sliced)
    finally:
        # Dropping a view also unpersists its cached data.
        for kind in is_sliced:
            session.catalog.dropTempView(f"by_{kind}")


def solve_vectors(
    observations: DataFrame,
    key: str,
    rank: int,
    penalty: float,
    implicit_factors: DataFrame | None = None,
) -> DataFrame:
    """Return (key, n_ratings, features) solved by ``least_squares``. Both inputs need a ``features`` column."""
    fixed_factors = (
        implicit_factors.selectExpr(*unpack_features(rank))
        if implicit_factors is not None
        else None
    )
    queries = [
        f"SELECT `{key}`, stars, {', '.join(unpack_features(rank))} FROM {{}}",
        *least_squares(key, rank, penalty, fixed_factors),
        f"SELECT idx AS `{key}`, n_ratings, {packed(rank)} FROM {{}}",
    ]
    return observations.sparkSession.sql(_nest_subqueries(queries), rows=observations)


def normal_equations(
    observations: DataFrame,
    key: str,
    rank: int,
    penalty: float,
    implicit_factors: DataFrame | None = None,
) -> DataFrame:
    """Return the systems of ``solve_vectors`` as (key, n_ratings, matrix, right_side), with row-major upper triangles."""
    fixed_factors = (
        implicit_factors.selectExpr(*unpack_features(rank))
        if implicit_factors is not None
        else None
    )
    matrix_sql, rhs_sql = (", ".join(names) for names in _system_column_names(rank))
    queries = [
        f"SELECT `{key}`, stars, {', '.join(unpack_features(rank))} FROM {{}}",
        _normal_equations_sql(key, rank, penalty, fixed_factors),
        f"SELECT idx AS `{key}`, n_ratings, array({matrix_sql}) AS matrix, array({rhs_sql}) AS right_side FROM {{}}",
    ]
    return observations.sparkSession.sql(_nest_subqueries(queries), rows=observations)


def with_solution(rows: DataFrame, rhs_col: str, rank: int, name: str) -> DataFrame:
    """Solve each row's ``matrix`` (from ``normal_equations``) against ``rhs_col`` and add the solution as ``name``."""
    array_cols = zip(("matrix", rhs_col), _system_column_names(rank))
    unpack_sql = ", ".join(
        f"`{col}`[{i}] AS {alias}"
        for col, aliases in array_cols
        for i, alias in enumerate(aliases)
    )
    passthrough_cols = ", ".join(f"`{column}`" for column in rows.columns)
    queries = [
        f"SELECT *, {unpack_sql} FROM {{}}",
        *_gaussian_elimination_sql(rank, passthrough_cols),
        f"SELECT {passthrough_cols}, {packed(rank, name)} FROM {{}}",
    ]
    return rows.sparkSession.sql(_nest_subqueries(queries), rows=rows)


def _nest_subqueries(queries: Sequence[str]) -> str:
    return reduce(
        lambda subquery, query: f"({query.format(subquery)})", queries, "{rows}"
    )


def unpack_features(rank: int) -> list[str]:
    """Return SQL expressions that unpack ``features`` into the columns x0, x1, ..."""
    return [f"coalesce(features[{i}], 0D) AS x{i}" for i in range(rank)]


def packed(rank: int, name: str = "features") -> str:
    return f"array({', '.join(f'x{i}' for i in range(rank))}) AS `{name}`"


def least_squares(
    key: str, rank: int, penalty: float, implicit_factors: DataFrame | None = None
) -> list[str]:
    """Return query templates that solve (V^T V + penalty * n * I) p = V^T r per key, as (idx, n_ratings, x0, x1, ...).

    V comes from the x0, x1, ... of the key's n rows and r from their ``stars``. The system is positive
    definite, so Gauss-Jordan elimination needs no pivoting and is unrolled into plain column arithmetic.

    For implicit feedback (Hu et al., ICDM 2008), ``implicit_factors`` holds all vectors of the fixed side.
    Observed rows then have preference 1 with confidence 1 + ``stars``, and all others preference 0 with confidence 1.
    """
    return [
        _normal_equations_sql(key, rank, penalty, implicit_factors),
        *_gaussian_elimination_sql(rank, "idx, n_ratings"),
    ]


def _upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    """Return the upper-triangle indices of an augmented symmetric matrix. Column ``rank`` is the right-hand side."""
    return [(i, j) for i in range(rank) for j in range(i, rank + 1)]


def _system_column_names(rank: int) -> tuple[list[str], list[str]]:
    """Return the column names of a system's matrix and of its right-hand side."""
    return [f"a{i}_{j}" for i, j in _upper_triangle_indices(rank) if j < rank], [
        f"a{i}_{rank}" for i in range(rank)
    ]


def _normal_equations_sql(
    key: str, rank: int, penalty: float, implicit_factors: DataFrame | None
) -> str:
    products = {
        (i, j): f"x{i} * x{j}" for i, j in _upper_triangle_indices(rank) if j < rank
    }
    if implicit_factors is None:
        sums = {cell: f"sum({product})" for cell, product in products.items()}
        sums |= {(i, rank): f"sum(x{i} * stars)" for i in range(rank)}
    else:
        gram_exprs = [f"coalesce(sum({product}), 0D)" for product in products.values()]
        gram = dict(zip(products, implicit_factors.selectExpr(*gram_exprs).first()))
        sums = {
            cell: f"sum({product} * stars) + {gram[cell]!r}D"
            for cell, product in products.items()
        }
        sums |= {(i, rank): f"sum(x{i} * (1D + stars))" for i in range(rank)}
    for i in range(rank):
        sums[i, i] += f" + {float(penalty)!r}D * double(count(*))"
    # The sums are never null. coalesce marks them non-nullable, which removes null checks from the generated code.
    system_sql = ", ".join(
        f"coalesce({sums[i, j]}, 0D) AS a{i}_{j}"
        for i, j in _upper_triangle_indices(rank)
    )
    return f"SELECT `{key}` AS idx, count(*) AS n_ratings, {system_sql} FROM {{}} GROUP BY `{key}`"


def _gaussian_elimination_sql(rank: int, passthrough_cols: str) -> list[str]:
    def build_elimination_expr(i: int, j: int, pivot: int) -> str:
        ratio = f"coalesce(a{pivot}_{j} / a{pivot}_{pivot}, 0D)"
        value = (
            ratio
            if i == pivot
            else f"a{i}_{j} - a{min(i, pivot)}_{max(i, pivot)} * {ratio}"
        )
        return f"{value} AS x{i}" if pivot == rank - 1 else f"{value} AS a{i}_{j}"

    queries = []
    for pivot in range(rank):
        remaining_cols = ", ".join(
            build_elimination_expr(i, j, pivot)
            for i, j in _upper_triangle_indices(rank)
            if j > pivot
        )
        queries.append(f"SELECT {passthrough_cols}, {remaining_cols} FROM {{}}")
    return queries
