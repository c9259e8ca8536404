"""Helpers for comparing results and building small test tables."""

import inspect
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave import workspace
from starweave.sources.tables import RATINGS_SCHEMA, SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def precompute_results(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[tuple, Future]]:
    """Run ``compute`` concurrently for the module's selected tests that are parametrized with all its arguments.

    Jobs on tiny tables are dominated by scheduling overhead, so this is much faster than running them sequentially.
    """
    arg_names = inspect.signature(compute).parameters
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        test_params = item.callspec.params if hasattr(item, "callspec") else {}
        if item.module is request.module and arg_names.keys() <= test_params.keys():
            args = tuple(test_params[name] for name in arg_names)
            if args not in futures:
                futures[args] = pool.submit(compute, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first so that rounding errors can't change the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_float_values = [str(value) for value in row if not isinstance(value, float)]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        if left != right:
            assert len(left) == len(right) and all(
                map(values_match, left, right)
            ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def sum_shuffle_metric(
    compute: Callable[[], DataFrame],
    scratch_dir: Path,
    metric: str = "shuffleRecordsWritten",
) -> int:
    """Sum ``metric`` over all shuffles needed to compute a result, including those for intermediate tables."""
    totals = []

    def sum_plan_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_plan_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_plan_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_plan_metric(children.apply(index)) for index in range(children.size())
        )

    def materialize_and_measure(df: DataFrame, _=None) -> DataFrame:
        path = str(scratch_dir / uuid.uuid4().hex)
        pq.write_table(df.toArrow(), path)
        totals.append(sum_plan_metric(df._jdf.queryExecution().executedPlan()))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "_store", materialize_and_measure)
        materialize_and_measure(compute())
    return sum(totals)


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the lines of all part files in ``output_dir``, in file name order."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]
