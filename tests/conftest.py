import pytest

from starweave.session import build_session
from tests.datasets import make_edge_case_tables
from tests.support import precompute_results, get_sample_data_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Retry a failed task once, so that tasks can be rerun as on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # A large, fractional-hour UTC offset exposes code that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Fail on missing join keys instead of running a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The test tables are tiny, so large memory pages, a large young generation, detailed explain output and the
        # optimizing JIT compiler cost more than they save.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
        ),
    }
    session = build_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": write_data_dir(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def prefetched(request, spark, data_folders):
    yield from precompute_results(
        request, lambda query, data: query(spark, data_folders[data]).toArrow()
    )


@pytest.fixture
def result(prefetched, query, data):
    """Return the result of ``query`` on the dataset named ``data`` as an Arrow table."""
    return prefetched[query, data].result()


@pytest.fixture
def folder(data_folders, data):
    return data_folders[data]
