import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

import tillhouse
from tests import awkward
from tests.support import write_data_dir
from tillhouse.plans.catalog import get_jobs

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # Use a non-UTC zone to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Reduce setup overhead, which dominates the runtime of thousands of tiny queries.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "5",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    python_paths = [
        str(Path(tillhouse.__file__).parents[1]),
        os.environ.get("PYTHONPATH", ""),
    ]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
    conf = SPARK_CONF | {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="module")
def start_job(spark):
    """Submit jobs to a thread pool, since a single job on tiny tables cannot use all cores."""

    def submit_job(name: str, data_dir: str) -> Future:
        return pool.submit(
            lambda: get_jobs()[name](spark.newSession(), data_dir).toArrow()
        )

    pool = ThreadPoolExecutor(4)
    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key in overrides:
        spark.conf.unset(key)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def one_sale_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("one-sale"), **awkward.SINGLE_SALE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
