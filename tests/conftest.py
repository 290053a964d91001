from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shelfcast.jobs import JOBS
from shelfcast.session import local_session
from tests.awkward import write_source
from tests.support import shared_tables_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """SparkSession shared by all tests, in a time zone far from UTC to expose time zone bugs."""
    config = {
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(8, config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def scaled_down(spark: SparkSession) -> SparkSession:
    """SparkSession with auto-broadcast off and low AQE thresholds to expose skew on small data."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="session")
def shared() -> str:
    """Path to the shared test tables."""
    return shared_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small synthetic tables of edge-case rows."""
    return write_source(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["shared", "awkward"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def _job_and_source(test: pytest.Item) -> tuple[str, str]:
    return test.get_closest_marker("job").args[0], test.callspec.params["source"]


@pytest.fixture(scope="session")
def job_runs(request: pytest.FixtureRequest, spark: SparkSession):
    """Run each (job, source) pair needed by the selected tests once and yield the futures.

    A few jobs run concurrently because a single small job leaves cores idle.
    """

    def run_job(job_name: str, source_dir: str) -> pa.Table:
        return JOBS[job_name](spark, source_dir).toArrow()

    job_tests = (
        test for test in request.session.items if test.get_closest_marker("job")
    )
    pool = ThreadPoolExecutor(3)
    yield {
        (job_name, source_name): pool.submit(
            run_job, job_name, request.getfixturevalue(source_name)
        )
        for job_name, source_name in dict.fromkeys(map(_job_and_source, job_tests))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request: pytest.FixtureRequest, job_runs, source: str) -> pa.Table:
    """Output of the job named in the test's ``job`` marker, run on ``source``."""
    return job_runs[_job_and_source(request.node)].result()
