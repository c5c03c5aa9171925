import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dimwright.session import build_session, session_setting
from tests.helpers import FORCE_SKEW_HANDLING_CONF
from tests.made_up import write_tables

# These settings only reduce per-job overhead, which dominates the runtime of thousands of tiny jobs.
FAST_TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone with daylight saving, to catch time-zone-dependent results."""
    session = build_session(
        "dimwright tests",
        {
            **FAST_TEST_SPARK_CONF,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def split_keys(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the skew-handling code path used for large inputs."""
    with ExitStack() as stack:
        for key, value in FORCE_SKEW_HANDLING_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture(params=["whole_keys", "split_keys"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with skew handling forced on."""
    if request.param == "split_keys":
        request.getfixturevalue("split_keys")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables at each scale."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def made_up_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """A folder with small tables that are made up for the tests, and full of nulls, ties and copies."""
    return write_tables(tmp_path_factory.mktemp("made_up"), seed=1, size=240)


@pytest.fixture(params=["folder", "catalog"])
def new_table(request: pytest.FixtureRequest, tmp_path: Path) -> Callable[[], str]:
    """Return a factory for unique table names. Each test runs once with paths and once with catalog names."""
    prefix = f"{tmp_path}/" if request.param == "folder" else "default."
    return lambda: f"{prefix}table_{uuid.uuid4().hex}"
