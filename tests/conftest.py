import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from postloom.session import CHECKPOINT_DIR_KEY, build_session, temporary_settings
from postloom.sources.bucket import Bucket
from tests.odd_tables import EDGE_CASE_TABLES
from tests.rows import write_tables

# Tests run many short jobs, so favour fast JIT compilation over full optimisation.
SHORT_RUN_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_DIR_KEY: str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JAVA_OPTIONS),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of generated input tables with thousands of rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the handcrafted edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture
def bucket(spark, tmp_path):
    return Bucket(spark, str(tmp_path / "bucket"))


@pytest.fixture
def set_conf(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            temporary_settings(spark, {key: value})
        )
