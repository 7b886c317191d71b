import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pinpost.queries.tables import TABLES
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with an unusual offset to expose code that should use UTC but doesn't.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Create tables that are empty except for one header-only chunk file."""
    tables = {name: [] for name in TABLES} | {
        "chunk_lines": [("chunk_0.csv", 1, "lat,lon")]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans by disabling auto-broadcast joins and partition coalescing."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: once with small-data query plans and once with large-data plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
