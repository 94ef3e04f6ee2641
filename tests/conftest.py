from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables

pytest.register_assert_rewrite("tests.support")

# Short jobs finish before the optimising JIT compiler pays off, and run best with a fixed-size heap.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g -Xmn600m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={tmp_dir} {_JVM_OPTIONS}",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.ROWS, like=data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    empty_tables = {name: [] for name in odd_tables.ROWS}
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), empty_tables, like=data_root / "sf0.001"
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample tables, hand-written edge cases and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")
