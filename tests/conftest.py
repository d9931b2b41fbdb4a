from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flightops.session import CHECKPOINT_DIR_KEY, build_session
from flightops.sources.warehouse import ParquetWarehouse, Warehouse, open_warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local SparkSession that retries failed tasks once. Unusual time zones expose code that assumes UTC."""
    os.environ["TZ"] = "ODD-05:45"
    time.tzset()
    temp_dir = tmp_path_factory.getbasetemp()
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def database(spark: SparkSession) -> Warehouse:
    """An empty in-memory Derby database embedded in the Spark JVM."""
    return open_warehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample dataset of about 25,000 flights."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
