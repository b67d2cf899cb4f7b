import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake.session import create_session
from meterlake.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import sample_dir

# Thousands of tiny jobs run faster without the optimising JIT compiler and with cheaper process spawning.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "meterlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def new_name() -> str:
    """Return a database or schema name unique to this test."""
    return f"test_{uuid.uuid4().hex[:10]}"


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path, new_name: str) -> Lake:
    return Lake(spark, new_name, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of the realistic sample, edge-case or empty tables."""
    if request.param == "sample":
        return sample_dir("sf0.001")
    return request.getfixturevalue(f"{request.param}_dir")
