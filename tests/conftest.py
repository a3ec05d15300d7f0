"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aerolag.operators.lookup import BROADCAST_LIMIT_SETTING
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.serving import ServingFolder
from aerolag.storage.store import Store
from tests.builders import write_data_dir
from tests.odd_tables import generate_edge_case_tables
from tests.stops import CommitFaultInjector

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with Spark's defaults and an unusual time zone to expose time zone bugs."""
    java_options = (
        # Test jobs are too short to benefit from the JVM's optimising compiler.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
    )
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function mapping a scale factor such as ``sf0.01`` to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_rows: dict[str, list[dict]]
) -> str:
    """Return a data directory containing the edge-case tables."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def serving(spark: SparkSession, tmp_path: Path) -> ServingFolder:
    """Return an empty serving folder."""
    return ServingFolder(spark, str(tmp_path / "serving"))


@pytest.fixture(scope="session")
def stops() -> Iterator[CommitFaultInjector]:
    """Yield a fault injector that can crash a job at a chosen commit."""
    injector = CommitFaultInjector()
    with pytest.MonkeyPatch.context() as patch:
        for method in ("create_text", "fill"):
            patch.setattr(
                HadoopFileSystem,
                method,
                injector.guarding(getattr(HadoopFileSystem, method)),
            )
        yield injector
