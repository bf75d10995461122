import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playmart import scratch
from playmart.operators import joins
from playmart.session import build_session
from playmart.warehouse.store import Warehouse
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")

# Run both the session and the JVM in a time zone with DST to verify that results are time zone independent.
TIME_ZONE = "America/Los_Angeles"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "playmart-tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                f"-Duser.timezone={TIME_ZONE} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-data query plans: disable broadcast joins, so keys are salted, and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(joins, "SMALLEST_PIECE", 1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold to 4 KB so that a table with a few thousand rows exceeds it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Mark tests that use full datasets as slow, so that ``-m "not slow"`` selects a fast subset."""
    for item in items:
        if {"small_dir", "large_dir", "awkward_dir"}.intersection(item.fixturenames):
            item.add_marker(pytest.mark.slow)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames a job writes, retaining scratch tables so they can be re-executed."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer: DataFrameWriter, df: DataFrame) -> None:
        captured_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capturing_init)
    monkeypatch.setattr(
        scratch, "scratch_path", partial(scratch.scratch_path, lasting=True)
    )
    return captured_dfs
