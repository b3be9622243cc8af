import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from nightbook import Warehouse, build_session
from nightbook.schemas import TABLES
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Return the directory of all tables at a scale factor that includes every kind of dirty row."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def warehouse_with(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that creates a warehouse seeded with the given rows per table."""

    def make_warehouse(**tables: list[dict]) -> Warehouse:
        folder = tmp_path_factory.mktemp("firm")
        return Warehouse(
            spark, str(folder / "warehouse"), write_tables(folder, **tables)
        )

    return make_warehouse


@pytest.fixture
def named_warehouse_with(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Like ``warehouse_with``, but each warehouse gets its own database."""

    def make_warehouse(**tables: list[dict]) -> Warehouse:
        folder = tmp_path_factory.mktemp("firm")
        sources = write_tables(folder, **tables)
        return Warehouse(
            spark, str(folder / "the firm's"), sources, database=folder.name, buckets=3
        )

    return make_warehouse


@pytest.fixture
def plan_on(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a function that runs a plan on the given rows per table. All other tables are empty."""

    def run_plan(
        plan: Callable[[SparkSession, str], DataFrame], **tables: list[dict]
    ) -> DataFrame:
        folder = tmp_path_factory.mktemp("firm")
        write_tables(folder, **dict.fromkeys(TABLES, ()) | tables)
        return plan(spark, str(folder))

    return run_plan


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins for the duration of the test."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
