import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.samples import generate_dirty_tables, write_sources
from tillhouse.models.warehouse import Warehouse
from tillhouse.session import start_session
from tillhouse.sources.files import FileSource
from tillhouse.sources.schemas import SCHEMAS, SNAPSHOT_DAY

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # The suite runs thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    "spark.driver.memory": "3g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **TEST_SETTINGS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, since results don't expose them."""
    plans, get_writer = [], DataFrame.write.fget

    def capture_plan(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_writer(df)

    monkeypatch.setattr(DataFrame, "write", property(capture_plan))
    return plans


@pytest.fixture
def no_broadcast(set_conf):
    """Disable automatic broadcast joins to simulate large lookup tables, such as customers."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def source_of(spark, tmp_path):
    """Return a FileSource factory that fills unspecified tables with valid default rows."""
    source_ids = count()

    def create_source(**tables: list[dict]) -> FileSource:
        return FileSource(
            spark, write_sources(tmp_path / f"source-{next(source_ids)}", **tables)
        )

    return create_source


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), SNAPSHOT_DAY)
