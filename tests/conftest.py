import os
from pathlib import Path

import pytest

from fitwright.session import build_session
from tests.support.tables import Tables, copy_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the jobs on this folder instead of on sf0.01 with odd rows added",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="run without broadcasts and with tiny Arrow batches",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The inputs are too small to justify the overhead of the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> Tables:
    if tables_path := request.config.getoption("--tables", None):
        return Tables(tables_path)
    return copy_with_edge_cases(
        Tables(request.getfixturevalue("samples")),
        Tables(tmp_path_factory.mktemp("tables")),
    )


@pytest.fixture
def own_tables(tmp_path) -> Tables:
    """Provide an empty folder for the tables that a test creates."""
    return Tables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def fetched_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of every Arrow table collected to the driver."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


@pytest.fixture
def broadcasts_off(spark):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_broadcast(broadcasts_off, monkeypatch):
    """Disable automatic broadcast joins and treat even join keys with few rows as hot keys."""
    monkeypatch.setattr("fitwright.operators.joins.JOINED_ROWS_PER_TILE", 20)


@pytest.fixture(autouse=True)
def as_if_large(request, monkeypatch):
    if request.config.getoption("--as-if-large") and "spark" in request.fixturenames:
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("spark").conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", "97"
        )
        monkeypatch.setattr("fitwright.operators.blocks._BUNDLE_ROWS", 150)
        monkeypatch.setattr("fitwright.operators.tiles._CELLS_PER_BUNDLE", 500)
