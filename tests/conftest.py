import os
from pathlib import Path

import pytest

from clickledger.session import build_session
from clickledger.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.faults import plans_for_large_tables
from tests.shop import write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # On tables this small, the JVM's C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with DST to verify that results are time zone independent.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Return a factory that builds a temporary warehouse from lists of rows."""

    def build_warehouse(**tables):
        return Warehouse(spark, write_shop(tmp_path_factory.mktemp("shop"), **tables))

    return build_warehouse


@pytest.fixture(scope="session")
def awkward(shop):
    return shop(**make_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with plans_for_large_tables(spark):
        yield


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a module's function, recording each call's input row count."""

    def spy_on(module, name):
        original, row_counts = getattr(module, name), []

        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on
