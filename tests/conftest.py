import os
from pathlib import Path

import pytest

from notecast.session import build_session
from notecast.sources.warehouse import Warehouse
from tests.support import large_pages, odd_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST exposes code that treats timezone-naive timestamps as local time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to realistic tables with a few hundred products."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Path to small tables of edge-case rows."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd tables"), odd_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Path to empty tables."""
    empty_tables = dict.fromkeys(odd_tables.TABLES, [])
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def large_folder(spark, tmp_path_factory) -> str:
    """Path to tables with large pages."""
    return large_pages.write_tables(spark, tmp_path_factory.mktemp("large"))


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
