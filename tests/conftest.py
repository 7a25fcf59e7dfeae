"""Shared fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from scoreloom.session import build_session
from scoreloom.sources.tables import Store
from tests import rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(
        "local[*]", {"spark.driver.memory": "4g", "spark.sql.warehouse.dir": warehouse}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store_of(spark, tmp_path_factory):
    """Return a factory that builds a read-only store from rows keyed by table name; all other tables are empty."""

    def make_store(**tables: list[dict]) -> Store:
        folder = tmp_path_factory.mktemp("tables")
        rows.write_tables(folder, tables)
        return Store(spark, folder)

    return make_store


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
