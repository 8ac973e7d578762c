import os
from pathlib import Path

import pytest

from tendertrace.operators.skew import HEAVY_ROWS_SETTING
from tendertrace.session import create_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Rome",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = create_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def eager_slicing(spark):
    """Treat keys with a few dozen rows as heavy, so that small tables exercise the skew-handling code paths."""
    spark.conf.set(HEAVY_ROWS_SETTING, "1")
    yield
    spark.conf.unset(HEAVY_ROWS_SETTING)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so tests can inspect shuffle partitioning."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in made_up.SCHEMAS}
    )
