import os
from pathlib import Path

import pytest

from tallywatch.plans.monitor import Monitor
from tallywatch.schemas import DAILY_GRID, HOME_GRID
from tallywatch.session import build_session, overridden
from tallywatch.sources.store import Store
from tallywatch.sources.tables import read_tables
from tests.helpers import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large, fractional UTC offset to verify that results are time zone independent.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def messy():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def monitored(spark, messy_dir):
    """Return a store populated by one uninterrupted monitor run over the messy tables."""
    monitor = Monitor.start(Store.scratch(spark), messy_dir)
    monitor.apply_grids(*read_tables(spark, messy_dir, DAILY_GRID, HOME_GRID))
    return monitor.store


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles stay partitioned like large ones."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
