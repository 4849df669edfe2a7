import os
from pathlib import Path

import pytest

from starmart.session import build_session
from starmart.settings import MAX_BROADCAST_KEYS, MIN_BLOCK_ROWS, TASK_ROWS
from tests import odd_data
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Most generated code runs only once, so C1-only JIT and a class loader shared by all sessions save time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Fault injection tests lose shuffle files far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with a very low threshold for oversized groups and with broadcast joins disabled.

    This makes small inputs exercise the query plans intended for large, skewed data.
    """
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS.name, "2")
    session.conf.set(MAX_BROADCAST_KEYS.name, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def small_task_spark(spark):
    """Return a session with a low per-task row limit and with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS.name, "100")
    session.conf.set(MIN_BLOCK_ROWS.name, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_rows_data(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_data.make_input_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
