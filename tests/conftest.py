import os
from pathlib import Path

import pytest

from leadloom.operators.groups import MIN_HOT_ROWS_CONF
from leadloom.session import SMALL_TABLE_BYTES_CONF, apply_defaults, build_session
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session with a low hot-key threshold, so that even small groups trigger skew handling."""
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set(MIN_HOT_ROWS_CONF, "2")
    return session


@pytest.fixture(scope="session")
def sparing_spark(spark):
    """Create a session in which no table is small enough for a full shuffle or an automatic broadcast."""
    session = spark.newSession()
    apply_defaults(session)
    session.conf.set(SMALL_TABLE_BYTES_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
