"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from doorward import open_tables
from doorward.session import build_session
from tests.awkward_data import generate_edge_case_rows
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with daylight-saving time zones to expose any conversion of timezone-naive timestamps."""
    session = build_session(
        "doorward tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Paris",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that keys span partitions as they do on large datasets."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample export with about 1,500 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """Return rows with constraint violations and boundary values, keyed by table name."""
    return generate_edge_case_rows()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def awkward_tables(spark, awkward_dir):
    return open_tables(spark, awkward_dir)
