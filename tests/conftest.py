"""Shared test fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skirmish.session import JOB_SETTINGS, STATE_STORE_SETTING
from skirmish.sources.database import Database
from skirmish.sources.lake import Lake
from skirmish.sources.sandbox import scratch_database
from tests import made_up
from tests.support import sample_dir, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once and uses a non-UTC time zone to expose time zone bugs."""
    # The default state store starts much faster. The live commands test covers the production state store.
    settings = {
        name: value
        for name, value in JOB_SETTINGS.items()
        if name != STATE_STORE_SETTING
    }
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=settings)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory) -> dict[str, str]:
    """Return snapshot directories for the sample data, a small edge-case dataset and an empty dataset."""
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark) -> Database:
    return scratch_database(spark)
