"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_fleet
from wattyard.operators import ordered
from wattyard.session import FAST_PLANNING_CONF
from wattyard.sources.dataset import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=FAST_PLANNING_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing one month of sample data for a small fleet."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, boundary values and malformed data."""
    return awkward_fleet.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_pieces(monkeypatch):
    """Force ordered scans to split keys with only a few dozen rows, as they would a hot key with billions."""
    monkeypatch.setattr(ordered, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(ordered, "SAMPLES_PER_PIECE", 3)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan
