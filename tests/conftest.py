"""Shared fixtures: a session-scoped SparkSession and the sample data directories."""

import itertools
import os
from pathlib import Path

import pytest

from dumpstage import Warehouse, list_folder
from dumpstage.operators import skew
from dumpstage.session import session_builder
from tests.brute_force import Dumps
from tests.odd_tables import write_edge_case_tables
from tests.support import write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with DST exposes any step whose timestamps depend on the session time zone.
    # Failed tasks are retried once, since a cluster would also retry them.
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def dumps(any_dir):
    return Dumps(any_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes files to a new directory and returns its listing."""
    dir_counter = itertools.count()

    def write_and_list(files):
        return list_folder(
            spark, write_files(tmp_path / str(next(dir_counter)) / "in", files)
        )

    return write_and_list


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable automatic broadcast joins and force salting of all but the rarest join keys."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
