"""Shared Spark session and snapshot fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from funnelhouse.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_snapshot


def pytest_addoption(parser):
    parser.addoption(
        "--snapshots",
        default="sf0.01,awkward",
        help="folders under TEST_DATA_DIR to check the queries on; 'awkward' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "snapshot" in metafunc.fixturenames:
        names = metafunc.config.getoption("--snapshots").split(",")
        metafunc.parametrize("snapshot", names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Use a zone far from UTC with daylight saving to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the sample data directory, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path of a small edge-case snapshot with ties, boundary values and invalid data."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def snapshot(request, awkward):
    """Return the path of the snapshot under test, parametrized by `--snapshots`."""
    if request.param == "awkward":
        return awkward
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    with ExitStack() as cleanup:

        def apply_settings(settings):
            for name, value in settings.items():
                previous_value = spark.conf.get(name, None)
                if previous_value is None:
                    cleanup.callback(spark.conf.unset, name)
                else:
                    cleanup.callback(spark.conf.set, name, previous_value)
                spark.conf.set(name, value)

        yield apply_settings
