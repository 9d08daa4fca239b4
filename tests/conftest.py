"""Shared pytest fixtures."""

import os

import pytest

from pulseloom.session import get_local_session
from tests.hostile import write_adversarial_tables


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="6g", partitions=3)
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the time zone, so use one with a half-hour offset and daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_fleet(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(folder, seed=1)
    return str(folder)
