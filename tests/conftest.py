"""Shared fixtures for the Spark session and the sample, edge-case and empty data directories."""

import logging
import os

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables
from tillsight.session import build_session
from tillsight.sources.tables import TABLE_FIELDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.log.level": "OFF",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_FIELDS}
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def reports(caplog):
    caplog.set_level(logging.INFO, logger="tillsight")
    return caplog
