from __future__ import annotations

import os
from pathlib import Path

import pytest

from cohortwise.models.catalog import answer_dimension
from cohortwise.session import get_local_session
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Store
from tests.odd_tables import write_edge_case_tables
from tests.rows import QUESTIONS, SCALES, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use an unusual UTC offset to expose expressions that depend on the session time zone.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def each_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def catalog(spark):
    """Return a catalog of three questions and their answer scales."""
    return table(spark, "indicator_catalog", QUESTIONS), table(
        spark, "answer_scales", SCALES
    )


@pytest.fixture(scope="session")
def dimension(catalog):
    return staged(answer_dimension(*catalog))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
