"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from leadgrid.session import ROWS_PER_SLICE, build_session, temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at the medium scale factor (sf0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run the test on the sample tables, then on the edge-case tables with hot-key splitting."""
    if request.param == "awkward":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def small_slices(spark):
    """Lower the hot-key threshold to 20 rows so that small inputs exercise the skew-handling code paths."""
    with temporary_settings(spark, {ROWS_PER_SLICE: "20"}):
        yield
