"""Shared fixtures: one Spark session and the two datasets used for end-to-end job tests."""

import os
from pathlib import Path

import pytest

from millrace.session import build_session
from millrace.workspace import Folder
from tests.awkward_tables import write_edge_case_tables
from tests.support import BACKGROUND_EXECUTOR, Dataset, create_stress_session


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Run end-to-end tests last so their jobs can run in the background during the other tests."""
    items.sort(key=lambda item: "dataset" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def head_start(request):
    """Start the jobs the selected tests need, as named by their `job` parameter or their module's `JOBS`."""
    for item in request.session.items:
        if "dataset" in item.fixturenames:
            params = item.callspec.params
            request.getfixturevalue(params["dataset"]).start(
                *([params["job"]] if "job" in params else item.module.JOBS)
            )
    yield
    BACKGROUND_EXECUTOR.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def plant(spark):
    """Dataset of realistic plant telemetry."""
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small edge-case dataset, in a non-UTC session where most groups exceed the slicing threshold."""
    return Dataset(
        create_stress_session(spark),
        write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    )


@pytest.fixture(scope="session", params=["plant", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))
