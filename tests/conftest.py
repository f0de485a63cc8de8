from __future__ import annotations

import os
from pathlib import Path

import pytest

from orthoweave.runtime.session import build_session, session_settings
from orthoweave.runtime.workspace import SHARED_FOLDER_SETTING, list_folder
from tests.tables import EdgeCaseTables, write_extracts

pytest.register_assert_rewrite("tests.comparison")

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
}
# Force small tables through the large-scale code paths: automatic broadcast joins are disabled, hot
# keys are salted, and sorts span multiple partitions.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the shared folder's entries added since the test started."""
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    initial_entries = set(list_folder(spark, shared_folder))
    return lambda: set(list_folder(spark, shared_folder)) - initial_entries


@pytest.fixture(scope="session")
def sample_extracts() -> str:
    return str(_sample_folder() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_extracts() -> str:
    return str(_sample_folder() / "sf0.001")


@pytest.fixture(scope="session")
def odd_extracts(tmp_path_factory) -> str:
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def extracts(request) -> str:
    """Parametrize over the extract folders; the edge-case one runs with ``at_scale`` settings."""
    if request.param == "odd":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_extracts")


def _sample_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
