from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import settings, write_inputs
from tipsight import Inputs, build_session
from tipsight.operators.blocks import BLOCK_ROWS_SETTING
from tipsight.sources.storage import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time to expose timezone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            # Avoid truncating file paths, which tests search for in query plans.
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_blocks(spark):
    """Lower the block size so that small inputs split into many blocks, as large tables do."""
    with settings(spark, {BLOCK_ROWS_SETTING: "2"}):
        yield


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that builds `Inputs` from in-memory rows."""
    return lambda **tables: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("in"), **tables)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, "tipsight")
    return caplog


@pytest.fixture
def shared_tables(spark):
    """Return a function that lists the contents of the shared directory."""
    return lambda: set(Path(spark.conf.get(SHARED_FOLDER_SETTING)).iterdir())


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to get the plans Spark would use for cluster-scale tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
