import os
from pathlib import Path

import pytest

from fleetledger.session import build_session
from tests.clusters import CATALOG, SETTINGS, edge_case_cluster, worked_example
from tests.support import write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow task and stage retries, as on a cluster, so tests can verify that retries do not change results.
        "local[*,2]",
        {
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # An unusual offset (UTC+05:45) exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("worked"), **worked_example())


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("unruly"), **edge_case_cluster())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create a lake with cost settings and a GPU catalog but no other data."""
    return write_lake(
        tmp_path_factory.mktemp("empty"), cost_settings=SETTINGS, gpu_catalog=CATALOG
    )
