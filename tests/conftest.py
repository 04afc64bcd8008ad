import os
from pathlib import Path

import pytest

from hubscape.session import build_session
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.all_tables()
    )


@pytest.fixture(scope="session", params=["tiny_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def job_reports(caplog):
    caplog.set_level("INFO", "hubscape")
