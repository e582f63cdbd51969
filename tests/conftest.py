import os

import pytest

from formscout.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("formscout-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
