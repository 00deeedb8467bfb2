import os
import tempfile

import pytest

from curvelab.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="curvelab-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"), "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="curvelab-case-")
