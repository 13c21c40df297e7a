import os
import tempfile

import pytest

from lapsewise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.showConsoleProgress": "false"}
    session = build_session("local[4]", shuffle_partitions=4, **extra)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewise-test-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="lapsewise-out-")
