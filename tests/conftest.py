import os
import tempfile

import pytest

from keyline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="keyline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyline-scratch-")
