import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from cabweather.session import local_session

    folder = tempfile.mkdtemp(prefix="cabweather-tests-")
    session = local_session(8, shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": folder})
    session.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cabweather-test-")
