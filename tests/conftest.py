import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from roadpulse.session import build_session

    # Tests run on one machine; they get a fresh checkpoint folder of their own.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = build_session("local[*]", 8, "roadpulse-tests", {"spark.checkpoint.dir": folder})
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
