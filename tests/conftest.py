import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from loadscope.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return build_session("local[*]", app_name="loadscope-tests", shuffle_partitions=8, checkpoint_dir=scratch)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
