import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from panelspark.session import local_session

    s = local_session(cores="*", shuffle_partitions=8)
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-tests-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.support import data_dir

    return data_dir("odd")
