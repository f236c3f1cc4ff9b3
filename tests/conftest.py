import os
import tempfile

import pytest

from snaplinks.session import local_session


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="snaplinks-test-ckpt-")
    s = local_session(4, shuffle_partitions=8, **{"spark.checkpoint.dir": ckpt})
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")
