import os
import tempfile

import pytest

from ebbtide.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    def path(scale: str) -> str:
        return os.path.join(data_root, scale)
    return path


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[*]", shuffle_partitions=8, checkpoint_dir=ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
