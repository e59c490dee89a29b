import os

import pytest

from fanledger.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(app_name="fanledger-tests", shuffle_partitions=8,
                            checkpoint_dir=checkpoints)
    yield session
