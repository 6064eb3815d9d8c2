import os

import pytest

from ledgerlake.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerlake-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)  # uses spark.checkpoint.dir when set, else a private folder
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 landing folders (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
