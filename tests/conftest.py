import os
import tempfile

import pytest

from peerscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="peerscope-test-")
    session = build_session("local[4]", 4, app_name="peerscope-tests", extra={
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="peerscope-case-")
