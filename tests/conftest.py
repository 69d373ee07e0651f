import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def spark():
    from campaignlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="campaignlens-tests-")
    session = build_session(
        master="local[8]", app_name="campaignlens-tests",
        extra={"spark.sql.shuffle.partitions": "8",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
