import os
import tempfile

import pytest

from reelhouse.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="reelhouse-tests-")
    session = build_session(
        "reelhouse-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
