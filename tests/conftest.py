import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tilewise.session import build_session

    ckpt = tempfile.mkdtemp(prefix="tilewise-test-")
    s = build_session("local[4]", app="tilewise-tests",
                      **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()
