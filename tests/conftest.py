from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from quayside.session import build_session
    scratch = tempfile.mkdtemp(prefix="quayside-tests-")
    session = build_session("quayside-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    from helpers import data_root
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from helpers import data_root
    return str(data_root() / "odd")
