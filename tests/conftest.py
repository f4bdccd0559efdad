"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from chainkeep.session import build_session

ROOT = Path(__file__).resolve().parents[1]

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def data_folder(name: str) -> str:
    return str(DATA_ROOT / name)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYTHONPATH", str(ROOT))
    session = build_session("local[4]", app_name="chainkeep-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chainkeep-test-ckpt-"))
    yield session


@pytest.fixture()
def tmp_root(tmp_path):
    return str(tmp_path)
