"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``, a small copy with
nulls, repeated rows and repeated keys) comes from the ``TEST_DATA_DIR`` variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from hearth.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="hearth-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="hearth-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def lake_folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path
