"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from tollbook.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tollbook-test-")
    session = build_session(
        master="local[8]",
        app_name="tollbook-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    yield session
    session.stop()
