"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a sample dataset with 200 documents."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
