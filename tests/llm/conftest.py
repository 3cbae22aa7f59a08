"""Fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_tables(sample_tables: str) -> str:
    """Return the path to the sf0.01 sample tables, which have enough labels to measure accuracy."""
    return str(Path(sample_tables).with_name("sf0.01"))
