from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to a corpus directory with 1,000 documents."""
    return str(data_root / "sf0.01")
