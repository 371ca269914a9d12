"""Fixtures for the corpus operators."""

import pytest

from epiledger.llm import joins


@pytest.fixture
def without_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins to exercise the code path used for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
