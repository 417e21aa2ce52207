import pytest

from tidewheel.llm import layout, lookups


@pytest.fixture
def salted_joins(monkeypatch):
    """Force the large-table code path: disable broadcast lookups and treat keys with six or more rows as skewed."""
    monkeypatch.setattr(layout, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 5)
