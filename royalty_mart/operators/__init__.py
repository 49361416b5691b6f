"""Reusable DataFrame -> DataFrame operators."""
from royalty_mart.operators.snapshots import drop_superseded, latest_snapshot

__all__ = [
    "drop_superseded",
    "latest_snapshot",
]
