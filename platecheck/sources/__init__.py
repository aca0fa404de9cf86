"""Scans: named tables, raw pulls of the feed and the paged API responses."""

from platecheck.sources.snapshots import (
    NoPullError,
    latest_load_date,
    latest_pull,
    named_pull,
    pull,
    read_feed,
    read_snapshots,
    write_raw_snapshot,
)
from platecheck.sources.tables import read_table, table_path

__all__ = [
    "NoPullError",
    "latest_load_date",
    "latest_pull",
    "named_pull",
    "pull",
    "read_feed",
    "read_snapshots",
    "read_table",
    "table_path",
    "write_raw_snapshot",
]
