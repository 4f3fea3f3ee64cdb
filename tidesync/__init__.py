"""tidesync: keep keyed tables in step with their sources, skipping no-op updates."""

from tidesync.operators.changes import (
    apply_changes,
    change_feed,
    change_summary,
    delete_rows,
    insert_rows,
    merge,
    next_state,
    refresh_rollup,
    sync_snapshot,
    update_from,
    update_if_changed,
    update_keys,
    update_set,
)
from tidesync.operators.classify import classify
from tidesync.operators.diff import changed_rows, changed_rows_collated, changed_rows_strict, match_rows, new_rows, removed_rows
from tidesync.spec import TableSpec

__all__ = [
    "TableSpec",
    "changed_rows",
    "changed_rows_collated",
    "changed_rows_strict",
    "match_rows",
    "new_rows",
    "removed_rows",
    "apply_changes",
    "change_feed",
    "change_summary",
    "classify",
    "delete_rows",
    "insert_rows",
    "merge",
    "next_state",
    "refresh_rollup",
    "sync_snapshot",
    "update_from",
    "update_if_changed",
    "update_keys",
    "update_set",
]
