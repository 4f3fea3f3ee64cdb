"""Key-level differences between a stored table and incoming rows.

These are the building blocks of the change operators, usable on their own:
pair rows on the key, find incoming keys that are new, stored keys that go
away, and matched rows whose compared columns differ under a comparison rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidesync.functions.compare import (
    COLLATED,
    NULL_SAFE,
    STRICT,
    any_true,
    both_set_unequal,
    changed_column_names,
    column_differences,
    one_side_null,
)
from tidesync.functions.names import col
from tidesync.operators.classify import NEW, OLD, classify, key_join, new, old
from tidesync.spec import TableSpec


def match_rows(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored and incoming rows paired on the key (inner join), as ``_old`` and
    ``_new`` structs next to the key columns."""
    return classify(target, source, spec, deletes=False, how="inner").select(*[col(k) for k in spec.keys], OLD, NEW)


def new_rows(inserted: DataFrame, deleted: DataFrame, spec: TableSpec) -> DataFrame:
    """After-image rows whose key has no before image."""
    return key_join(inserted, deleted.select(*[col(k) for k in spec.keys]), spec.keys, "left_anti", spec.null_safe_keys)


def removed_rows(target: DataFrame, inserted: DataFrame, deleted: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose key has a before image and no after image."""
    keys = list(spec.keys)
    reached = key_join(target, deleted.select(*[col(k) for k in keys]), keys, "left_semi", spec.null_safe_keys)
    return key_join(reached, inserted.select(*[col(k) for k in keys]), keys, "left_anti", spec.null_safe_keys)


def changed_rows(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    mode: str = NULL_SAFE,
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Matched rows where a compared column differs under ``mode``, with the
    names of the differing columns (``changed_columns``) in column order."""
    cols = list(compared) if compared is not None else spec.compared(target.columns, source.columns)
    pairs = match_rows(target, source, spec)
    diffs = column_differences(target.schema, cols, old, new, mode)
    return pairs.where(any_true(list(diffs.values()))).select(
        *[col(k) for k in spec.keys], changed_column_names(diffs).alias("changed_columns"), OLD, NEW
    )


def changed_rows_strict(target: DataFrame, source: DataFrame, spec: TableSpec, compared: Sequence[str] | None = None) -> DataFrame:
    """As :func:`changed_rows` with plain inequality: a NULL on either side never counts."""
    return changed_rows(target, source, spec, STRICT, compared)


def changed_rows_collated(target: DataFrame, source: DataFrame, spec: TableSpec, compared: Sequence[str] | None = None) -> DataFrame:
    """As :func:`changed_rows` with text compared case-insensitively and without trailing spaces."""
    return changed_rows(target, source, spec, COLLATED, compared)


def null_only_changes(target: DataFrame, source: DataFrame, spec: TableSpec, compared: Sequence[str] | None = None) -> DataFrame:
    """Matched rows whose only differences are to or from NULL (what plain
    inequality misses), with those columns in ``null_changed_columns``."""
    cols = list(compared) if compared is not None else spec.compared(target.columns, source.columns)
    pairs = match_rows(target, source, spec)
    nulls = {c: one_side_null(old(c), new(c)) for c in cols}
    unequal = any_true([both_set_unequal(old(c), new(c)) for c in cols])
    return pairs.where(any_true(list(nulls.values())) & ~unequal).select(
        *[col(k) for k in spec.keys], changed_column_names(nulls).alias("null_changed_columns")
    )
