"""Generic keyed-table jobs over any pair of DataFrames.

These are the building blocks a data team points at its own tables: sync a
target to a source and report what really changes, compare comparison rules,
rewrite a column by an expression, refresh a rollup, shift keys, check a
compound key, apply a sequence of snapshots, and apply a source under identity,
audit, computed and default column rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.functions.compare import CASE_INSENSITIVE, NULL_SAFE, STRICT, any_true, column_differences
from tidesync.functions.names import col
from tidesync.operators.changes import (
    change_feed,
    change_summary,
    insert_rows,
    merge,
    next_state,
    refresh_rollup,
    sync_snapshot,
    update_keys,
    update_set,
)
from tidesync.operators.classify import ACTION, DELETE, INSERT, NOOP, UPDATE, classify, new, old
from tidesync.operators.columns import assign_identity, duplicate_keys, fill_defaults, reliable_checkpoint
from tidesync.spec import TableSpec


def sync_actions(target: DataFrame, source: DataFrame, keys: Sequence[str], compared: Sequence[str], mode: str = NULL_SAFE) -> DataFrame:
    """Keys whose sync really changes something, with the action.

    Nothing is written, so the source may name a key more than once: it is reported once, as an update
    if any of its rows differs. A NULL key names no row, so each of its rows is reported."""
    spec = TableSpec(keys=tuple(keys), preserved=())
    changed = classify(target, source, spec, mode=mode, compared=list(compared)).where(F.col(ACTION).isin(INSERT, UPDATE, DELETE))
    apart = F.when(any_true([col(k).isNull() for k in keys]), F.monotonically_increasing_id())
    changed = changed.select(*[col(k) for k in keys], ACTION, apart.alias("_apart"))
    return changed.distinct().drop("_apart")


def compare_modes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    modes: Sequence[str] = (NULL_SAFE, STRICT, CASE_INSENSITIVE),
) -> DataFrame:
    """How each comparison rule classifies the same sync: one row per mode and
    action (insert, update, delete, noop), zeros included.

    The key join runs once; each mode is a different expression over the same
    paired rows, and all counters come from one aggregation.
    """
    spec = TableSpec(keys=tuple(keys), preserved=())
    paired = classify(target, source, spec, compared=list(compared))
    act = F.col(ACTION)
    counters = []
    for mode in modes:
        diffs = column_differences(target.schema, list(compared), old, new, mode)
        changed = any_true(list(diffs.values()))
        matched = act.isin(UPDATE, NOOP)
        counters += [
            F.count_if(act == INSERT).alias(f"{mode}|{INSERT}"),
            F.count_if(matched & changed).alias(f"{mode}|{UPDATE}"),
            F.count_if(act == DELETE).alias(f"{mode}|{DELETE}"),
            F.count_if(matched & ~changed).alias(f"{mode}|{NOOP}"),
        ]
    counts = paired.agg(*counters)
    pairs = ", ".join(
        f"'{m}', '{a}', `{m}|{a}`" for m in modes for a in (INSERT, UPDATE, DELETE, NOOP)
    )
    return counts.select(F.expr(f"stack({4 * len(modes)}, {pairs}) as (mode, action, rows)"))


def rewrite_column(target: DataFrame, keys: Sequence[str], column: str, expr: Column) -> DataFrame:
    """Set ``column`` to ``expr`` on every row; report the rows whose value moves
    with the old and new value. There is no join: one projection."""
    spec = TableSpec(keys=tuple(keys), preserved=())
    result = update_set(target.withColumn("_old_value", col(column)), {column: expr}, spec)
    return result.where(F.col(ACTION) == UPDATE).select(
        *[col(k) for k in keys], F.col("_old_value").alias("old_value"), col(column).alias("new_value")
    )


def consistent_rows(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Identical rows once; keys held by differing rows set aside.

    Returns (rows of keys with exactly one version, keys with several).
    A NULL key value is a value of its own.
    """
    values = [c for c in rows.columns if c not in keys]
    vals = F.struct(*[col(c) for c in values])
    agg = rows.groupBy(*[col(k) for k in keys]).agg(F.min(vals).alias("_lo"), F.max(vals).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    good = agg.where(same).select(*[col(k) for k in keys], *[F.col("_lo").getField(c).alias(c) for c in values])
    bad = agg.where(~same).select(*[col(k) for k in keys])
    return good, bad


def compound_key_sync(target: DataFrame, source: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Sync on a compound, NULL-safe key. Keys with disagreeing rows on either
    side are left out; the rest are classified insert, update or delete."""
    spec = TableSpec(keys=tuple(keys), null_safe_keys=True, preserved=())
    t_good, t_bad = consistent_rows(target, keys)
    s_good, s_bad = consistent_rows(source, keys)
    from tidesync.operators.classify import key_join

    bad = t_bad.unionByName(s_bad).distinct()
    t_ok = key_join(t_good, bad, keys, "left_anti", null_safe=True)
    s_ok = key_join(s_good, bad, keys, "left_anti", null_safe=True)
    result = sync_snapshot(t_ok, s_ok, spec, compared=list(compared))
    return change_feed(result).select(*[col(k) for k in keys], ACTION)


def rollup_refresh_changes(stored: DataFrame, base: DataFrame, group_by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Groups of a recomputed rollup whose values moved, with the fresh values."""
    result = refresh_rollup(stored, base, group_by, aggs)
    values = [c for c in stored.columns if c not in group_by]
    return change_feed(result).select(*[col(g) for g in group_by], ACTION, *[col(c) for c in values])


def key_shift(table: DataFrame, keys: Sequence[str], assignments: Mapping[str, Column], where: Column) -> DataFrame:
    """A key-changing update classified per key: every key in the before or after
    images with its action and resulting row (the old row for deletes)."""
    spec = TableSpec(keys=tuple(keys), preserved=())
    result = update_keys(table, assignments, spec, where)
    return result.where(F.col(ACTION).isNotNull()).drop("_stored")


def compound_key_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (NULL counts as a value)."""
    return duplicate_keys(rows, keys)


def apply_snapshots(empty_like: DataFrame, snapshots: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Apply full snapshots one whole batch at a time, in order, to an initially
    empty table; one row per snapshot and action with its count.

    The table state after each snapshot is checkpointed, so lineage does not
    grow with the number of snapshots.
    """
    spec = TableSpec(keys=tuple(keys), preserved=())
    state = empty_like.limit(0)
    counts = []
    for i, snap in enumerate(snapshots, start=1):
        result = reliable_checkpoint(sync_snapshot(state, snap, spec))
        counts.append(change_summary(result, actions=(INSERT, UPDATE, DELETE, NOOP)).select(F.lit(i).alias("snapshot"), "action", "rows"))
        state = next_state(result)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def apply_with_rules(
    target: DataFrame,
    updates: DataFrame,
    inserts: DataFrame,
    spec: TableSpec,
    *,
    insert_order: Sequence[str],
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Apply an update source and a batch of inserts under the spec's column rules.

    Updates are matched on the key and skipped when nothing compared differs;
    preserved columns are kept and computed columns derived again. Inserts get
    fresh identity values after the current highest, in ``insert_order``, and
    defaults for omitted columns. Returns every source and inserted row with its
    action and resulting values.
    """
    updated = merge(target, updates, spec, insert=False)
    matched = updated.join(updates.select(*[col(k) for k in spec.keys]), list(spec.keys), "left_semi")
    numbered = assign_identity(inserts, spec, [col(c) for c in insert_order], target=target).drop(*insert_order)
    filled = fill_defaults(numbered, defaults)
    added = insert_rows(target, filled, spec).where(F.col(ACTION) == INSERT)
    return matched.unionByName(added, allowMissingColumns=True).drop("_stored")
