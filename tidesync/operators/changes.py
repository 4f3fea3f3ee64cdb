"""Table changes that skip updates which change nothing.

Every operator returns the *result* of a change: the table's rows with an
``action`` column (``insert``, ``update``, ``noop``, ``delete``, ``conflict``,
or NULL for rows no statement reached). Deleted rows stay in the result with
their stored values so one plan serves both the next table state
(:func:`next_state`) and the change feed (:func:`change_feed`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.functions.compare import NULL_SAFE, STRICT, any_true, column_differences
from tidesync.functions.names import col
from tidesync.operators.classify import (
    ACTION,
    CONFLICTED,
    DELETE,
    INSERT,
    NEW,
    NOOP,
    OLD,
    STORED_FLAG,
    UPDATE,
    classify,
    key_join,
    new,
    old,
    refuse_repeated_keys,
    resulting_rows,
)
from tidesync.spec import TableSpec

CHANGES = (INSERT, UPDATE, DELETE)


def next_state(result: DataFrame) -> DataFrame:
    """The table after the change, without ``action``: deleted rows leave, and
    a conflicted key that was not stored does not appear."""
    act = F.col(ACTION)
    keep = act.isNull() | (act != DELETE)
    if STORED_FLAG in result.columns:
        keep = keep & (act.isNull() | (act != CONFLICTED) | F.col(STORED_FLAG))
    return result.where(keep).drop(ACTION, STORED_FLAG)


def change_feed(result: DataFrame) -> DataFrame:
    """Only rows that really changed: inserts, updates and deletes."""
    return result.where(F.col(ACTION).isin(*CHANGES)).drop(STORED_FLAG)


def change_summary(result: DataFrame, actions: Sequence[str] = (INSERT, UPDATE, DELETE, NOOP, CONFLICTED)) -> DataFrame:
    """One row per action with its row count, zeros included.

    A single partial aggregation gives one row of counters, which ``stack``
    turns into one row per action.
    """
    counts = result.agg(*[F.count_if(F.col(ACTION) == a).alias(a) for a in actions])
    pairs = ", ".join(f"'{a}', `{a}`" for a in actions)
    return counts.select(F.expr(f"stack({len(actions)}, {pairs}) as (action, rows)"))


def _result(
    target: DataFrame, source: DataFrame, spec: TableSpec, classified: DataFrame, conflict_col: str | None = None, old_values: Sequence[str] = ()
) -> DataFrame:
    scols = [c for c in source.columns if c != conflict_col]
    return resulting_rows(classified, target.columns, spec, scols, old_values=old_values)


def merge(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    *,
    update: bool = True,
    insert: bool = True,
    delete: bool | Callable[[], Column] | None = None,
    mode: str = NULL_SAFE,
    conflict_col: str | None = None,
    compared: Sequence[str] | None = None,
    old_values: Sequence[str] = (),
) -> DataFrame:
    """MERGE with no-op updates skipped.

    Defaults to an upsert. ``delete`` is ``True`` or a condition over the stored
    row (``old(c)``) for target rows missing from the source. Without inserts
    the join narrows to a left join, so Spark may broadcast a small source.
    """
    # Without inserts no incoming-only key matters: a left join from the table suffices.
    how = "full_outer" if insert else "left"
    source = refuse_repeated_keys(source, spec.keys, spec.null_safe_keys)
    classified = classify(
        target, source, spec, mode=mode, deletes=delete or False, conflict_col=conflict_col, compared=compared, how=how
    )
    act = F.col(ACTION)
    if not update:
        classified = classified.withColumn(ACTION, F.when(act == UPDATE, F.lit(NOOP)).otherwise(act))
    if not insert:
        classified = classified.where(act.isNull() | (act != INSERT))
    return _result(target, source, spec, classified, conflict_col, old_values)


def sync_snapshot(
    target: DataFrame,
    snapshot: DataFrame,
    spec: TableSpec,
    *,
    mode: str = NULL_SAFE,
    conflict_col: str | None = None,
    compared: Sequence[str] | None = None,
    old_values: Sequence[str] = (),
) -> DataFrame:
    """Make the table match a full snapshot with the fewest row changes."""
    return merge(target, snapshot, spec, delete=True, mode=mode, conflict_col=conflict_col, compared=compared, old_values=old_values)


def update_if_changed(target: DataFrame, source: DataFrame, spec: TableSpec, *, mode: str = NULL_SAFE, compared: Sequence[str] | None = None) -> DataFrame:
    """Copy assignable columns onto matched rows that really differ; nothing is
    inserted or deleted."""
    return merge(target, source, spec, insert=False, delete=None, mode=mode, compared=compared)


def update_from(target: DataFrame, source: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    """The hand-written ``UPDATE ... FROM``: the chosen columns, gated by plain
    inequality (a NULL on either side is never a difference), copied together
    when any of them differs."""
    keys = list(spec.keys)
    narrowed = refuse_repeated_keys(source.select(*[col(k) for k in keys], *[col(c) for c in columns]), keys, spec.null_safe_keys)
    only = TableSpec(keys=spec.keys, null_safe_keys=spec.null_safe_keys, preserved=(), computed=spec.computed)
    classified = classify(target, narrowed, only, mode=STRICT, deletes=False, compared=list(columns), how="left")
    return resulting_rows(classified, target.columns, only, list(narrowed.columns))


def update_set(target: DataFrame, assignments: Mapping[str, Column], spec: TableSpec, where: Column | None = None) -> DataFrame:
    """Expression update that rewrites only rows whose value moves.

    Expressions see the old row. There is no join and no shuffle: it is one
    projection over the table.
    """
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    new_vals = {c: F.when(cond, e).otherwise(col(c)) for c, e in assignments.items()}
    staged = target.withColumns({f"_set_{c}": v for c, v in new_vals.items()})
    diffs = column_differences(target.schema, list(assignments), col, lambda c: col(f"_set_{c}"), NULL_SAFE)
    changed = any_true(list(diffs.values()))
    out = staged.withColumn(ACTION, F.when(changed, F.lit(UPDATE)).when(cond, F.lit(NOOP)))
    out = out.withColumns({c: F.when(F.col(ACTION) == UPDATE, col(f"_set_{c}")).otherwise(col(c)) for c in assignments})
    if spec.computed:
        out = out.withColumns({c: F.when(F.col(ACTION) == UPDATE, e).otherwise(col(c)) for c, e in spec.computed_columns().items()})
    return out.select(*[col(c) for c in target.columns], F.col(ACTION))


def insert_rows(target: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Append rows; an existing natural key fails the job instead of updating.

    Identity and computed columns of ``rows`` are ignored (identity must be
    assigned before, see :func:`tidesync.operators.columns.assign_identity`);
    computed columns are derived. The existence check joins only key columns
    (the new rows' keys against the stored keys), and the append itself is a
    union: the stored rows are never shuffled.
    """
    keys = list(spec.keys)
    new_keys = rows.select(*[col(k) for k in keys])
    clash = key_join(new_keys, target.select(*[col(k) for k in keys]), keys, "left_semi", spec.null_safe_keys).limit(1).collect()
    if clash:
        raise ValueError(f"insert of an existing key: {clash[0].asDict()}")
    rows = refuse_repeated_keys(rows, keys, spec.null_safe_keys)
    supplied = [c for c in rows.columns if c in target.columns and c not in spec.computed and c != spec.identity or c in keys]
    fill = {c: F.lit(None).cast(target.schema[c].dataType) for c in target.columns if c not in supplied}
    added = rows.select(*[col(c) for c in supplied]).withColumns(fill)
    if spec.computed:
        added = added.withColumns(spec.computed_columns())
    added = added.select(*[col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    stored = target.withColumn(ACTION, F.lit(None).cast("string")).withColumn(STORED_FLAG, F.lit(True))
    return stored.unionByName(added.withColumn(ACTION, F.lit(INSERT)).withColumn(STORED_FLAG, F.lit(False)))


def delete_rows(target: DataFrame, spec: TableSpec, *, keys: DataFrame | None = None, condition: Column | None = None) -> DataFrame:
    """Remove rows by key set (anti-join semantics) or by condition.

    A condition that evaluates to NULL keeps the row.
    """
    if keys is not None:
        marked = key_join(
            target,
            keys.select(*[col(k) for k in spec.keys]).distinct().withColumn("_hit", F.lit(True)),
            spec.keys,
            "left",
            spec.null_safe_keys,
        )
        return marked.withColumn(ACTION, F.when(F.col("_hit"), F.lit(DELETE))).drop("_hit")
    if condition is None:
        raise ValueError("delete_rows needs keys or a condition")
    return target.withColumn(ACTION, F.when(F.coalesce(condition, F.lit(False)), F.lit(DELETE)))


def _images(inserted: DataFrame, deleted: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: its after image as ``_new``, and whether it has one (``_a``) and a before image (``_b``).

    A key that repeats on one side fails the job. One aggregation over both sides leaves the result's
    size known to Spark, so that a few images are sent to the table and not the table to them.
    """
    after = inserted.select(*[col(k) for k in keys], F.struct(*[col(c) for c in values]).alias(NEW), F.lit(False).alias("_before"))
    before = deleted.select(*[col(k) for k in keys], F.lit(None).cast(after.schema[NEW].dataType).alias(NEW), F.lit(True).alias("_before"))
    grouped = after.union(before).groupBy(*[col(k) for k in keys]).agg(
        F.first(NEW, ignorenulls=True).alias(NEW), F.count_if(~F.col("_before")).alias("_a"), F.count_if("_before").alias("_b")
    )
    side = F.when(F.col("_a") > 1, F.lit("after")).otherwise(F.lit("before"))
    error = F.raise_error(F.concat(F.lit("key repeats among the "), side, F.lit(" images: "), F.to_json(F.struct(*[col(k) for k in keys]))))
    once = F.when((F.col("_a") > 1) | (F.col("_b") > 1), error.cast("boolean")).otherwise(True)
    return grouped.where(once).withColumns({"_a": F.col("_a") > 0, "_b": F.col("_b") > 0})


def apply_changes(
    target: DataFrame,
    inserted: DataFrame,
    deleted: DataFrame,
    spec: TableSpec,
    *,
    mode: str = NULL_SAFE,
    compared: Sequence[str] | None = None,
    old_values: Sequence[str] = (),
) -> DataFrame:
    """Apply a statement's after images (``inserted``) and before images
    (``deleted``) by the no-op-skipping decision table.

    Per key: after and before image on a stored row is ``update`` when a
    compared column differs, else ``noop``; a lone before image on a stored row
    is ``delete``; a lone after image on a new key is ``insert``; a lone after
    image on a stored natural key fails (it is not an upsert). Images whose key
    is not stored do nothing. Rows no image reaches keep ``action`` NULL.
    For an identity key, give lone after images fresh ids first.

    The stored rows look for their images and stay where they are while the images
    are few. New keys are then the images that no stored key has met.
    """
    keys = list(spec.keys)
    scols = [c for c in inserted.columns if c not in keys]
    cmp_cols = list(compared) if compared is not None else spec.compared(target.columns, scols)
    images = _images(inserted, deleted, keys, scols)

    t = target.select(*[col(k) for k in keys], F.struct(*[col(c) for c in spec.non_key(target.columns)]).alias(OLD))
    joined = key_join(t, images, keys, "left", spec.null_safe_keys)
    changed = any_true(list(column_differences(target.schema, cmp_cols, old, new, mode).values()))
    dup = F.raise_error(F.concat(F.lit("insert of an existing key: "), F.to_json(F.struct(*[col(k) for k in keys])))).cast("string")
    a, b = F.col("_a"), F.col("_b")
    action = F.when(a & b & changed, F.lit(UPDATE)).when(a & b, F.lit(NOOP)).when(b, F.lit(DELETE)).when(a, dup)
    stored = joined.select(*[col(k) for k in keys], action.alias(ACTION), OLD, NEW)

    met = key_join(target.select(*[col(k) for k in keys]), images.select(*[col(k) for k in keys]), keys, "left_semi", spec.null_safe_keys)
    fresh = key_join(images.where(a & ~b), met, keys, "left_anti", spec.null_safe_keys)
    fresh = fresh.select(*[col(k) for k in keys], F.lit(INSERT).alias(ACTION), F.lit(None).cast(t.schema[OLD].dataType).alias(OLD), NEW)
    return resulting_rows(stored.union(fresh), target.columns, spec, scols, old_values=old_values)


def update_keys(target: DataFrame, assignments: Mapping[str, Column], spec: TableSpec, where: Column | None = None) -> DataFrame:
    """An update that changes key columns, paired by key like a trigger sees it.

    The rows it reaches form the before images; the same rows with their new
    values form the after images. A vacated key is deleted, a fresh key is
    inserted, a reused key is updated (or a no-op), and preserved columns stay
    with the key.
    """
    if spec.identity and spec.identity in assignments:
        raise ValueError("an identity column cannot be assigned")
    cond = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    reached = target.where(cond)
    after = reached.withColumns(dict(assignments))
    return apply_changes(target, after, reached, spec)


def refresh_rollup(
    stored: DataFrame,
    base: DataFrame,
    group_by: Sequence[str],
    aggs: Sequence[Column],
    *,
    deletes: bool = True,
) -> DataFrame:
    """Recompute an aggregate table and change only the groups whose values moved.

    The fresh aggregate is one partial-then-final aggregation; groups are matched
    NULL-safely because a NULL grouping value is a group of its own.
    """
    fresh = base.groupBy(*[col(g) for g in group_by]).agg(*aggs)
    spec = TableSpec(keys=tuple(group_by), null_safe_keys=True, preserved=())
    fresh = fresh.select(*[col(c).cast(stored.schema[c].dataType).alias(c) if c in stored.columns else col(c) for c in fresh.columns])
    return merge(stored, fresh, spec, delete=deletes)
