"""The keyed classifier every table change is built on.

Stored rows and incoming rows are paired on the key with one join. Each side
carries a literal presence flag (never inferred from a nullable value), and one
``CASE`` chain gives every key its action:

==========  ==========  ===================================================
in target   in source   action
==========  ==========  ===================================================
yes         yes         ``update`` when a compared column differs, else ``noop``
no          yes         ``insert``
yes         no          ``delete`` when the delete rule allows it, else untouched
any         conflicted  ``conflict``: the stored row stays as it is
==========  ==========  ===================================================

The result keeps the stored row in ``_old`` and the incoming row in ``_new``
(both structs), so callers can build the written row, a change feed, or
per-column statistics from one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.functions.compare import NULL_SAFE, any_true, column_differences
from tidesync.functions.names import col, quote
from tidesync.spec import TableSpec

OLD = "_old"
NEW = "_new"
IN_TARGET = "_in_target"
IN_SOURCE = "_in_source"
CONFLICT = "_conflict"
ACTION = "action"
STORED_FLAG = "_stored"

INSERT, UPDATE, DELETE, NOOP, CONFLICTED = "insert", "update", "delete", "noop", "conflict"


def old(c: str) -> Column:
    return F.col(OLD).getField(c)


def new(c: str) -> Column:
    return F.col(NEW).getField(c)


def key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool = False) -> DataFrame:
    """Equi-join on the key; with ``null_safe`` a NULL key matches a NULL key.

    The output has one copy of each key column, taken from whichever side holds
    the row. Null-safe keys stay an equi-join, so Spark still plans a hash or
    sort-merge join on them.
    """
    keys = list(keys)
    if not null_safe:
        return left.join(right, on=keys, how=how)
    how = how.replace("_", "").replace("outer", "") or "inner"
    renamed = right.select(*[col(c).alias(f"_r_{c}") if c in keys else col(c) for c in right.columns])
    marked = left.withColumn("_l_present", F.lit(True))
    cond = [marked[quote(k)].eqNullSafe(renamed[quote(f"_r_{k}")]) for k in keys]
    joined = marked.join(renamed, on=cond, how=how)
    if how in ("leftsemi", "leftanti", "semi", "anti"):
        return joined.drop("_l_present")
    rest = [c for c in joined.columns if c not in keys and c != "_l_present" and not (c.startswith("_r_") and c[3:] in keys)]
    if how in ("left", "inner"):
        key_cols = [col(k) for k in keys]
    else:
        present = F.col("_l_present").isNotNull()
        key_cols = [F.when(present, col(k)).otherwise(col(f"_r_{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, *[col(c) for c in rest])


def refuse_repeated_keys(source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """``source``, failing the job if two of its rows name one key.

    Which of them should win is undefined, and each would add a row to the table. The count
    runs over the key, as the join does, so rows already grouped by key do not move again.
    Unless keys match NULL-safely, a NULL key names no row."""
    count = F.count(F.lit(1)).over(Window.partitionBy(*[col(k) for k in keys]))
    named = F.lit(True) if null_safe else F.lit(True) & ~any_true([col(k).isNull() for k in keys])
    error = F.raise_error(F.concat(F.lit("key repeats in the source: "), F.to_json(F.struct(*[col(k) for k in keys]))))
    return source.withColumn("_copies", count).where(F.when((F.col("_copies") > 1) & named, error.cast("boolean")).otherwise(True)).drop("_copies")


def classify(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    *,
    mode: str = NULL_SAFE,
    deletes: bool | Callable[[], Column] = True,
    conflict_col: str | None = None,
    compared: Sequence[str] | None = None,
    how: str = "full_outer",
) -> DataFrame:
    """Pair ``target`` and ``source`` on ``spec.keys`` and give each key an action.

    ``deletes`` is ``True`` (a stored key missing from the source is deleted),
    ``False`` (it is left untouched), or a callable returning a condition over
    ``old(c)`` that must hold for the delete to happen (NULL keeps the row).
    ``conflict_col`` names a boolean source column marking keys whose incoming
    rows disagree; such keys are reported as ``conflict`` and left alone.
    ``how`` may be narrowed to ``left`` (updates only) or ``right`` (no deletes)
    so Spark can broadcast a small side.
    """
    spec.check_against(target)
    spec.check_against(source)
    keys = list(spec.keys)
    tcols = spec.non_key(target.columns)
    scols = [c for c in spec.non_key(source.columns) if c != conflict_col]
    unknown = [c for c in scols if c not in target.columns and c not in spec.defaults]
    cmp_cols = list(compared) if compared is not None else spec.compared(target.columns, scols)

    t = target.select(
        *[col(k) for k in keys],
        F.struct(*[col(c) for c in tcols]).alias(OLD),
        F.lit(True).alias(IN_TARGET),
    )
    conflict = col(conflict_col) if conflict_col else F.lit(False)
    s = source.select(
        *[col(k) for k in keys],
        F.struct(*[col(c) for c in scols]).alias(NEW),
        F.lit(True).alias(IN_SOURCE),
        conflict.alias(CONFLICT),
    )
    joined = key_join(t, s, keys, how, spec.null_safe_keys)

    diffs = column_differences(target.schema, cmp_cols, old, new, mode, dict(spec.collations))
    changed = any_true(list(diffs.values()))
    in_t = F.col(IN_TARGET).isNotNull()
    in_s = F.col(IN_SOURCE).isNotNull()
    if deletes is True:
        delete_ok = F.lit(True)
    elif deletes is False or deletes is None:
        delete_ok = F.lit(False)
    else:
        delete_ok = F.coalesce(deletes(), F.lit(False))
    action = (
        F.when(in_s & F.col(CONFLICT), F.lit(CONFLICTED))
        .when(in_t & in_s & changed, F.lit(UPDATE))
        .when(in_t & in_s, F.lit(NOOP))
        .when(in_s, F.lit(INSERT))
        .when(delete_ok, F.lit(DELETE))
    )
    if unknown:
        raise ValueError(f"source columns {unknown} are not in the target")
    return joined.select(*[col(k) for k in keys], action.alias(ACTION), F.col(OLD), F.col(NEW))


def resulting_rows(
    classified: DataFrame,
    target_columns: Sequence[str],
    spec: TableSpec,
    source_columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    old_values: Sequence[str] = (),
) -> DataFrame:
    """The row each key ends up with: written rows for insert and update, the
    stored row otherwise (for ``delete`` it is the row that goes away).

    Updates copy assignable columns, keep preserved ones, and recompute computed
    columns; inserts take every supplied column and recompute computed columns.
    ``old_values`` adds the stored value of those columns as ``_old_<name>``
    (for instance the partition a row leaves).
    """
    keys = list(spec.keys)
    assigned = set(spec.assigned(target_columns, source_columns))
    supplied = set(source_columns)
    act = F.col(ACTION)
    is_insert = act == INSERT
    is_update = act == UPDATE
    cols = []
    for c in target_columns:
        if c in keys:
            cols.append(col(c))
            continue
        stored = old(c)
        if c in spec.computed:
            value = stored
        elif c in supplied:
            inserted = new(c)
            value = F.when(is_insert, inserted)
            value = value.when(is_update, inserted) if c in assigned else value
            value = value.otherwise(stored)
        elif c in spec.defaults:
            value = F.when(is_insert, spec.defaults[c]).otherwise(stored)
        else:
            value = F.when(is_insert, F.lit(None)).otherwise(stored)
        cols.append(value.alias(c))
    out = classified.select(
        *cols,
        act,
        F.col(OLD).isNotNull().alias(STORED_FLAG),
        *[col(k) for k in keep],
        *[old(c).alias(f"_old_{c}") for c in old_values],
    )
    if spec.computed:
        written = act.isin(INSERT, UPDATE)
        out = out.withColumns({c: F.when(written, expr).otherwise(col(c)) for c, expr in spec.computed_columns().items()})
    return out
