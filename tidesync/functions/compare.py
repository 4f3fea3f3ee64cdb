"""Column comparison rules used by the change test.

All of them are built-in Spark expressions, so a change test stays inside
whole-stage code generation. Three rules exist:

* ``null_safe``: ``IS DISTINCT FROM``; NULL to value is a change, NULL to NULL
  is not.
* ``strict``: plain ``<>``; a NULL on either side never counts as a change.
* ``collated``: NULL-safe, but text is compared after removing trailing
  U+0020 spaces and lower-casing, as under a lenient collation.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_SAFE = "null_safe"
STRICT = "strict"
COLLATED = "collated"
CASE_INSENSITIVE = "case_insensitive"
MODES = (NULL_SAFE, STRICT, COLLATED, CASE_INSENSITIVE)


def lenient_text(c: Column) -> Column:
    """Text as a case-insensitive, trailing-space-insensitive collation sees it."""
    return F.lower(F.rtrim(c))


def differs(old: Column, new: Column, mode: str = NULL_SAFE, is_text: bool = False) -> Column:
    """A never-NULL boolean: does ``new`` differ from ``old`` under ``mode``."""
    if mode == NULL_SAFE:
        return ~old.eqNullSafe(new)
    if mode == STRICT:
        return F.coalesce(old != new, F.lit(False))
    if mode == COLLATED:
        if is_text:
            return ~lenient_text(old).eqNullSafe(lenient_text(new))
        return ~old.eqNullSafe(new)
    if mode == CASE_INSENSITIVE:
        if is_text:
            return ~F.lower(old).eqNullSafe(F.lower(new))
        return ~old.eqNullSafe(new)
    raise ValueError(f"unknown comparison mode {mode!r}")


def any_true(conditions: Sequence[Column]) -> Column:
    """OR of the conditions folded as a balanced tree, so wide tables stay shallow."""
    conds = list(conditions)
    if not conds:
        return F.lit(False)
    while len(conds) > 1:
        paired = [conds[i] | conds[i + 1] for i in range(0, len(conds) - 1, 2)]
        if len(conds) % 2:
            paired.append(conds[-1])
        conds = paired
    return conds[0]


def text_columns(schema: StructType, columns: Sequence[str]) -> set[str]:
    return {f.name for f in schema.fields if f.name in columns and isinstance(f.dataType, StringType)}


def column_differences(
    old: DataFrame | StructType,
    columns: Sequence[str],
    old_of,
    new_of,
    mode: str = NULL_SAFE,
    per_column: dict[str, str] | None = None,
) -> dict[str, Column]:
    """One ``differs`` expression per column; ``old_of``/``new_of`` map a name to
    a Column. ``per_column`` overrides ``mode`` for single columns (for example a
    lenient collation on one text column)."""
    schema = old.schema if isinstance(old, DataFrame) else old
    text = text_columns(schema, columns)
    modes = per_column or {}
    return {c: differs(old_of(c), new_of(c), modes.get(c, mode), c in text) for c in columns}


def changed_column_names(diffs: dict[str, Column]) -> Column:
    """Array of the names whose difference holds, in the order given."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in diffs.items()]),
        lambda x: x.isNotNull(),
    )


def one_side_null(old: Column, new: Column) -> Column:
    return old.isNull() != new.isNull()


def both_set_unequal(old: Column, new: Column) -> Column:
    return F.coalesce(old != new, F.lit(False))
