"""Small statements against large stored tables.

A statement names the rows that it changes by their keys. With a few keys there is no need to read
the table, let alone to move it: the keys themselves are sent to the scan, which skips every part of
a file whose key range or Bloom filter rules them out (see ``find_by`` of
:func:`tidesync.sources.sink.write_table`). Then the partitions that hold a real change are
rewritten with their other rows, and nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.operators.changes import apply_changes
from tidesync.operators.classify import ACTION, STORED_FLAG, key_join
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.sink import Output, open_table, read_stored, write_changed
from tidesync.spec import TableSpec

#: Keys that are sent to the scan at most; the rows of a larger statement are found by a join.
SENT_KEYS = 1000
#: Spark looks up a list of values in Parquet's filters only up to this length.
LIST = 10


def _any_of(value: Column, wanted: Sequence) -> Column:
    """Whether ``value`` is in a list, written so that each value reaches the scan; NULL finds NULL."""
    filled = sorted(v for v in wanted if v is not None)
    lists = [value.isin(filled[k : k + LIST]) for k in range(0, len(filled), LIST)]
    return reduce(Column.__or__, lists + ([value.isNull()] if len(filled) < len(wanted) else []), F.lit(False))


def rows_with_keys(table: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``table`` whose key is in ``keys``. Of a compound key each column is looked up by
    itself, which may find some rows more."""
    names = [col(k) for k in spec.keys]
    found = keys.select(*names).distinct().limit(SENT_KEYS + 1).collect()
    if len(found) > SENT_KEYS:
        return key_join(table, keys.select(*names).distinct(), spec.keys, "left_semi", spec.null_safe_keys)
    return table.where(reduce(Column.__and__, [_any_of(col(k), {row[k] for row in found}) for k in spec.keys]))


def apply_statement(
    spark: SparkSession, path: str, inserted: DataFrame, deleted: DataFrame, spec: TableSpec, partition_col: str, *, compared: Sequence[str] | None = None
) -> dict:
    """Apply the images of a statement to the table at ``path`` as :func:`apply_changes` does.

    Returns what :func:`tidesync.sources.sink.write_changed` does. Applying updates or deletes
    again changes nothing; an insert of a stored key fails.
    """
    images = inserted.select(*[col(k) for k in spec.keys]).union(deleted.select(*[col(k) for k in spec.keys]))
    reached = rows_with_keys(open_table(spark, path), images, spec)
    result = apply_changes(reached, inserted, deleted, spec, compared=compared, old_values=(partition_col,))
    return write_few(spark, path, result, spec, partition_col)


def update_stored_keys(
    spark: SparkSession, path: str, assignments: Mapping[str, Column], where: Column, spec: TableSpec, partition_col: str
) -> dict:
    """Change key columns of the stored rows that meet ``where``, as :func:`tidesync.operators.changes.update_keys` does.

    The condition reaches the scan; besides, only rows that hold one of the new keys are read.
    """
    if spec.identity and spec.identity in assignments:
        raise ValueError("an identity column cannot be assigned")
    before = reliable_checkpoint(open_table(spark, path).where(where))
    return apply_statement(spark, path, before.withColumns(dict(assignments)), before, spec, partition_col)


def write_few(spark: SparkSession, path: str, result: DataFrame, spec: TableSpec, partition_col: str, also: Sequence[Output] = ()) -> dict:
    """Write the rows of ``result`` that really change. It need not hold any other row of the table, but
    for stored rows the partition they were in, as ``_old_<partition_col>``."""
    old = f"_old_{partition_col}"
    changed = reliable_checkpoint(result.where(F.col(ACTION).isin("insert", "update", "delete")))
    ends = changed.select(F.explode(F.array(F.when(F.col(STORED_FLAG), F.struct(col(old).alias("p"))), F.struct(col(partition_col).alias("p")))).alias("x"))
    # At most one value for each partition of the table.
    touched = [row["p"] for row in ends.where("x IS NOT NULL").select("x.p").distinct().collect()]
    if not touched and not also:
        return {"rewritten": [], "emptied": []}
    rest = key_join(read_stored(spark, path, touched), changed.select(*[col(k) for k in spec.keys]), spec.keys, "left_anti", spec.null_safe_keys)
    rest = rest.withColumns({ACTION: F.lit(None).cast("string"), STORED_FLAG: F.lit(True), old: col(partition_col)})
    return write_changed(spark, path, changed.unionByName(rest), partition_col, old_partition_col=old, also=also)
