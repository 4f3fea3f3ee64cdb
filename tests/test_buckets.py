"""Tables in buckets of their key: joined without moving them, and kept so by later writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import next_state, sync_snapshot
from tidesync.sources.sink import change_table, read_stored, scratch_path, write_table
from tidesync.spec import TableSpec

SPEC = TableSpec(keys=("k",), preserved=())


def moves_stored_rows(df):
    """Whether there is a shuffle between the stored table, the left side of the join, and the join."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Exchange" in plan.split("SortMergeJoin")[1].split("FileScan")[0]


@pytest.fixture
def table(spark):
    return spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("it's "), F.col("id") % 4)).alias("part"), F.lit("old").alias("v"))


@pytest.fixture
def snapshot(table):
    """Without the rows of one partition, with some new, changed and moved ones."""
    kept = table.where("k >= 10 AND (part IS NULL OR part <> 'it''s 3')")
    changed = kept.withColumns({"v": F.when(F.col("k") % 100 == 1, "new").otherwise(F.col("v")), "part": F.when(F.col("k") == 20, "it's 2").otherwise(F.col("part"))})
    return changed.union(table.where("k < 5").withColumn("k", F.col("k") + 5000)).where("k <> 5003")


@pytest.mark.parametrize("buckets", [None, 16])
def test_a_sync_does_not_move_the_stored_rows(spark, table, snapshot, buckets):
    path, plain = scratch_path(spark, "buckets"), scratch_path(spark, "plain")
    write_table(table, path, "part", join_by=["k"], buckets=buckets)
    write_table(table, plain, "part")
    assert rows(read_stored(spark, path)) == rows(table)
    assert moves_stored_rows(sync_snapshot(read_stored(spark, plain), snapshot, SPEC))

    def sync(stored):
        return sync_snapshot(stored, snapshot, SPEC, old_values=("part",))

    want = rows(next_state(sync_snapshot(table, snapshot, SPEC)))
    for expected in ({"rewritten": [None, "it's 1", "it's 2"], "emptied": ["it's 3"]}, {"rewritten": [], "emptied": []}):
        assert not moves_stored_rows(sync(read_stored(spark, path)))
        assert change_table(spark, path, "part", sync) == expected
        assert rows(read_stored(spark, path)) == want
    assert rows(read_stored(spark, path, [None])) == [r for r in want if r[1] is None]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("_tidesync")]


def test_a_layout_serves_statements_or_joins(spark, table):
    with pytest.raises(ValueError, match="either"):
        write_table(table, scratch_path(spark, "both"), "part", find_by=["k"], join_by=["k"])
