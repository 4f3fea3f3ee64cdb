"""Small statements against stored tables: the right table, from few rows read, without moving the rest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import apply_changes, next_state, update_keys
from tidesync.sources.sink import read_stored, scratch_path, write_table
from tidesync.sources.statements import apply_statement, rows_with_keys, update_stored_keys
from tidesync.spec import TableSpec

SPEC = TableSpec(keys=("k",), preserved=())


def rows_read(df):
    """Rows that the scan hands on when ``df`` runs, after skipping parts of files."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if "Adaptive" in plan.getClass().getName() else plan
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


@pytest.fixture
def stored(spark):
    path = scratch_path(spark, "statements")
    table = spark.range(40_000).select(F.col("id").alias("k"), (F.col("id") % 4).alias("part"), F.concat(F.lit("v"), "id").alias("v"))
    write_table(table.repartition(8), path, "part", ["k"])
    return path


def test_a_statement_reads_only_parts_that_may_hold_its_keys(spark, stored):
    path = scratch_path(spark, "ranges")
    write_table(read_stored(spark, stored).withColumn("part", F.floor(F.col("k") / 10_000)), path, "part", ["k"])
    wanted = spark.createDataFrame([(k,) for k in range(1000, 1100)], "k long")
    found = rows_with_keys(read_stored(spark, path), wanted, SPEC)
    assert rows(found.select("k")) == rows(wanted)
    assert rows_read(found) == 10_000
    # A key within every range that no file holds is ruled out by the Bloom filters.
    path = scratch_path(spark, "even")
    write_table(spark.range(0, 40_000, 2).select(F.col("id").alias("k"), (F.col("id") % 3).alias("part")), path, "part", ["k"])
    assert rows_read(rows_with_keys(read_stored(spark, path), spark.createDataFrame([(20_001,)], "k long"), SPEC)) == 0


def test_more_keys_than_the_scan_takes_are_found_by_a_join(spark, stored):
    wanted = spark.range(500, 2500).withColumnRenamed("id", "k")
    assert rows(rows_with_keys(read_stored(spark, stored), wanted, SPEC).select("k")) == rows(wanted)


def test_statements_change_the_stored_table_as_they_change_a_frame(spark, stored):
    """Updates (one of them to another partition, one without effect), a delete, an insert and an image without a row."""
    after = spark.createDataFrame([(1, 1, "new"), (2, 3, "v2"), (5, 1, "v5"), (50_000, 1, "fresh")], "k long, part long, v string")
    before = spark.createDataFrame([(1,), (2,), (5,), (9,), (60_000,)], "k long")
    want = rows(next_state(apply_changes(read_stored(spark, stored), after, before, SPEC)))
    done = apply_statement(spark, stored, after, before, SPEC, "part")
    assert done == {"rewritten": ["1", "2", "3"], "emptied": []}
    assert rows(read_stored(spark, stored)) == want and len(want) == 40_000
    again = apply_statement(spark, stored, after.where("k < 50000"), before, SPEC, "part")
    assert again == {"rewritten": [], "emptied": []}
    with pytest.raises(Exception, match="insert of an existing key"):
        apply_statement(spark, stored, after.where("k = 50000"), before.limit(0), SPEC, "part")


def test_stored_keys_are_moved(spark, stored):
    shift, where = {"k": F.col("k") + 1}, F.col("k") >= 39_990
    want = rows(next_state(update_keys(read_stored(spark, stored), shift, SPEC, where)))
    assert update_stored_keys(spark, stored, shift, where, SPEC, "part")["emptied"] == []
    assert rows(read_stored(spark, stored)) == want and (40_000, 3, "v39999") in want


def test_compound_keys_with_nulls(spark):
    spec = TableSpec(keys=("a", "b"), null_safe_keys=True, preserved=())
    schema, path = "a string, b int, n int", scratch_path(spark, "compound")
    write_table(spark.createDataFrame([("x", 1, 1), ("x", None, 2), (None, 1, 3), (None, None, 4), ("y", 1, 5)], schema), path, "n", ["a", "b"])
    after = spark.createDataFrame([("x", None, 20), (None, None, 4)], schema)
    before = spark.createDataFrame([("x", None), (None, None), (None, 1)], "a string, b int")
    apply_statement(spark, path, after, before, spec, "n")
    assert rows(read_stored(spark, path)) == rows([("x", 1, 1), ("x", None, 20), (None, None, 4), ("y", 1, 5)])
    assert apply_statement(spark, path, after, before, spec, "n") == {"rewritten": [], "emptied": []}


def test_few_images_do_not_move_the_table(spark, stored):
    """The table's rows are not shuffled for a statement: every exchange on its side is gone."""
    images = read_stored(spark, stored).limit(100)
    plan = apply_changes(read_stored(spark, stored), images, images, SPEC)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [k" in plan and "SortMergeJoin" not in plan
