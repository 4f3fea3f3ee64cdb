"""Hand cases for the change operators: the decision table, the column rules,
NULL handling, compound and odd keys, and the failure cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import rows
from tidesync.functions.compare import COLLATED, STRICT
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
    update_keys,
    update_set,
)
from tidesync.operators.columns import assign_identity, check_constraints, fill_defaults, row_index
from tidesync.spec import TableSpec

T0, T1, NOW = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
NOTE = "note_id int, object_id int, note string, created timestamp_ntz"


def actions(result):
    return {r[0]: r["action"] for r in result.collect()}


def test_decision_table_with_mixed_images(spark):
    """Stored notes, after images and before images of one statement."""
    stored = spark.createDataFrame(
        [(1, 10, "a", T0), (2, None, "b", T0), (3, None, "c", T0), (4, 40, "d", T0), (5, 50, "e", T0), (6, 60, "f", T0), (7, 70, "g", T0)],
        NOTE,
    )
    after = spark.createDataFrame(
        [(1, 10, "a", T0), (2, None, "b", T0), (3, 30, "c", T0), (4, 40, None, T1), (5, 50, "e", T1)], NOTE
    )
    before = spark.createDataFrame([(k,) for k in range(1, 7)], "note_id int")
    spec = TableSpec(keys=("note_id",), preserved=("created",))
    result = apply_changes(stored, after, before, spec)
    got = actions(result)
    assert got == {1: "noop", 2: "noop", 3: "update", 4: "update", 5: "update", 6: "delete", 7: None}
    state = {r["note_id"]: tuple(r) for r in next_state(result).collect()}
    assert state[3] == (3, 30, "c", T0)
    # A preserved column is compared but never assigned: the stored value stays.
    assert state[4] == (4, 40, None, T0)
    assert state[5] == (5, 50, "e", T0)
    assert 6 not in state and state[7] == (7, 70, "g", T0)


def test_ignoring_the_audit_column_makes_audit_only_change_a_noop(spark):
    stored = spark.createDataFrame([(5, 50, "e", T0)], NOTE)
    after = spark.createDataFrame([(5, 50, "e", T1)], NOTE)
    spec = TableSpec(keys=("note_id",), preserved=("created",), ignored=("created",))
    assert actions(apply_changes(stored, after, after.select("note_id"), spec)) == {5: "noop"}


def test_lone_after_image_on_stored_natural_key_fails(spark):
    stored = spark.createDataFrame([(1, 10, "a", T0)], NOTE)
    after = spark.createDataFrame([(1, 11, "a", T0)], NOTE)
    before = spark.createDataFrame([], "note_id int")
    with pytest.raises(PySparkException):
        apply_changes(stored, after, before, TableSpec(keys=("note_id",))).collect()


def test_images_naming_missing_rows_do_nothing(spark):
    stored = spark.createDataFrame([(1, 10, "a", T0)], NOTE)
    after = spark.createDataFrame([(9, 90, "x", T0)], NOTE)
    before = spark.createDataFrame([(9,), (8,)], "note_id int")
    result = apply_changes(stored, after, before, TableSpec(keys=("note_id",)))
    assert rows(next_state(result)) == rows(stored)


def test_repeated_key_on_one_side_fails(spark):
    stored = spark.createDataFrame([(1, 10, "a", T0)], NOTE)
    after = spark.createDataFrame([(1, 11, "a", T0), (1, 12, "a", T0)], NOTE)
    with pytest.raises(PySparkException):
        apply_changes(stored, after, after.select("note_id"), TableSpec(keys=("note_id",))).collect()


CAT = "id long, field1 string, field2 string"


def test_strict_update_misses_null_changes_but_copies_them_along(spark):
    stored = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "a", None)], CAT)
    source = spark.createDataFrame([(1, None, "x"), (2, None, "z"), (3, None, "a")], CAT)
    spec = TableSpec(keys=("id",))
    got = {r["id"]: (r["action"], r["field1"], r["field2"]) for r in update_from(stored, source, spec, ["field1", "field2"]).collect()}
    assert got[1] == ("noop", "a", "x")
    assert got[2] == ("update", None, "z")
    assert got[3] == ("noop", "a", None)
    # The NULL-safe update catches all three.
    assert actions(merge(stored, source, spec, insert=False)) == {1: "update", 2: "update", 3: "update"}


def test_null_and_value_moved_between_columns_is_a_change(spark):
    stored = spark.createDataFrame([(1, "a", None)], CAT)
    source = spark.createDataFrame([(1, None, "a")], CAT)
    assert actions(merge(stored, source, TableSpec(keys=("id",)), insert=False)) == {1: "update"}


def test_collated_comparison_ignores_case_and_trailing_spaces_only(spark):
    schema = "k long, s string"
    stored = spark.createDataFrame([(1, "WA"), (2, "WA"), (3, "WA"), (4, "WA")], schema)
    source = spark.createDataFrame([(1, "wa"), (2, "WA  "), (3, " WA"), (4, "WA\t")], schema)
    got = actions(merge(stored, source, TableSpec(keys=("k",)), insert=False, mode=COLLATED))
    assert got == {1: "noop", 2: "noop", 3: "update", 4: "update"}


def test_strict_changes_are_a_subset_of_null_safe_changes(spark):
    schema = "k long, a string, b int"
    stored = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "y", None), (4, "z", 4)], schema)
    source = spark.createDataFrame([(1, "x", 2), (2, "q", 2), (3, "y", None), (4, None, 4)], schema)
    spec = TableSpec(keys=("k",))
    strict = {k for k, a in actions(merge(stored, source, spec, insert=False, mode=STRICT)).items() if a == "update"}
    safe = {k for k, a in actions(merge(stored, source, spec, insert=False)).items() if a == "update"}
    assert strict == {1} and safe == {1, 2, 4} and strict <= safe


def test_sync_twice_changes_nothing(spark):
    schema = "k long, v string, created timestamp_ntz"
    stored = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (3, "c", T0)], schema)
    snapshot = spark.createDataFrame([(1, "A", T1), (3, "c", T1), (4, "d", T1)], schema)
    spec = TableSpec(keys=("k",), preserved=("created",), ignored=("created",))
    first = next_state(sync_snapshot(stored, snapshot, spec))
    assert sorted(first.collect()) == sorted(spark.createDataFrame([(1, "A", T0), (3, "c", T0), (4, "d", T1)], schema).collect())
    second = sync_snapshot(first, snapshot, spec)
    assert change_feed(second).count() == 0


def test_compound_and_odd_named_keys(spark):
    schema = "`key.part one` long, `we``ird` string, `val ue` string"
    stored = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "a", "z")], schema)
    source = spark.createDataFrame([(1, "a", "x"), (1, "b", "Y"), (3, "a", "n")], schema)
    spec = TableSpec(keys=("key.part one", "we`ird"))
    got = {(r[0], r[1]): r["action"] for r in sync_snapshot(stored, source, spec).collect()}
    assert got == {(1, "a"): "noop", (1, "b"): "update", (2, "a"): "delete", (3, "a"): "insert"}


def test_wide_compound_key(spark):
    cols = [f"k{i}" for i in range(20)]
    schema = ", ".join(f"{c} int" for c in cols) + ", v string"
    stored = spark.createDataFrame([tuple(range(20)) + ("a",)], schema)
    source = spark.createDataFrame([tuple(range(20)) + ("b",)], schema)
    assert [r["action"] for r in sync_snapshot(stored, source, TableSpec(keys=tuple(cols))).collect()] == ["update"]


def test_key_only_table(spark):
    stored = spark.createDataFrame([(1,), (2,)], "k long")
    source = spark.createDataFrame([(2,), (3,)], "k long")
    assert actions(sync_snapshot(stored, source, TableSpec(keys=("k",)))) == {1: "delete", 2: "noop", 3: "insert"}


def test_empty_inputs(spark):
    schema = "k long, v string"
    empty = spark.createDataFrame([], schema)
    full = spark.createDataFrame([(1, "a")], schema)
    spec = TableSpec(keys=("k",))
    assert actions(sync_snapshot(empty, full, spec)) == {1: "insert"}
    assert actions(sync_snapshot(full, empty, spec)) == {1: "delete"}
    assert sync_snapshot(empty, empty, spec).count() == 0


def test_null_safe_keys_match_null_groups(spark):
    schema = "g string, k long, n long"
    stored = spark.createDataFrame([(None, 1, 5), ("a", 1, 5)], schema)
    fresh = spark.createDataFrame([(None, 1, 6), ("a", 1, 5)], schema)
    spec = TableSpec(keys=("g", "k"), null_safe_keys=True, preserved=())
    got = {(r["g"], r["k"]): r["action"] for r in merge(stored, fresh, spec, delete=True).collect()}
    assert got == {(None, 1): "update", ("a", 1): "noop"}


def test_refresh_rollup_changes_only_moved_groups(spark):
    base = spark.createDataFrame([(None, 1), (None, 2), ("a", 5), ("b", 1)], "g string, x int")
    stored = spark.createDataFrame([(None, 3), ("a", 4), ("c", 1)], "g string, total long")
    result = refresh_rollup(stored, base, ["g"], [F.sum("x").cast("bigint").alias("total")])
    got = {r["g"]: r["action"] for r in result.collect()}
    assert got == {None: "noop", "a": "update", "b": "insert", "c": "delete"}


def test_update_set_counts_only_moving_rows_and_needs_no_shuffle(spark):
    df = spark.createDataFrame([(1, "wa"), (2, "WA"), (3, None), (4, "")], "k long, s string")
    result = update_set(df, {"s": F.upper("s")}, TableSpec(keys=("k",)))
    assert actions(result) == {1: "update", 2: "noop", 3: "noop", 4: "noop"}
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in result._jdf.queryExecution().executedPlan().toString()


def test_insert_rows_refuses_existing_key(spark):
    stored = spark.createDataFrame([(1, "a")], "k long, v string")
    with pytest.raises(ValueError):
        next_state(insert_rows(stored, spark.createDataFrame([(1, "b")], "k long, v string"), TableSpec(keys=("k",)))).collect()
    ok = next_state(insert_rows(stored, spark.createDataFrame([(2, "b")], "k long, v string"), TableSpec(keys=("k",))))
    assert sorted(map(tuple, ok.collect())) == [(1, "a"), (2, "b")]


def test_delete_condition_unknown_keeps_row(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "k long, v string")
    result = delete_rows(df, TableSpec(keys=("k",)), condition=F.col("v") == "")
    assert sorted(r["k"] for r in next_state(result).collect()) == [1, 2]


def test_key_swap_moves_values_and_keeps_audit_with_key(spark):
    schema = "k long, v string, created timestamp_ntz"
    df = spark.createDataFrame([(1, "a", T0), (2, "b", T1)], schema)
    spec = TableSpec(keys=("k",), preserved=("created",))
    swapped = update_keys(df, {"k": F.when(F.col("k") == 1, F.lit(2)).otherwise(F.lit(1))}, spec)
    got = {r["k"]: (r["action"], r["v"], r["created"]) for r in swapped.collect()}
    assert got == {1: ("update", "b", T0), 2: ("update", "a", T1)}


def test_identity_never_reused_and_dense(spark):
    rows_ = spark.createDataFrame([(f"r{i}", i) for i in range(50)], "name string, o int")
    spec = TableSpec(keys=("id",), identity="id")
    out = assign_identity(rows_, spec, ["o"], high_water=100)
    got = {r["name"]: r["id"] for r in out.collect()}
    assert sorted(got.values()) == list(range(101, 151))
    assert got["r0"] == 101 and got["r49"] == 150


def test_row_index_is_distributed(spark):
    df = spark.range(0, 1000).withColumn("o", (F.col("id") * 7919) % 1000)
    out = row_index(df, ["o"], partitions=4)
    got = sorted((r["o"], r["_row_index"]) for r in out.collect())
    assert [i for _, i in got] == list(range(1, 1001))
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the table of per-partition counts (one row per partition) is ever
    # gathered into a single partition, never the rows themselves.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_pid" in lines[i + 1]


def test_fill_defaults_keeps_explicit_nulls_unless_asked(spark):
    df = spark.createDataFrame([(1, None), (2, T0)], "k long, created timestamp_ntz")
    d = {"created": F.lit(NOW).cast("timestamp_ntz"), "source": F.lit("x")}
    plain = {r["k"]: (r["created"], r["source"]) for r in fill_defaults(df, d).collect()}
    assert plain == {1: (None, "x"), 2: (T0, "x")}
    filled = {r["k"]: r["created"] for r in fill_defaults(df, d, nulls_too=True).collect()}
    assert filled == {1: NOW, 2: T0}


def test_check_constraints_counts_each_problem(spark):
    df = spark.createDataFrame([(1, T0), (1, T0), (None, T0), (2, None)], "k long, created timestamp_ntz")
    got = {r["check_name"]: r["violations"] for r in check_constraints(df, "k", ["created"]).collect()}
    assert got == {"duplicate_key": 1, "null_key": 1, "null_created": 1}
    with pytest.raises(ValueError):
        check_constraints(df, [], [])


def test_spec_without_key_is_refused():
    with pytest.raises(ValueError):
        TableSpec(keys=())


def test_change_summary_includes_zero_counts(spark):
    stored = spark.createDataFrame([(1, "a")], "k long, v string")
    got = {r["action"]: r["rows"] for r in change_summary(sync_snapshot(stored, stored, TableSpec(keys=("k",)))).collect()}
    assert got == {"insert": 0, "update": 0, "delete": 0, "noop": 1, "conflict": 0}


def test_diff_operators(spark):
    from tidesync.operators.diff import changed_rows, changed_rows_strict, match_rows, new_rows, null_only_changes, removed_rows

    schema = "k long, a string, b int"
    stored = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "y", 3), (4, "z", 4)], schema)
    source = spark.createDataFrame([(1, "x", 1), (2, "q", 2), (3, "Y", None), (5, "n", 5)], schema)
    spec = TableSpec(keys=("k",))
    assert sorted(r["k"] for r in match_rows(stored, source, spec).collect()) == [1, 2, 3]
    got = {r["k"]: r["changed_columns"] for r in changed_rows(stored, source, spec).collect()}
    assert got == {2: ["a"], 3: ["a", "b"]}
    assert {r["k"]: r["changed_columns"] for r in changed_rows_strict(stored, source, spec).collect()} == {3: ["a"]}
    assert {r["k"]: r["null_changed_columns"] for r in null_only_changes(stored, source, spec).collect()} == {2: ["a"]}
    before = spark.createDataFrame([(1,), (4,)], "k long")
    assert sorted(r["k"] for r in new_rows(source, before, spec).collect()) == [2, 3, 5]
    assert [r["k"] for r in removed_rows(stored, source, before, spec).collect()] == [4]


def test_preserve_columns_keeps_stored_nulls(spark):
    from tidesync.operators.columns import preserve_columns

    stored = spark.createDataFrame([(1, None), (2, T0)], "k long, created timestamp_ntz")
    written = spark.createDataFrame([(1, T1), (2, T1), (3, T1)], "k long, created timestamp_ntz")
    got = {r["k"]: r["created"] for r in preserve_columns(written, stored, TableSpec(keys=("k",), preserved=("created",))).collect()}
    assert got == {1: None, 2: T0, 3: T1}


def test_per_column_collation_and_spec_checks(spark):
    from tidesync.operators.columns import check_spec

    schema = "k long, code string, name string"
    stored = spark.createDataFrame([(1, "WA", "Ann"), (2, "WA", "Bob")], schema)
    source = spark.createDataFrame([(1, "wa ", "Ann"), (2, "WA", "BOB")], schema)
    spec = TableSpec(keys=("k",), collations={"code": COLLATED}, not_null=("code",))
    assert actions(merge(stored, source, spec, insert=False)) == {1: "noop", 2: "update"}
    got = {r["check_name"]: r["violations"] for r in check_spec(stored.union(spark.createDataFrame([(1, None, "x")], schema)), spec).collect()}
    assert got == {"duplicate_key": 1, "null_key": 0, "null_code": 1}


def test_recompute_columns_derives_from_the_row(spark):
    from tidesync.operators.columns import recompute_columns

    df = spark.createDataFrame([(1, 5, None), (2, 50, "stale")], "k long, price int, band string")
    spec = TableSpec(keys=("k",), computed={"band": lambda: F.when(F.col("price") < 10, "low").otherwise("high")})
    assert {r["k"]: r["band"] for r in recompute_columns(df, spec).collect()} == {1: "low", 2: "high"}


def test_repeated_source_keys_are_refused(spark):
    from tidesync.operators import changes

    stored, spec = spark.createDataFrame([(1, "a")], "k int, v string"), TableSpec(keys=("k",), preserved=())
    for keys in ((1, 1), (2, 2)):
        twice = spark.createDataFrame([(k, str(n)) for n, k in enumerate(keys)], "k int, v string")
        jobs = [changes.merge, changes.sync_snapshot, changes.insert_rows] if keys == (2, 2) else [changes.merge, changes.update_if_changed]
        for job in jobs:
            with pytest.raises(Exception, match="key repeats"):
                job(stored, twice, spec).collect()
        with pytest.raises(Exception, match="key repeats"):
            changes.update_from(stored, twice, spec, ["v"]).collect()
    unnamed = spark.createDataFrame([(None, "x"), (None, "y")], "k int, v string")
    assert changes.update_if_changed(stored, unnamed, spec).count() == 1


def test_sync_report_takes_a_key_that_the_source_names_twice(spark):
    from tidesync.plans.keyed import sync_actions

    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "e")], "k int, v string")
    source = spark.createDataFrame([(1, "a"), (1, "x"), (2, "b"), (2, "b"), (4, "n"), (4, "m")], "k int, v string")
    got = sorted(map(tuple, sync_actions(target, source, ["k"], ["v"]).collect()), key=str)
    assert got == [(1, "update"), (3, "delete"), (4, "insert"), (None, "delete"), (None, "delete")]
