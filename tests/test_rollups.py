"""Rollups that are moved on by deltas equal rollups computed anew."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import next_state, update_set
from tidesync.plans import stock
from tidesync.sources.sink import change_table, read_stored, scratch_path
from tidesync.sources.tables import read_table

TIMES = ["2026-11-20 00:00:00", "2026-11-21 00:00:00", "2026-11-23 12:00:00", "2026-12-09 00:00:00"]


@pytest.fixture(scope="module")
def moves(spark):
    """Made-up moves: few groups, so that maxima leave the week often; late ones, copies and a NULL warehouse."""
    draw, start = random.Random(5), dt.datetime(2026, 11, 10)
    found = []
    for k in range(400):
        moved = start + dt.timedelta(minutes=draw.randrange(20 * 1440))
        loaded = moved + dt.timedelta(days=draw.choice([0, 0, 0, 1, 5, 9]))
        found.append((k, moved, loaded, draw.choice(["A", "B", None]), draw.randrange(4), draw.choice([-30, -2, 0, 1, 1, 7, 90])))
    schema = "move_id long, moved_at timestamp_ntz, loaded_at timestamp_ntz, warehouse_code string, product_id long, qty int"
    return spark.createDataFrame(found + found[::9], schema).repartition(3).persist()


@pytest.mark.parametrize("view", [stock.week_view, stock.totals_view], ids=["week", "totals"])
def test_a_stored_view_moves_on_as_if_computed_anew(spark, moves, view):
    path = scratch_path(spark, "view")
    stock.start_view(spark, path, view(), moves, TIMES[0])
    for time in TIMES[1:]:
        want = rows(view().at(moves, time))
        assert stock.advance_view(spark, path, view(), moves, time)["rewritten"] or not want
        assert rows(read_stored(spark, path).select(*view().at(moves, time).columns)) == want
        assert stock.advance_view(spark, path, view(), moves, time) == {"rewritten": [], "emptied": []}


def test_nothing_is_added_twice_after_a_stop(spark, moves, monkeypatch):
    """The run stops after its table is written and before its time is."""
    from tidesync.sources import sink

    path, view = scratch_path(spark, "view"), stock.totals_view()
    stock.start_view(spark, path, view, moves, TIMES[0])
    real = sink._save

    def stop(df, where, *more):
        if where.endswith("_as_of"):
            raise OSError("stopped by the test")
        real(df, where, *more)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sink, "_save", stop)
        stock.advance_view(spark, path, view, moves, TIMES[2])
    stock.advance_view(spark, path, view, moves, TIMES[2])
    assert rows(read_stored(spark, path)) == rows(view.at(moves, TIMES[2]))


def test_a_rollup_moves_on_without_its_old_moves(spark, small_dir):
    """Only moves loaded since the last time are read; the stored groups have the rest."""
    view, moves = stock.totals_view(), read_table(spark, small_dir, stock.MOVES)
    old, new = "2026-11-20 00:00:00", "2026-12-31 00:00:00"
    stored, since = view.at(moves, old), moves.where(F.col("loaded_at") >= F.lit(old).cast("timestamp_ntz"))
    changed = view.advance(stored, since, old, new)
    kept = stored.join(changed, [stored[c].eqNullSafe(changed[c]) for c in stock.GROUP], "left_anti")
    columns = stored.columns
    assert rows(next_state(changed).select(columns).union(kept.select(columns))) == rows(view.at(moves, new).select(columns))


def test_hand_corrections_outlive_refreshes(spark, moves):
    """Someone corrects two groups by hand, one of them again later; moves keep coming in."""
    path, view, group = scratch_path(spark, "corrected"), stock.totals_view(), stock.GROUP
    stock.start_view(spark, path, view, moves, TIMES[0])

    def correct(where, by):
        change_table(spark, path, "warehouse_code", lambda t: update_set(t, {"on_hand": F.col("on_hand") + by}, stock.ROLLUP_SPEC, F.expr(where)))

    wanted = {("A", 1): 100, (None, 2): -7}
    correct("warehouse_code = 'A' AND product_id = 1", 100)
    correct("warehouse_code IS NULL AND product_id = 2", -7)
    for time in TIMES[1:]:
        stock.refresh_corrected(spark, path, moves, time)
        plain = {(r["warehouse_code"], r["product_id"]): r for r in view.at(moves, time).collect()}
        got = {(r["warehouse_code"], r["product_id"]): r for r in read_stored(spark, path).collect()}
        assert {k: (r["on_hand"] - wanted.get(k, 0), r["move_count"], r["last_moved_at"]) for k, r in got.items()} == {
            k: (r["on_hand"], r["move_count"], r["last_moved_at"]) for k, r in plain.items()
        }
        kept = spark.read.parquet(stock.corrections_path(path)).where(F.col("refreshed") == F.lit(time).cast("timestamp"))
        assert {(r["warehouse_code"], r["product_id"]): r["correction"] for r in kept.select(*group, "correction").collect()} == wanted
        assert stock.refresh_corrected(spark, path, moves, time) == {"rewritten": [], "emptied": []}
        correct("warehouse_code = 'A' AND product_id = 1", 5)
        wanted[("A", 1)] += 5
