"""Jobs that undo, clean up and refresh stored tables: the right table, and nothing on a second run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import next_state
from tidesync.operators.columns import reliable_checkpoint
from tidesync.plans import accounts, catalog, database, feed_history, stock
from tidesync.sources.sink import change_table, read_stored, scratch_path, write_table
from tidesync.sources.tables import read_table

UNCHANGED = {"rewritten": [], "emptied": []}


def stored_copy(spark, df, column):
    path = scratch_path(spark, "upkeep")
    write_table(df, path, column)
    return path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_undo_restores_the_catalog_before_the_newest_file(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    stored = read_table(spark, where, catalog.CATALOG).dropDuplicates([catalog.KEY])
    feed = read_table(spark, where, catalog.FEED)
    last = feed.agg(F.max("snapshot_ts")).first()[0]
    columns = catalog.CATALOG_COLUMNS
    before = feed_history._state_rows(feed_history.replay_events(stored, feed.where(F.col("snapshot_ts") < F.lit(last)))).select(columns)
    after = feed_history._state_rows(feed_history.replay_events(stored, feed)).select(columns)
    path = stored_copy(spark, after, "category")
    undo = reliable_checkpoint(feed_history.last_file_undo(stored, feed))
    assert undo.count() > 0 and undo.count() == undo.select(catalog.KEY).distinct().count()
    for _ in range(2):
        feed_history.undo_in_table(spark, path, undo)
        assert rows(read_stored(spark, path)) == rows(before)


def test_current_versions_are_the_catalog_as_of_that_time(spark, small_dir):
    got = feed_history.catalog_version_at_key(spark, small_dir)
    want = feed_history.catalog_as_of(spark, small_dir)
    columns = [catalog.KEY, *catalog.COMPARED]
    assert rows(got.select(columns)) == rows(want.select(columns))
    assert got.where("(valid_from IS NULL) != (feed_file IS NULL)").isEmpty()


def test_stock_tables_are_refreshed_once(spark, small_dir):
    moves = read_table(spark, small_dir, stock.MOVES)
    known = stock.daily_balances(moves, stock.LAST_REFRESH).where("known IS NOT NULL")
    path = stored_copy(spark, known.select(*stock.BALANCE, F.col("known").alias("balance")), "day")
    stock.restate_balances(spark, path, moves)
    assert rows(read_stored(spark, path)) == rows(stock.daily_balances(moves, stock.LAST_REFRESH).drop("known"))
    assert stock.restate_balances(spark, path, moves) == UNCHANGED

    stored, feed = (read_table(spark, small_dir, t) for t in (catalog.CATALOG, catalog.FEED))
    path = stored_copy(spark, stock.value_view(read_table(spark, small_dir, stock.ROLLUP), stored), "warehouse_code")
    fresh = stock.fresh_value_view(stored, feed, moves)
    stock.refresh_value_view(spark, path, fresh)
    assert rows(read_stored(spark, path)) == rows(fresh)
    assert stock.refresh_value_view(spark, path, fresh) == UNCHANGED


def test_all_tables_are_synced_once_or_not_at_all(spark, small_dir):
    stored = {name: read_table(spark, small_dir, name) for name in database.TABLES}
    paths = {name: stored_copy(spark, stored[name], part) for name, (_, part) in database.TABLES.items()}
    feed, moves = read_table(spark, small_dir, catalog.FEED), read_table(spark, small_dir, stock.MOVES)
    want = {name: rows(next_state(r).select(stored[name].columns)) for name, r in database.plan_changes(stored, feed, moves).items()}
    first = database.sync_tables(spark, paths, feed, moves)
    assert rows(first) == rows(database.database_sync(spark, small_dir))
    assert {name: rows(read_stored(spark, path)) for name, path in paths.items()} == want
    assert all(r["rows_before"] == r["unchanged"] == r["rows_after"] for r in database.sync_tables(spark, paths, feed, moves))

    people = stored[accounts.ACCOUNTS]
    twice = stored_copy(spark, people.union(people.limit(1)), "state_abbrev")
    fresh = stored_copy(spark, stored[catalog.CATALOG], "category")
    with pytest.raises(ValueError, match="more than once"):
        database.sync_tables(spark, paths | {accounts.ACCOUNTS: twice, catalog.CATALOG: fresh}, feed, moves)
    assert rows(read_stored(spark, fresh)) == rows(stored[catalog.CATALOG])


def test_an_update_may_move_rows_between_partitions(spark, small_dir):
    people = read_table(spark, small_dir, accounts.ACCOUNTS)
    path = stored_copy(spark, people, "state_abbrev")

    def upper(stored):
        return accounts._state_update(stored, F.upper("state_abbrev")).withColumnRenamed("_old_state", "_old_state_abbrev")

    change_table(spark, path, "state_abbrev", upper)
    assert rows(read_stored(spark, path)) == rows(people.withColumn("state_abbrev", F.upper("state_abbrev")))
    assert change_table(spark, path, "state_abbrev", upper) == UNCHANGED
