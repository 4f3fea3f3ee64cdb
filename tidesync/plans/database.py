"""One run that brings all stored tables in line with their sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.operators.changes import refresh_rollup, update_set
from tidesync.operators.classify import ACTION, STORED_FLAG
from tidesync.plans import accounts, catalog, stock
from tidesync.sources.sink import open_table, write_changed
from tidesync.sources.tables import read_table

#: Each table with its key and the column that its stored copy is partitioned by.
TABLES = {
    catalog.CATALOG: ([catalog.KEY], "category"),
    accounts.ACCOUNTS: ([accounts.KEY], "state_abbrev"),
    stock.ROLLUP: (stock.GROUP, "warehouse_code"),
}


def plan_changes(stored: dict[str, DataFrame], feed: DataFrame, moves: DataFrame) -> dict[str, DataFrame]:
    """The change result of each table: the newest supplier file for the catalog, upper-case state
    codes for the accounts, and all moves for the stock rollup."""
    people = stored[accounts.ACCOUNTS].withColumn("_old_state_abbrev", F.col("state_abbrev"))
    return {
        catalog.CATALOG: catalog.sync_result(stored[catalog.CATALOG], catalog.snapshot_lines(feed), old_values=("category",)),
        accounts.ACCOUNTS: update_set(people, {"state_abbrev": F.upper("state_abbrev")}, accounts.ACCOUNT_SPEC),
        stock.ROLLUP: refresh_rollup(stored[stock.ROLLUP], stock.distinct_moves(moves), stock.GROUP, stock.rollup_aggs()),
    }


def count_changes(results: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its rows before and after, and how many really change."""
    def counted(name: str, result: DataFrame) -> DataFrame:
        held = F.col(STORED_FLAG) if STORED_FLAG in result.columns else F.lit(True)
        counts = result.agg(
            F.count_if(held).alias("rows_before"),
            *[F.count_if(F.col(ACTION) == a).alias(f"{a}s") for a in ("insert", "update", "delete")],
        )
        return counts.select(
            F.lit(name).alias("table_name"), "rows_before", "inserts", "updates", "deletes",
            F.expr("rows_before - updates - deletes").alias("unchanged"), F.expr("rows_before + inserts - deletes").alias("rows_after"),
        )

    return reduce(DataFrame.union, [counted(name, result) for name, result in results.items()])


def database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a sync of the catalog, the accounts and the stock rollup changes in each."""
    stored = {name: read_table(spark, data_dir, name) for name in TABLES}
    return count_changes(plan_changes(stored, read_table(spark, data_dir, catalog.FEED), read_table(spark, data_dir, stock.MOVES)))


def sync_tables(spark: SparkSession, paths: dict[str, str], feed: DataFrame, moves: DataFrame) -> list:
    """Sync the tables at ``paths`` (named as in :data:`TABLES`) and return the counts of each.

    Nothing is written before the key of every table was checked and every change was computed
    once, so a repeated key stops the run with all tables as they were. A table without
    changes is not written.
    """
    stored = {name: open_table(spark, paths[name]) for name in TABLES}
    for name, (keys, _) in TABLES.items():
        if not stored[name].groupBy(*[col(k) for k in keys]).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} holds a key more than once")
    results = plan_changes(stored, feed, moves)
    counts = count_changes(results).collect()  # three rows
    for name, (_, part) in TABLES.items():
        old = f"_old_{part}"
        write_changed(spark, paths[name], results[name], part, old_partition_col=old if old in results[name].columns else None)
    return counts
