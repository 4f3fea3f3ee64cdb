"""Stock jobs: keeping the ``stock_rollup`` aggregate in step with ``stock_moves``.

The rollup has one row per ``(warehouse_code, product_id)``; a NULL warehouse is
a group of its own, so groups are always matched NULL-safely. Moves arrive at
least once: identical rows count once. A refresh recomputes groups and rewrites
only those whose values moved.

Warehouse ``WH-01`` holds a large share of moves, so nothing here is keyed by
warehouse alone: grouping and joining use the pair, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.compare import any_true
from tidesync.functions.names import col
from tidesync.operators.changes import change_feed, delete_rows, merge, next_state, refresh_rollup
from tidesync.operators.classify import ACTION, DELETE, INSERT, STORED_FLAG, UPDATE, key_join
from tidesync.operators.columns import reliable_checkpoint
from tidesync.operators.rollup import Rollup
from tidesync.plans.catalog import snapshot_lines, snapshot_source
from tidesync.sources.feed import ntz
from tidesync.sources.sink import Output, change_table, open_table, write_changed, write_table
from tidesync.sources.statements import write_few
from tidesync.sources.tables import read_table
from tidesync.spec import TableSpec

MOVES = "stock_moves"
ROLLUP = "stock_rollup"
WAREHOUSES = "warehouses"
GROUP = ["warehouse_code", "product_id"]
VALUES = ["on_hand", "move_count", "last_moved_at"]
ROLLUP_COLUMNS = [*GROUP, *VALUES]
# Time of the stored rollup's last refresh.
LAST_REFRESH = "2026-11-25 00:00:00"

ROLLUP_SPEC = TableSpec(keys=tuple(GROUP), null_safe_keys=True, preserved=())


def rollup_aggs() -> list[Column]:
    return [
        F.sum("qty").cast("bigint").alias("on_hand"),
        F.count(F.lit(1)).cast("bigint").alias("move_count"),
        F.max("moved_at").alias("last_moved_at"),
    ]


def distinct_moves(moves: DataFrame) -> DataFrame:
    """Moves with identical copies counted once.

    Rows are hash-partitioned on the group first; the de-duplication and the
    rollup aggregation after it both reuse that partitioning, so the moves
    cross the network once.
    """
    return moves.repartition(*[col(c) for c in GROUP]).distinct()


def _output(result: DataFrame) -> DataFrame:
    return change_feed(result).select(*[col(c) for c in GROUP], ACTION, *[col(c) for c in VALUES])


def stock_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose recomputed values differ from the stored rollup: inserts,
    updates and deletes, with the fresh values (stored ones for deletes)."""
    moves = read_table(spark, data_dir, MOVES)
    stored = read_table(spark, data_dir, ROLLUP)
    return _output(refresh_rollup(stored, distinct_moves(moves), GROUP, rollup_aggs()))


def touched_groups(moves: DataFrame, since: str) -> DataFrame:
    return moves.where(F.col("loaded_at") >= ntz(since)).select(*[col(c) for c in GROUP]).distinct()


def touched_result(stored: DataFrame, moves: DataFrame, since: str) -> DataFrame:
    """Groups with moves loaded since then, recomputed from all of their moves."""
    touched = touched_groups(moves, since)
    base = key_join(moves, touched, GROUP, "left_semi", null_safe=True)
    stored_touched = key_join(stored, touched, GROUP, "left_semi", null_safe=True)
    return refresh_rollup(stored_touched, distinct_moves(base), GROUP, rollup_aggs(), deletes=False)


def stock_rollup_incremental(spark: SparkSession, data_dir: str, since: str = LAST_REFRESH) -> DataFrame:
    """Refresh only the groups touched by moves loaded since the last refresh,
    recomputing each from all of its moves; unchanged groups are absent."""
    return _output(touched_result(read_table(spark, data_dir, ROLLUP), read_table(spark, data_dir, MOVES), since))


def refresh_touched_groups(spark: SparkSession, path: str, moves: DataFrame, since: str = LAST_REFRESH) -> dict:
    """Refresh those groups in the rollup table at ``path``, partitioned by warehouse."""
    result = touched_result(open_table(spark, path), moves, since).withColumn("_old_warehouse_code", F.col("warehouse_code"))
    return write_few(spark, path, result, ROLLUP_SPEC, "warehouse_code")


def stock_late_moves(spark: SparkSession, data_dir: str, refresh: str = LAST_REFRESH) -> DataFrame:
    """Moves the last refresh missed: they happened before it but were loaded after."""
    moves = read_table(spark, data_dir, MOVES)
    late = moves.where((F.col("moved_at") < ntz(refresh)) & (F.col("loaded_at") >= ntz(refresh)))
    return late.select("move_id", "warehouse_code", "product_id", "qty", "moved_at", "loaded_at").distinct()


def stock_move_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves delivered more than once: number of copies and of distinct versions."""
    moves = read_table(spark, data_dir, MOVES)
    versions = (
        moves.repartition("move_id")
        .groupBy(*[col(c) for c in moves.columns])
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("move_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
    )
    return versions.where(F.col("copies") > 1)


def delete_stale_rollup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup after deleting groups whose product left the catalog."""
    stored = read_table(spark, data_dir, ROLLUP)
    catalog = read_table(spark, data_dir, "product_catalog")
    listed = catalog.select("product_id").distinct().withColumn("_listed", F.lit(True))
    marked = stored.join(listed, "product_id", "left")
    # "product_id NOT IN catalog": unknown for a NULL product, which keeps the row.
    gone = F.when(F.col("product_id").isNull(), F.lit(None)).otherwise(F.col("_listed").isNull())
    result = delete_rows(marked, ROLLUP_SPEC, condition=gone)
    return next_state(result).select(*[col(c) for c in ROLLUP_COLUMNS])


def resolve_successors(warehouses: DataFrame) -> DataFrame:
    """``warehouse_code -> final_code``: follow ``closed_into`` until an open site.

    Pointer doubling: each round replaces a successor by the successor's
    successor, so chains of length n resolve in about log2(n) rounds of a join
    on the (small, non-growing) site table.
    """
    step = warehouses.select("warehouse_code", F.coalesce("closed_into", "warehouse_code").alias("next"))
    n = max(step.count(), 1)
    rounds = max(1, n.bit_length())
    for _ in range(rounds):
        nxt = step.select(F.col("warehouse_code").alias("_w"), F.col("next").alias("_n"))
        step = step.join(nxt, step["next"] == nxt["_w"], "left").select(
            "warehouse_code", F.coalesce(F.col("_n"), F.col("next")).alias("next")
        )
    return step.select("warehouse_code", F.col("next").alias("final_code"))


def merged_result(stored: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The rollup with the rows of closed warehouses folded into their successor sites."""
    # The site table does not grow with the data; Spark broadcasts it by its size.
    moved = stored.join(resolve_successors(warehouses), "warehouse_code", "left").withColumn(
        "warehouse_code", F.coalesce(F.col("final_code"), F.col("warehouse_code"))
    )
    merged = moved.groupBy(*[col(c) for c in GROUP]).agg(
        F.sum("on_hand").cast("bigint").alias("on_hand"),
        F.sum("move_count").cast("bigint").alias("move_count"),
        F.max("last_moved_at").alias("last_moved_at"),
    )
    return merge(stored, merged, ROLLUP_SPEC, delete=True)


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold rollup rows of closed warehouses into their successor sites and report
    the groups that change."""
    return _output(merged_result(read_table(spark, data_dir, ROLLUP), read_table(spark, data_dir, WAREHOUSES)))


def fold_closed_warehouses(spark: SparkSession, path: str, warehouses: DataFrame) -> dict:
    """Do so in the rollup table at ``path``, partitioned by warehouse."""
    return change_table(spark, path, "warehouse_code", lambda stored: merged_result(stored, warehouses))


def rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse (NULL is one): stored groups, and how many groups a full
    refresh would insert, update or delete, with the share of stored groups that
    drifted. Helps choose between an incremental and a full refresh."""
    moves = read_table(spark, data_dir, MOVES)
    stored = read_table(spark, data_dir, ROLLUP)
    result = refresh_rollup(stored, distinct_moves(moves), GROUP, rollup_aggs())
    act = F.col(ACTION)
    per_site = result.groupBy("warehouse_code").agg(
        F.count_if(act.isNull() | (act != "insert")).alias("stored_groups"),
        F.count_if(act == "insert").alias("inserts"),
        F.count_if(act == "update").alias("updates"),
        F.count_if(act == "delete").alias("deletes"),
    )
    drifted = (F.col("updates") + F.col("deletes")) / F.greatest(F.col("stored_groups"), F.lit(1))
    return per_site.withColumn("drift_share", drifted.cast("double"))


BALANCE = [*GROUP, "day"]


def daily_balances(moves: DataFrame, known_before: str) -> DataFrame:
    """Closing balance of each group on each day with a move: ``balance`` over all moves, and
    ``known`` over those loaded before ``known_before`` (NULL if none of that day was).

    Days are summed first, so the running sums cross one short row per group and day."""
    known = F.col("loaded_at") < ntz(known_before)
    days = distinct_moves(moves).groupBy(*[col(c) for c in GROUP], F.to_date("moved_at").alias("day")).agg(
        F.sum("qty").alias("_all"), F.sum(F.when(known, F.col("qty"))).alias("_known"), F.max(known).alias("_was_known")
    )
    upto = Window.partitionBy(*[col(c) for c in GROUP]).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        *[col(c) for c in BALANCE],
        F.sum("_all").over(upto).alias("balance"),
        F.when(F.col("_was_known"), F.sum("_known").over(upto)).alias("known"),
    )


def stock_daily_balance_restate(spark: SparkSession, data_dir: str, refresh: str = LAST_REFRESH) -> DataFrame:
    """Closing balances that are new since the last refresh or that late moves have changed."""
    days = daily_balances(read_table(spark, data_dir, MOVES), refresh)
    action = F.when(F.col("known").isNull(), "insert").when(F.col("known") != F.col("balance"), "update")
    return days.select(
        *[col(c) for c in BALANCE], action.alias(ACTION), F.col("known").alias("old_balance"), F.col("balance").alias("new_balance")
    ).where(F.col(ACTION).isNotNull())


def restate_balances(spark: SparkSession, path: str, moves: DataFrame, refresh: str = LAST_REFRESH) -> dict:
    """Bring the balance table at ``path`` (group, ``day``, ``balance``; partitioned by day) in line with ``moves``."""
    fresh = daily_balances(moves, refresh).drop("known")
    spec = TableSpec(keys=tuple(BALANCE), null_safe_keys=True, preserved=())
    return change_table(spark, path, "day", lambda stored: merge(stored, fresh, spec))


VIEW_SPEC = TableSpec(keys=("warehouse_code", "category"), null_safe_keys=True, preserved=())


def value_view(rollup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and value in stock per warehouse and category; products outside the catalog do not count."""
    value = F.coalesce(F.col("on_hand") * F.col("unit_price"), F.lit(0)).cast("decimal(38,2)")
    priced = rollup.select(*[col(c) for c in GROUP], "on_hand").join(catalog.select("product_id", "category", "unit_price"), "product_id")
    return priced.groupBy("warehouse_code", "category").agg(
        F.sum("on_hand").cast("bigint").alias("units"), F.sum(value).cast("decimal(38,2)").alias("stock_value")
    )


def fresh_value_view(catalog: DataFrame, feed: DataFrame, moves: DataFrame) -> DataFrame:
    """The view over all moves and the catalog as the newest supplier file leaves it."""
    source = snapshot_source(snapshot_lines(feed))
    prices = ["product_id", "category", "unit_price"]
    held_back = catalog.join(source.where("_conflict").select("product_id"), "product_id", "left_semi")
    synced = source.where("NOT _conflict").select(*prices).union(held_back.select(*prices))
    return value_view(distinct_moves(moves).groupBy(*[col(c) for c in GROUP]).agg(*rollup_aggs()), synced)


def stock_value_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stock value view that new moves and the newest supplier file change."""
    catalog, feed, moves, stored = (read_table(spark, data_dir, t) for t in ("product_catalog", "catalog_feed", MOVES, ROLLUP))
    result = merge(value_view(stored, catalog), fresh_value_view(catalog, feed, moves), VIEW_SPEC, delete=True)
    return change_feed(result).select("warehouse_code", "category", ACTION, "units", "stock_value")


def refresh_value_view(spark: SparkSession, path: str, fresh: DataFrame) -> dict:
    """Write the changed rows of ``fresh`` to the view at ``path``, partitioned by warehouse."""
    return change_table(spark, path, "warehouse_code", lambda stored: merge(stored, fresh, VIEW_SPEC, delete=True))


@dataclass(frozen=True)
class MovesView:
    """A rollup of the moves that count at some time."""

    rollup: Rollup
    covers: Callable[[str], Column]

    def at(self, moves: DataFrame, time: str) -> DataFrame:
        """The view as of ``time``, from all of its moves."""
        return self.rollup.compute(distinct_moves(moves.where(self.covers(time))))

    def advance(self, stored: DataFrame, moves: DataFrame, old: str, new: str) -> DataFrame:
        """Groups that change between two times, from the moves that enter or leave the view between them."""
        before, after = self.covers(old), self.covers(new)
        entering, leaving = (distinct_moves(moves.where(x & ~y)) for x, y in ((after, before), (before, after)))
        return self.rollup.adjust(stored, entering, leaving, distinct_moves(moves.where(after)))


def week_view() -> MovesView:
    """Units in and out of the last seven days, the largest move and the latest one."""
    qty = F.col("qty").cast("bigint")
    sums = {"units_in": F.greatest(qty, F.lit(0)), "units_out": F.greatest(-qty, F.lit(0))}

    def covers(time: str) -> Column:
        moved, end = F.col("moved_at"), ntz(time)
        return (moved >= end - F.expr("INTERVAL 7 DAYS")) & (moved < end) & (F.col("loaded_at") < end)

    return MovesView(Rollup(tuple(GROUP), "moves", sums, {"largest_move": F.abs(qty), "last_moved_at": F.col("moved_at")}), covers)


def totals_view() -> MovesView:
    """The stock rollup: all moves loaded so far."""
    rollup = Rollup(tuple(GROUP), "move_count", {"on_hand": F.col("qty")}, {"last_moved_at": F.col("moved_at")})
    return MovesView(rollup, lambda time: F.col("loaded_at") < ntz(time))


def stock_rolling_week_refresh(spark: SparkSession, data_dir: str, old: str = LAST_REFRESH, new: str = "2026-11-26 00:00:00") -> DataFrame:
    """Groups of the seven-day view that change as it moves on by a day."""
    moves, view = read_table(spark, data_dir, MOVES), week_view()
    shown = [*view.rollup.sums, *view.rollup.maxima]
    changed = change_feed(view.advance(view.at(moves, old), moves, old, new))
    # Groups of which only the number of moves differs look the same.
    moved = any_true([~col(c).eqNullSafe(col(f"_old_{c}")) for c in shown])
    return changed.where((F.col(ACTION) != "update") | moved).select(*[col(c) for c in GROUP], ACTION, *[col(c) for c in shown])


def _as_of_path(path: str) -> str:
    return f"{path.rstrip('/')}_as_of"


def _as_of(spark: SparkSession, path: str, time: str) -> Output:
    """The time that a stored view stands at, kept beside its table."""
    rows = spark.createDataFrame([("view", time)], "of string, time string")
    return Output(_as_of_path(path), "of", lambda _: rows)


def start_view(spark: SparkSession, path: str, view: MovesView, moves: DataFrame, time: str) -> None:
    """Write ``view`` as of ``time`` to a new table at ``path``, for :func:`advance_view` to keep fresh."""
    first = _as_of(spark, path, time)
    # The time comes first, so that a table never lacks it.
    first.rows(moves).write.mode("overwrite").partitionBy(first.by).parquet(first.path)
    write_table(view.at(moves, time), path, "warehouse_code", ["product_id"])


def advance_view(spark: SparkSession, path: str, view: MovesView, moves: DataFrame, time: str) -> dict:
    """Move the stored view on to ``time``, changing only groups whose values move.

    Table and time are written as one, so that no move is ever added twice: a run that was cut short
    is finished first, and one for a time that was reached before changes nothing.
    """
    stored = open_table(spark, path)
    old = spark.read.parquet(_as_of_path(path)).first()["time"]
    if datetime.fromisoformat(old) >= datetime.fromisoformat(time):
        return {"rewritten": [], "emptied": []}
    result = view.advance(stored, moves, old, time).withColumn("_old_warehouse_code", F.col("warehouse_code"))
    result = result.drop(*[f"_old_{c}" for c in view.rollup.values])
    return write_few(spark, path, result, ROLLUP_SPEC, "warehouse_code", [_as_of(spark, path, time)])


def corrected_rollup(stored: DataFrame, moves: DataFrame, since: str) -> DataFrame:
    """The rollup over all ``moves`` with the hand corrections that ``stored`` got on top of its last refresh.

    A ``correction`` is what the stored amount differs by from the moves loaded before ``since``, the time of
    that refresh. A group that is not stored, or had no moves then, has none. Groups without any moves are deleted
    and keep their stored values; unchanged ones have the action ``keep``.
    """
    groups, known = [col(c) for c in GROUP], F.col("loaded_at") < ntz(since)
    fresh = distinct_moves(moves).groupBy(*groups).agg(*rollup_aggs(), F.sum(F.when(known, F.col("qty"))).cast("bigint").alias("_known"))
    before = stored.select(*groups, *[col(c).alias(f"_old_{c}") for c in VALUES], F.lit(True).alias(STORED_FLAG))
    both = key_join(before, fresh, GROUP, "full_outer", null_safe=True)
    both = both.withColumn("correction", F.coalesce(F.col("_old_on_hand") - F.col("_known"), F.lit(0)).cast("bigint"))
    both = both.withColumns({"on_hand": F.col("on_hand") + F.col("correction"), STORED_FLAG: F.col(STORED_FLAG).isNotNull()})
    differs = any_true([~col(c).eqNullSafe(col(f"_old_{c}")) for c in VALUES])
    action = F.when(~F.col(STORED_FLAG), INSERT).when(F.col("move_count").isNull(), DELETE).when(differs, UPDATE).otherwise("keep")
    return both.withColumn(ACTION, action).select(
        *groups, ACTION, STORED_FLAG, *[F.when(F.col(ACTION) == DELETE, col(f"_old_{c}")).otherwise(col(c)).alias(c) for c in VALUES], "correction"
    )


def stock_corrections_merge(spark: SparkSession, data_dir: str, since: str = LAST_REFRESH) -> DataFrame:
    """Groups that a refresh changes when it keeps hand corrections, and all groups that have one."""
    result = corrected_rollup(read_table(spark, data_dir, ROLLUP), read_table(spark, data_dir, MOVES), since)
    return result.where((F.col(ACTION) != "keep") | (F.col("correction") != 0)).select(
        *[col(c) for c in GROUP], ACTION, "on_hand", "correction", "move_count", "last_moved_at"
    )


def corrections_path(path: str) -> str:
    """Where the corrections of the rollup at ``path`` are kept: group, ``correction`` and the refresh that found it."""
    return f"{path.rstrip('/')}_corrections"


def refresh_corrected(spark: SparkSession, path: str, moves: DataFrame, time: str) -> dict:
    """Bring the rollup at ``path`` up to the moves loaded before ``time`` without losing hand corrections.

    The table (of :func:`start_view` with :func:`totals_view`), the time it stands at and the corrections in force are
    written as one run. A refresh for a time that was reached before changes nothing.
    """
    stored = open_table(spark, path)
    since = spark.read.parquet(_as_of_path(path)).first()["time"]
    if datetime.fromisoformat(since) >= datetime.fromisoformat(time):
        return {"rewritten": [], "emptied": []}
    result = reliable_checkpoint(corrected_rollup(stored, moves.where(F.col("loaded_at") < ntz(time)), since))
    found = result.where("correction <> 0").select(*[col(c) for c in GROUP], "correction", F.lit(time).alias("refreshed"))
    also = [Output(corrections_path(path), "refreshed", lambda _: found), _as_of(spark, path, time)]
    return write_changed(spark, path, result.select(*stored.columns, ACTION, STORED_FLAG), "warehouse_code", also=also)
