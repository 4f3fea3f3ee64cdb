"""Replaying a sequence of full snapshots onto a keyed table, set-based.

Applying snapshot files one after another only ever changes a key because of
that key's own lines, so the whole replay can be computed per key: one shuffle
brings a key's stored row and its appearances in every file together, and
window functions walk them in file order. No product-by-file cross product is
built: a file where the key does not appear is seen as a gap between two
consecutive appearances (a delete when the key was present), and after the last
appearance a trailing delete follows if later files exist.

Per file and key the rules are those of one sync:

* a conflicted key (disagreeing lines) changes nothing, but it does count as
  listed, so it is not deleted;
* an accepted key is inserted when absent, else updated when a compared column
  is distinct, else a no-op;
* a present key that the file does not list is deleted.

The result is an *event table*: one row per key and event (``stored`` for the
row held before the first file, then ``insert``, ``update``, ``noop``,
``delete`` or ``conflict`` at a file position), with the values before and
after the event and whether the key is present afterwards. Counts per file,
price changes, version history, the state as of a file and the final state are
all simple projections of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.functions.compare import NULL_SAFE, any_true, column_differences
from tidesync.functions.names import col

STORED = "stored"


def snapshot_events(
    initial: DataFrame,
    appearances: DataFrame,
    file_count: int,
    key: str,
    values: Sequence[str],
    *,
    mode: str = NULL_SAFE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Events of replaying files 1..``file_count`` onto ``initial``.

    ``appearances`` holds one row per (file, key) with ``file_seq`` (1-based
    position in snapshot order), ``_conflict`` and the value columns (see
    :func:`tidesync.sources.feed.accepted_rows`). Returns columns ``key``,
    ``seq``, ``action``, ``before`` (values before the event), ``after``
    (values after it) and ``present`` (key present after the event), plus
    ``stored_extra``: the stored row's ``carry`` columns (NULL for keys that
    were not stored), so callers need not join the stored table again.
    """
    vals_type = initial.select(F.struct(*[col(c) for c in values]).alias("v")).schema["v"].dataType
    extra = F.struct(*[col(c) for c in carry]) if carry else F.lit(None).cast("struct<_none:int>")
    extra_type = initial.select(extra.alias("x")).schema["x"].dataType
    stored = initial.select(
        col(key), F.lit(0).alias("seq"), F.lit(STORED).alias("kind"), F.struct(*[col(c) for c in values]).alias("vals"),
        extra.alias("_extra"),
    )
    seen = appearances.select(
        col(key),
        F.col("file_seq").cast("int").alias("seq"),
        F.when(F.col("_conflict"), F.lit("conflict")).otherwise(F.lit("accepted")).alias("kind"),
        F.when(~F.col("_conflict"), F.struct(*[col(c).cast(vals_type[c].dataType).alias(c) for c in values])).alias("vals"),
        F.lit(None).cast(extra_type).alias("_extra"),
    )
    rows = stored.unionByName(seen)
    w = Window.partitionBy(col(key)).orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = w.rowsBetween(Window.unboundedPreceding, -1)

    prev_seq = F.coalesce(F.lag("seq").over(w), F.lit(0))
    rows = rows.withColumn("_gap", F.col("seq") > prev_seq + 1).withColumn("_prev_seq", prev_seq)
    # 1 = present after this row, 0 = absent, NULL = unchanged (a conflict with no gap before it).
    marker = F.when(F.col("kind") != "conflict", F.lit(1)).when(F.col("_gap"), F.lit(0))
    rows = rows.withColumn("_marker", marker)
    rows = (
        rows.withColumn("_present_after", F.coalesce(F.last("_marker", ignorenulls=True).over(upto), F.lit(0)) == 1)
        .withColumn("_cur", F.last(F.when(F.col("kind") != "conflict", F.col("vals")), ignorenulls=True).over(before_row))
        .withColumn("_cur_incl", F.last(F.when(F.col("kind") != "conflict", F.col("vals")), ignorenulls=True).over(upto))
        .withColumn("_is_last", F.lead("seq").over(w).isNull())
        .withColumn("stored_extra", F.first("_extra", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    rows = rows.withColumn("_present_before", F.coalesce(F.lag("_present_after").over(w), F.lit(False)))

    applies = F.col("_present_before") & ~F.col("_gap")
    diffs = column_differences(vals_type, list(values), lambda c: F.col("_cur").getField(c), lambda c: F.col("vals").getField(c), mode)
    changed = any_true(list(diffs.values()))
    main_action = (
        F.when(F.col("kind") == STORED, F.lit(STORED))
        .when(F.col("kind") == "conflict", F.lit("conflict"))
        .when(applies & changed, F.lit("update"))
        .when(applies, F.lit("noop"))
        .otherwise(F.lit("insert"))
    )
    main_after = F.when(F.col("kind") == "conflict", F.col("_cur")).otherwise(F.col("vals"))

    def event(seq: Column, action: Column, before: Column, after: Column, present: Column) -> Column:
        return F.struct(seq.alias("seq"), action.alias("action"), before.alias("before"), after.alias("after"), present.alias("present"))

    gap_delete = F.when(
        F.col("_present_before") & F.col("_gap"),
        event(F.col("_prev_seq") + 1, F.lit("delete"), F.col("_cur"), F.col("_cur"), F.lit(False)),
    )
    main = event(
        F.col("seq"),
        main_action,
        F.when(F.col("kind") == STORED, F.lit(None).cast(vals_type)).otherwise(F.col("_cur")),
        main_after,
        F.col("_present_after"),
    )
    trailing = F.when(
        F.col("_is_last") & F.col("_present_after") & (F.col("seq") < F.lit(file_count)),
        event(F.col("seq") + 1, F.lit("delete"), F.col("_cur_incl"), F.col("_cur_incl"), F.lit(False)),
    )
    events = rows.select(
        col(key), "stored_extra", F.explode(F.filter(F.array(gap_delete, main, trailing), lambda e: e.isNotNull())).alias("e")
    )
    return events.select(col(key), "e.*", "stored_extra")


def with_audit(
    events: DataFrame,
    key: str,
    files: DataFrame,
    *,
    computed: dict[str, Callable[[Callable[[str], Column]], Column]] | None = None,
    created: str = "created",
    modified: str = "modified",
) -> DataFrame:
    """Add the file (``feed_file``, ``snapshot_ts``) of each event and the audit
    and computed columns after it (the events must carry the stored row's
    audit and computed columns in ``stored_extra``): ``created`` is the stored one until the key
    is (re)inserted, then that file's snapshot time; ``modified`` is the stored
    one until a re-insert, then NULL; each computed column keeps its stored
    value until the key is first written (insert or update), after which it is
    derived from the current values. ``computed`` maps a column to a rule
    over the values after the event (a function from a column name to a
    Column)."""
    computed = computed or {}
    # The file table has one row per delivered file; broadcasting it is safe.
    ev = events.join(F.broadcast(files.select(F.col("file_seq").cast("int").alias("seq"), "feed_file", "snapshot_ts")), "seq", "left")
    ev = ev.withColumn("_audit", F.col("stored_extra"))
    w = Window.partitionBy(col(key)).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_insert = F.last(F.when(F.col("action") == "insert", F.col("snapshot_ts")), ignorenulls=True).over(w)
    any_insert = F.max((F.col("action") == "insert").cast("int")).over(w) == 1
    any_write = F.max(F.col("action").isin("insert", "update").cast("int")).over(w) == 1
    out = ev.withColumn("_written", any_write).withColumns(
        {
            created: F.coalesce(last_insert, F.col("_audit").getField(created)),
            modified: F.when(any_insert, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_audit").getField(modified)),
        }
    )

    def after(c: str) -> Column:
        return F.col("after").getField(c)

    for c, rule in computed.items():
        out = out.withColumn(c, F.when(F.col("_written"), rule(after)).otherwise(F.col("_audit").getField(c)))
    return out.drop("_audit", "_written", "stored_extra")


def final_state(events: DataFrame, key: str) -> DataFrame:
    """The row each key holds after the last event (keys absent then are dropped)."""
    w = Window.partitionBy(col(key)).orderBy(F.col("seq").desc())
    return events.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & F.col("present")).drop("_rn")
