"""Jobs over the whole sequence of supplier files.

File-level checks (quarantine, key checks, last good version per product,
consecutive-file differences) need one shuffle on ``(file, key)``. The replay
jobs (counts per file, price log, history, state as of a moment, final state)
share one event table built by :func:`tidesync.operators.replay.snapshot_events`:
a second shuffle by product and window functions over each product's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.compare import any_true
from tidesync.functions.names import col
from tidesync.functions.rules import price_band
from tidesync.operators.replay import final_state, snapshot_events, with_audit
from tidesync.plans.catalog import CATALOG, CATALOG_COLUMNS, COMPARED, FEED, KEY, snapshot_lines
from tidesync.sources.feed import accepted_rows, file_by_snapshot, file_checks, file_order, ntz, quarantine
from tidesync.sources.tables import read_table

AS_OF_DEFAULT = "2026-12-01 10:00:00"


def read_feed(spark: SparkSession, data_dir: str, feed_file: str | None = None) -> DataFrame:
    """Accepted rows of one supplier file (default: the earliest snapshot), one
    per product, values exactly as in the file."""
    feed = read_table(spark, data_dir, FEED)
    name = feed_file or file_by_snapshot(feed, newest=False)
    lines = feed.where(F.col("feed_file") == F.lit(name))
    acc = accepted_rows(lines, KEY, COMPARED, group=("feed_file", "snapshot_ts"), keep_conflicts=False)
    return acc.select("feed_file", "snapshot_ts", col(KEY), *[col(c) for c in COMPARED])


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every file that cannot be applied, with its reason."""
    feed = read_table(spark, data_dir, FEED)
    return quarantine(feed, KEY, COMPARED)


def feed_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: line counts, key problems, repeated lines, and late arrival."""
    return file_checks(read_table(spark, data_dir, FEED), KEY, COMPARED)


def _appearances(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (file, product): accepted values or conflict, with the file's position."""
    files = file_order(feed)
    # Lines are hash-partitioned on the product first: the per-file grouping and
    # every later per-product join or window reuse that partitioning.
    acc = accepted_rows(feed.repartition(col(KEY)), KEY, COMPARED, group=("feed_file",))
    # The file table has one row per delivered file (a local table); broadcasting it is safe.
    acc = acc.join(F.broadcast(files), "feed_file")
    return acc, files


def catalog_latest_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, its values in the latest file where it was accepted."""
    feed = read_table(spark, data_dir, FEED)
    acc = accepted_rows(feed.repartition(col(KEY)), KEY, COMPARED, group=("feed_file",), keep_conflicts=False, carry=("snapshot_ts",))
    latest = acc.groupBy(col(KEY)).agg(
        F.max_by(F.struct("feed_file", "snapshot_ts", *[col(c) for c in COMPARED]), F.col("snapshot_ts")).alias("v")
    )
    return latest.select(col(KEY), "v.feed_file", "v.snapshot_ts", *[F.col("v").getField(c).alias(c) for c in COMPARED])


def _consecutive(feed: DataFrame) -> DataFrame:
    """Each file after the first paired with its predecessor, per product:
    ``_cur``/``_prev`` hold (conflict flag, values) or NULL when absent.

    ``lag``/``lead`` over a product's files (already partitioned by product)
    find the neighbouring file, so no self-join or extra shuffle is needed; a
    product missing from the next file yields a pair with ``_cur`` NULL.
    """
    acc, files = _appearances(feed)
    n = files.count()
    state = F.struct(F.col("_conflict").alias("conflict"), *[col(c) for c in COMPARED])
    w = Window.partitionBy(col(KEY)).orderBy("file_seq")
    rows = acc.select(col(KEY), F.col("file_seq"), state.alias("_state")).select(
        col(KEY),
        "file_seq",
        "_state",
        F.lag("file_seq").over(w).alias("_prev_seq"),
        F.lag("_state").over(w).alias("_prev_state"),
        F.lead("file_seq").over(w).alias("_next_seq"),
    )
    seq = F.col("file_seq")
    pair_type = rows.select(F.struct(F.lit(0).alias("file_seq"), F.col("_state").alias("_cur"), F.col("_state").alias("_prev")).alias("p")).schema["p"].dataType
    here = F.when(
        seq >= 2,
        F.struct(
            seq.alias("file_seq"),
            F.col("_state").alias("_cur"),
            F.when(F.col("_prev_seq") == seq - 1, F.col("_prev_state")).alias("_prev"),
        ),
    )
    gone = F.when(
        (F.coalesce(F.col("_next_seq"), F.lit(n + 1)) != seq + 1) & (seq + 1 <= F.lit(n)),
        F.struct((seq + 1).alias("file_seq"), F.lit(None).cast(pair_type["_cur"].dataType).alias("_cur"), F.col("_state").alias("_prev")),
    )
    pairs = rows.select(col(KEY), F.explode(F.filter(F.array(here, gone), lambda x: x.isNotNull())).alias("p")).select(
        col(KEY), "p.file_seq", "p._cur", "p._prev"
    )
    # The file table has one row per delivered file (a local table); broadcasting it is safe.
    return pairs.join(F.broadcast(files.select("file_seq", "feed_file")), "file_seq")


def _distinct(prefix_old: str, prefix_new: str):
    """Some supplier column is distinct between two value structs (NULL equals NULL)."""
    return any_true([~F.col(prefix_old).getField(c).eqNullSafe(F.col(prefix_new).getField(c)) for c in COMPARED])


def snapshot_pair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each file changed against its predecessor, key by key."""
    pairs = _consecutive(read_table(spark, data_dir, FEED))
    cur, prev = F.col("_cur"), F.col("_prev")
    clean = ~F.coalesce(cur.getField("conflict"), F.lit(False)) & ~F.coalesce(prev.getField("conflict"), F.lit(False))
    action = (
        F.when(prev.isNull(), F.lit("insert"))
        .when(cur.isNull(), F.lit("delete"))
        .when(_distinct("_prev", "_cur"), F.lit("update"))
    )
    return pairs.where(clean).select("feed_file", col(KEY), action.alias("action")).where(F.col("action").isNotNull())


def supplier_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per later file and supplier: products present in both files, how many
    changed, and the share."""
    pairs = _consecutive(read_table(spark, data_dir, FEED))
    cur, prev = F.col("_cur"), F.col("_prev")
    both = pairs.where(
        cur.isNotNull() & prev.isNotNull() & ~cur.getField("conflict") & ~prev.getField("conflict")
    )
    return (
        both.groupBy("feed_file", cur.getField("supplier_code").alias("supplier_code"))
        .agg(F.count(F.lit(1)).alias("present"), F.count_if(_distinct("_prev", "_cur")).alias("changed"))
        .withColumn("rate", (F.col("changed") / F.col("present")).cast("double"))
    )


# --- replay -------------------------------------------------------------------


def replay_events(catalog: DataFrame, feed: DataFrame, with_files: bool = False):
    """Events of applying every file in snapshot order to ``catalog``, with the
    file of each event and the audit and derived columns after it."""
    acc, files = _appearances(feed)
    n = files.count()
    events = snapshot_events(catalog, acc, n, KEY, COMPARED, carry=("created", "modified", "price_band"))
    out = with_audit(events, KEY, files, computed={"price_band": lambda after: price_band(after("unit_price"))})
    return (out, files) if with_files else out


def _state_rows(events: DataFrame) -> DataFrame:
    return final_state(events, KEY).select(
        col(KEY), *[F.col("after").getField(c).alias(c) for c in COMPARED], "price_band", "created", "modified"
    )


def catalog_replay_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after applying every file in snapshot order (set-based)."""
    catalog = read_table(spark, data_dir, CATALOG)
    feed = read_table(spark, data_dir, FEED)
    return _state_rows(replay_events(catalog, feed))


def catalog_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The catalog as it stood at ``as_of``: every file with a snapshot at or
    before that moment applied in order."""
    catalog = read_table(spark, data_dir, CATALOG)
    feed = read_table(spark, data_dir, FEED).where(F.col("snapshot_ts") <= ntz(as_of))
    return _state_rows(replay_events(catalog, feed)).select(*[col(c) for c in CATALOG_COLUMNS])


def replay_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file in snapshot order: inserts, updates, deletes, no-ops, conflicts."""
    catalog = read_table(spark, data_dir, CATALOG)
    feed = read_table(spark, data_dir, FEED)
    events, files = replay_events(catalog, feed, with_files=True)
    counts = events.where(F.col("seq") > 0).groupBy("seq").agg(
        *[F.count_if(F.col("action") == a).alias(name) for a, name in
          (("insert", "inserts"), ("update", "updates"), ("delete", "deletes"), ("noop", "noops"), ("conflict", "conflicts"))]
    )
    out = F.broadcast(files).join(counts, files["file_seq"] == counts["seq"], "left")
    return out.select(
        "feed_file", "snapshot_ts",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserts", "updates", "deletes", "noops", "conflicts")],
    )


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the replay whose unit price really changes."""
    catalog = read_table(spark, data_dir, CATALOG)
    feed = read_table(spark, data_dir, FEED)
    events = replay_events(catalog, feed)
    old, new = F.col("before").getField("unit_price"), F.col("after").getField("unit_price")
    return events.where((F.col("action") == "update") & ~old.eqNullSafe(new)).select(
        col(KEY), "feed_file", "snapshot_ts", old.alias("old_price"), new.alias("new_price")
    )


def product_versions(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per product version: its span, the file that wrote it and its values.

    A version starts with the stored row (``valid_from`` and ``feed_file`` NULL), an insert or an
    update, and ends at the next update or delete; no-ops and conflicts do not
    start versions.
    """
    events = replay_events(catalog, feed).where(F.col("action").isin("stored", "insert", "update", "delete"))
    w = Window.partitionBy(col(KEY)).orderBy("seq")
    versions = events.withColumn("valid_to", F.lead("snapshot_ts").over(w)).where(F.col("action") != "delete")
    return versions.select(
        col(KEY),
        F.col("snapshot_ts").alias("valid_from"),
        "valid_to",
        "feed_file",
        *[F.col("after").getField(c).alias(c) for c in COMPARED],
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every product with the span during which it was current."""
    return product_versions(read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, FEED)).drop("feed_file")


def catalog_version_at_key(spark: SparkSession, data_dir: str, at: str = AS_OF_DEFAULT) -> DataFrame:
    """For each product the version that was current at ``at``, with its whole span and
    the file that wrote it. Products that were not in the catalog then are absent."""
    versions = product_versions(read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, FEED))
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= ntz(at))
    return versions.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > ntz(at))))


def last_file_undo(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """What takes back the newest file after all files were applied to ``catalog``.

    One row per product the file changed: ``insert`` and ``update`` carry the row as it stood
    before the file, ``delete`` the row that the file had added.
    """
    events, files = replay_events(catalog, feed, with_files=True)
    w = Window.partitionBy(col(KEY)).orderBy("seq")
    # An update derives the band anew; the one before it may have been stale.
    events = events.withColumn("_band", F.lag("price_band").over(w))
    newest = files.agg(F.max("file_seq").cast("int").alias("_newest"))
    undone = events.join(F.broadcast(newest), F.col("seq") == F.col("_newest"))
    update = F.col("action") == "update"
    values = F.when(update, F.col("before")).otherwise(F.col("after"))
    reverse = F.when(update, "update").when(F.col("action") == "insert", "delete").when(F.col("action") == "delete", "insert")
    return undone.select(
        col(KEY), reverse.alias("action"), *[values.getField(c).alias(c) for c in COMPARED],
        F.when(update, F.col("_band")).otherwise(F.col("price_band")).alias("price_band"), "created", "modified",
    ).where(F.col("action").isNotNull())


def catalog_undo_last_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to restore or remove so that the newest supplier file never happened."""
    return last_file_undo(read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, FEED))


def undo_in_table(spark: SparkSession, path: str, undo: DataFrame, partition_col: str = "category") -> None:
    """Write ``undo`` (see :func:`last_file_undo`) to the catalog table at ``path``.

    Only partitions with a row to restore or remove are written; a second run finds none."""
    from tidesync.operators.changes import delete_rows, merge
    from tidesync.sources.sink import change_table
    from tidesync.spec import TableSpec

    exact = TableSpec(keys=(KEY,), preserved=())
    restored = undo.where("action != 'delete'").drop("action")
    change_table(spark, path, partition_col, lambda stored: merge(stored, restored, exact, old_values=(partition_col,)))
    change_table(spark, path, partition_col, lambda stored: delete_rows(stored, exact, keys=undo.where("action = 'delete'")))


def replay_files(
    spark: SparkSession,
    catalog: DataFrame,
    feed: DataFrame,
    out_dir: str,
    partition_col: str = "category",
) -> DataFrame:
    """Apply the files one at a time in snapshot order, as a scheduled sync would.

    The catalog table lives in ``{out_dir}/catalog`` partitioned by
    ``partition_col``; after each file only the partitions holding a real change
    are rewritten. The change feed of each file goes to
    ``{out_dir}/changes/feed_file=<file>`` (overwritten as a whole, so a re-run
    of a step is harmless). Each step reads the table written by the previous
    one, so lineage never grows across files.
    """
    from tidesync.operators.changes import change_feed
    from tidesync.plans.catalog import sync_result
    from tidesync.sources.sink import Output, open_table, write_changed, write_table

    table = f"{out_dir.rstrip('/')}/catalog"
    changes_dir = f"{out_dir.rstrip('/')}/changes"
    # One row per delivered file: a short list, fine to bring to the driver.
    names = [r["feed_file"] for r in file_order(feed).orderBy("file_seq").select("feed_file").collect()]
    write_table(catalog.select(*[col(c) for c in CATALOG_COLUMNS]), table, partition_col)
    for name in names:
        current = open_table(spark, table).select(*[col(c) for c in CATALOG_COLUMNS])
        result = sync_result(current, snapshot_lines(feed, file=name), old_values=(partition_col,))

        def changes(touched: DataFrame, name=name) -> DataFrame:
            return change_feed(touched).drop(f"_old_{partition_col}").withColumn("feed_file", F.lit(name))

        write_changed(spark, table, result, partition_col, old_partition_col=f"_old_{partition_col}", also=[Output(changes_dir, "feed_file", changes)])
    return open_table(spark, table).select(*[col(c) for c in CATALOG_COLUMNS])


def catalog_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after applying every supplier file in snapshot order, one file
    at a time, writing the catalog and a change feed after each file (in a fresh
    folder under the cluster's checkpoint location)."""
    from tidesync.sources.sink import scratch_path

    catalog = read_table(spark, data_dir, CATALOG)
    feed = read_table(spark, data_dir, FEED)
    return replay_files(spark, catalog, feed, scratch_path(spark, "replay"))
