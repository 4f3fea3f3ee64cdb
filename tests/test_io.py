"""Writing only what changed, and CSV that round-trips exactly."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import change_feed, sync_snapshot
from tidesync.sources.csv import read_csv, write_csv
from tidesync.sources.feed import load_feed_csv
from tidesync.sources import sink
from tidesync.sources.sink import open_table, read_stored, write_changed, write_table
from tidesync.spec import TableSpec


def _files(path):
    return {p: sorted((os.path.basename(f), os.path.getmtime(f)) for f in glob.glob(p + "/*.parquet")) for p in glob.glob(path + "/_part=*")}


def test_only_partitions_with_real_changes_are_rewritten(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    schema = "k int, part string, v string"
    write_table(spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z"), (4, "c", "w"), (5, None, "n"), (6, "d", "q")], schema), path, "part")
    before = _files(path)
    source = spark.createDataFrame([(1, "a", "X"), (2, "a", "y"), (3, "b", "z"), (5, None, "n"), (6, "b", "q"), (7, "e", "new")], schema)
    spec = TableSpec(keys=("k",), preserved=())
    result = sync_snapshot(read_stored(spark, path), source, spec, old_values=("part",))
    done = write_changed(spark, path, result, "part", old_partition_col="_old_part")
    assert done["rewritten"] == ["a", "b", "e"] and sorted(done["emptied"]) == ["c", "d"]
    after = _files(path)
    assert after[path + "/_part=n"] == before[path + "/_part=n"]
    assert not after.get(path + "/_part=vc") and not after.get(path + "/_part=vd")
    assert rows(read_stored(spark, path).select("k", "part", "v")) == rows(source)
    # The same snapshot again: nothing to change, no file written.
    result = sync_snapshot(read_stored(spark, path), source, spec, old_values=("part",))
    assert write_changed(spark, path, result, "part", old_partition_col="_old_part")["rewritten"] == []
    assert _files(path) == after
    assert change_feed(sync_snapshot(read_stored(spark, path), source, spec)).count() == 0


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up values chosen to break naive CSV handling.
    data = [
        (1, None, "", Decimal("1.50"), dt.datetime(2026, 1, 1, 0, 0, 0, 123456)),
        (2, "  padded  ", "\\t tab", Decimal("0.00"), None),
        (3, 'quote " and, comma', "line\nbreak\r\nand more", None, dt.datetime(2026, 1, 2)),
        (5, "\\N", "\\\\N", None, None),
        (4, "Zürich São Tomé 東京", "''", Decimal("9999999999.99"), dt.datetime(1999, 12, 31, 23, 59, 59, 1)),
    ]
    schema = "id long, a string, b string, price decimal(12,2), ts timestamp_ntz"
    df = spark.createDataFrame(data, schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert sorted(map(tuple, load_feed_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_a_large_file_without_line_breaks_is_split_over_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    df = spark.range(20_000).select("id", F.concat(F.lit(" é, "), "id").alias("name"))
    write_csv(df.coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split, whole = (load_feed_csv(spark, path, df.schema, line_breaks=breaks) for breaks in (False, True))
        assert split.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        assert split.exceptAll(df).isEmpty() and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_odd_partition_values_survive_repeated_runs(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    schema, spec = "k int, part string, v int", TableSpec(keys=("k",), preserved=())
    write_table(spark.createDataFrame([], schema), path, "part")
    wanted = spark.createDataFrame([(1, "", 1), (2, None, 1), (3, " a ", 1), (4, "007", 1), (5, "010", 1), (6, "n", 1), (7, "it's \\ =", 1)], schema)
    for turn in range(3):
        result = sync_snapshot(open_table(spark, path), wanted, spec, old_values=("part",))
        done = write_changed(spark, path, result, "part", old_partition_col="_old_part")
        assert bool(done["rewritten"]) == (turn == 0)
        assert rows(read_stored(spark, path)) == rows(wanted)


@pytest.mark.parametrize("stop", ["_finish", "_save", "_empty_partition", "_note"])
def test_a_write_that_was_cut_short_is_finished(spark, monkeypatch, stop):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    schema, spec = "k int, part string", TableSpec(keys=("k",), preserved=())
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, "part")
    wanted = spark.createDataFrame([(1, "b"), (2, "b")], schema)

    def sync():
        result = sync_snapshot(open_table(spark, path), wanted, spec, old_values=("part",))
        write_changed(spark, path, result, "part", old_partition_col="_old_part")

    real = getattr(sink, stop)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        # The last journal entry, not the first, is the one to lose.
        def cut(*args):
            if stop != "_note" or args[-1]:
                raise KeyboardInterrupt
            real(*args)

        patch.setattr(sink, stop, cut)
        sync()
    sync()
    assert rows(read_stored(spark, path)) == rows(wanted)


def test_a_stop_before_any_write_loses_no_output(spark, small_dir, monkeypatch):
    """The scheduled sync is stopped before each of its writes in turn; the next run leaves the
    table, the change feed and the quarantine as if nothing had happened."""
    from pyspark.sql import DataFrameWriter

    from tidesync.plans import catalog as cat
    from tidesync.sources.tables import read_table

    stored = read_table(spark, small_dir, "product_catalog").where("product_id % 8 = 0")
    # The only product of its color leaves, and with it a partition.
    stored = stored.union(stored.limit(1).withColumns({"product_id": F.lit(-8).cast("bigint"), "color": F.lit("no other")})).persist()
    feed = read_table(spark, small_dir, "catalog_feed").where("product_id IS NULL OR product_id % 8 = 0").persist()
    left = []

    def stop_before(number):
        """Whether the sync was stopped before that write; then it runs again."""
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        write_table(stored, root + "/t", "color")

        def run():
            cat.sync_newest_snapshot(spark, root + "/t", feed, root + "/out", "color")

        writes = iter(range(number))

        def counted(real):
            def write(*args, **more):
                if next(writes, None) is None:
                    raise KeyboardInterrupt
                return real(*args, **more)

            return write

        stopped = False
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", counted(DataFrameWriter.parquet))
            patch.setattr(sink, "_write_text", counted(sink._write_text))
            patch.setattr(sink, "_empty_partition", counted(sink._empty_partition))
            try:
                run()
            except KeyboardInterrupt:
                stopped = True
        run()
        outputs = [rows(read_stored(spark, root + "/t")), *[rows(spark.read.parquet(f"{root}/out/{name}")) for name in ("changes", "quarantine")]]
        assert all(outputs) and sink._read_text(spark, root + "/t/_journal") == ""
        left.append(outputs)
        return stopped

    number = 0
    while stop_before(number):
        number += 1
    assert number > 8 and all(outputs == left[-1] for outputs in left)


def test_scheduled_sync_writes_changes_once(spark, small_dir):
    from tidesync.operators.changes import next_state
    from tidesync.plans import catalog as cat
    from tidesync.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = root + "/catalog"
    stored = read_table(spark, small_dir, "product_catalog")
    feed = read_table(spark, small_dir, "catalog_feed")
    write_table(stored, table, "category")
    first = cat.sync_newest_snapshot(spark, table, feed, root + "/out")
    assert first["rewritten"]
    expected = next_state(cat.sync_result(stored, cat.snapshot_lines(feed))).select(*cat.CATALOG_COLUMNS)
    assert rows(read_stored(spark, table).select(*cat.CATALOG_COLUMNS)) == rows(expected)
    changes = spark.read.parquet(root + "/out/changes").drop("feed_file")
    assert rows(changes.select("product_id", "action")) == rows(cat.catalog_feed_sync(spark, small_dir).select("product_id", "action"))
    from tidesync.plans.feed_history import feed_quarantine

    quarantined = spark.read.parquet(root + "/out/quarantine").select("line_no", "product_id", "reason")
    of_file = feed_quarantine(spark, small_dir).where(f"feed_file = '{first['feed_file']}'")
    assert rows(quarantined) == rows(of_file.select("line_no", "product_id", "reason"))
    files_before = {f: os.path.getmtime(f) for f in glob.glob(table + "/*/*.parquet")}
    second = cat.sync_newest_snapshot(spark, table, feed, root + "/out")
    assert second["rewritten"] == [] and second["emptied"] == []
    assert {f: os.path.getmtime(f) for f in glob.glob(table + "/*/*.parquet")} == files_before


def test_catalog_stream_reads_supplier_csv_files(spark, small_dir):
    """Two supplier files land as CSV; the stream applies them in arrival order."""
    import time

    from tidesync.plans import catalog as cat
    from tidesync.operators.changes import next_state
    from tidesync.sources.tables import read_table
    from tidesync.streaming.catalog import sync_stream

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_table(spark, small_dir, "catalog_feed")
    stored = read_table(spark, small_dir, "product_catalog")
    names = [r["feed_file"] for r in feed.groupBy("feed_file").agg(F.max("snapshot_ts").alias("s")).orderBy("s").collect()][:2]
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for i, name in enumerate(names):
        out = os.path.join(root, f"csv-{i}")
        write_csv(feed.where(F.col("feed_file") == name).coalesce(1), out)
        (src,) = glob.glob(os.path.join(out, "*.csv"))
        dst = os.path.join(landing, f"{i:03d}.csv")
        os.replace(src, dst)
        stamp = time.time() - 100 + i * 10
        os.utime(dst, (stamp, stamp))
    got = sync_stream(spark, landing, os.path.join(root, "t"), os.path.join(root, "ck"), feed.schema, stored, file_format="csv")
    state = stored.select(*cat.CATALOG_COLUMNS)
    for name in names:
        state = next_state(cat.sync_result(state, cat.snapshot_lines(feed, file=name))).select(*cat.CATALOG_COLUMNS)
    assert rows(got) == rows(state)


def test_scheduled_sync_refuses_an_empty_snapshot(spark, small_dir):
    from tidesync.plans import catalog as cat
    from tidesync.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(read_table(spark, small_dir, "product_catalog"), root + "/catalog", "category")
    feed = read_table(spark, small_dir, "catalog_feed")
    with pytest.raises(ValueError):
        cat.sync_newest_snapshot(spark, root + "/catalog", feed.limit(0), root + "/out")
    only_null_keys = feed.where("product_id IS NULL")
    if only_null_keys.count():
        with pytest.raises(ValueError):
            cat.sync_newest_snapshot(spark, root + "/catalog", only_null_keys, root + "/out")


def test_lines_of_a_snapshot_in_one_file_are_shared_out_over_tasks(spark, monkeypatch):
    from tidesync.plans.catalog import CATALOG_COLUMNS
    from tidesync.sources.sink import scratch_path
    from tidesync.streaming import catalog as stream

    texts = [f"'{c}' as {c}" for c in ("supplier_code", "sku", "name", "description", "category", "color")]
    products = spark.range(40).selectExpr("id as product_id", *texts, "cast(id as decimal(12,2)) as unit_price", "1 as size")
    times = [f"timestamp_ntz'2026-01-01 00:00:00' as {c}" for c in ("created", "modified")]
    stored = products.selectExpr("*", "'low' as price_band", *times).where("product_id < 30").select(*CATALOG_COLUMNS)
    feed = products.selectExpr("*", "'a.csv' as feed_file", "timestamp_ntz'2026-01-02 00:00:00' as snapshot_ts")
    root, seen, sync_result = scratch_path(spark, "one-file"), [], stream.sync_result
    feed.coalesce(1).write.parquet(f"{root}/landing")

    def watched(current, lines, **more):
        seen.append(lines.rdd.getNumPartitions())
        return sync_result(current, lines, **more)

    monkeypatch.setattr(stream, "sync_result", watched)
    got = stream.sync_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", feed.schema, stored)
    assert got.count() == 40
    assert seen == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
