"""Snapshots that arrive as many files: applied whole, once, and only when complete."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import next_state
from tidesync.plans import catalog as cat
from tidesync.sources.sink import scratch_path, write_table
from tidesync.sources.tables import read_table
from tidesync.streaming.snapshots import MANIFEST, snapshot_log, snapshot_stream


class Supplier:
    """Sends parts of snapshots and their manifests, and runs the stream."""

    def __init__(self, spark, folder):
        self.spark, self.root = spark, scratch_path(spark, "snapshots")
        self.stored = read_table(spark, folder, "product_catalog").where("product_id % 4 = 0").persist()
        self.feed = read_table(spark, folder, "catalog_feed").where("product_id % 4 = 0").withColumn("part", F.concat(F.lit("p="), F.col("line_no") % 3)).persist()
        self.names = [r["feed_file"] for r in self.feed.groupBy("feed_file").agg(F.max("snapshot_ts").alias("s")).orderBy("s").collect()]

    def lines(self, name):
        return self.feed.where(F.col("feed_file") == name)

    def send(self, name, *parts, lost=0):
        for part in parts:
            one = self.lines(name).where(F.col("part") == f"p={part}")
            one = one.orderBy("line_no").limit(one.count() - lost).coalesce(1)
            one.write.mode("append").partitionBy("feed_file", "part").parquet(f"{self.root}/landing/lines")

    def promise(self, name):
        counted = self.lines(name).groupBy("feed_file", "snapshot_ts", "received_at", "part").agg(F.count("*").alias("lines"))
        counted.select(*[c.split()[0] for c in MANIFEST.split(", ")]).write.mode("append").parquet(f"{self.root}/landing/manifests")

    def run(self):
        got = snapshot_stream(self.spark, f"{self.root}/landing", f"{self.root}/out", f"{self.root}/checkpoint", self.feed.drop("part").schema, self.stored)
        log = {r["feed_file"]: (r["status"], r["parts"], r["complete_parts"]) for r in snapshot_log(self.spark, f"{self.root}/out").collect()}
        return rows(got), log

    def after(self, *names):
        state = self.stored.select(*cat.CATALOG_COLUMNS)
        for name in names:
            state = next_state(cat.sync_result(state, self.lines(name))).select(*cat.CATALOG_COLUMNS)
        return rows(state)


def test_a_snapshot_is_applied_once_all_of_its_parts_are_complete(spark, small_dir):
    supplier = Supplier(spark, small_dir)
    a, b, c, *_ = supplier.names
    supplier.promise(a)
    supplier.send(a, 0, 1)
    supplier.send(a, 2, lost=1)
    assert supplier.run() == (supplier.after(), {a: ("incomplete", 3, 2)})
    supplier.send(a, 2)  # once more, in full: the torn file must not count beside it
    first = supplier.run()
    assert first == (supplier.after(a), {a: ("applied", 3, 3)}) and first[0] != supplier.after()

    # All lines of c come before its manifest, and b comes too late.
    supplier.send(c, 0, 1, 2)
    assert supplier.run() == first
    supplier.promise(c)
    second = supplier.run()
    assert second == (supplier.after(a, c), {a: ("applied", 3, 3), c: ("applied", 3, 3)})
    supplier.promise(b)
    supplier.send(b, 0, 1, 2)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{supplier.root}/out/catalog/*/*.parquet".removeprefix("file:"))}
    assert supplier.run() == (second[0], second[1] | {b: ("stale", 3, 3)})
    assert supplier.run() == (second[0], second[1] | {b: ("stale", 3, 3)})
    assert files == {f: os.path.getmtime(f) for f in glob.glob(f"{supplier.root}/out/catalog/*/*.parquet".removeprefix("file:"))}
    feeds = spark.read.parquet(f"{supplier.root}/out/changes")
    assert {r["feed_file"] for r in feeds.select("feed_file").distinct().collect()} == {a, c}


def test_a_stop_while_a_snapshot_is_written_is_made_good(spark, small_dir, monkeypatch):
    from tidesync.sources import sink

    supplier = Supplier(spark, small_dir)
    name = supplier.names[0]
    supplier.promise(name)
    supplier.send(name, 0, 1, 2)
    real, written = sink._save, []

    def stop(df, path, *more):
        if len(written) == 2:  # the table and the rejected lines are there, the change feed and the log are not
            raise OSError("stopped by the test")
        written.append(path)
        real(df, path, *more)

    sink.write_table(supplier.stored.select(*cat.CATALOG_COLUMNS), f"{supplier.root}/out/catalog", "category")
    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(sink, "_save", stop)
        supplier.run()
    assert len(written) == 2 and snapshot_log(spark, f"{supplier.root}/out").isEmpty()
    assert supplier.run() == (supplier.after(name), {name: ("applied", 3, 3)})
    assert not spark.read.parquet(f"{supplier.root}/out/changes").isEmpty()


def test_a_snapshot_is_compared_with_the_catalog_once(spark, monkeypatch):
    columns = ", ".join(f"'{c}' as {c}" for c in ("supplier_code", "sku", "name", "description", "category", "color"))
    time = "timestamp_ntz'2026-01-01 00:00:00'"
    lines = spark.sql(f"select 1 as product_id, {columns}, 1.50 as unit_price, 1 as size, 'a.csv' as feed_file, 2 as line_no, {time} as snapshot_ts")
    stored = lines.selectExpr("*", "'low' as price_band", f"{time} as created", f"{time} as modified").select(*cat.CATALOG_COLUMNS)
    path, kept = scratch_path(spark, "compared-once"), []
    write_table(stored, f"{path}/catalog", "category")
    monkeypatch.setattr(cat, "write_changed", lambda spark, path, result, *_, **__: kept.append(result.is_cached))
    cat.apply_snapshot(spark, f"{path}/catalog", lines, "a.csv", path)
    assert kept == [True]
