"""Whole-sequence jobs checked against plain, step-by-step versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.plans import catalog, feed_history
from tidesync.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_file_by_file_replay_equals_set_based_replay(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    iterative = feed_history.catalog_feed_replay(spark, sf)
    set_based = feed_history.catalog_replay_state(spark, sf).select(*catalog.CATALOG_COLUMNS)
    assert rows(iterative) == rows(set_based)


def test_as_of_after_the_last_file_is_the_final_state(spark, small_dir):
    final = feed_history.catalog_replay_state(spark, small_dir).select(*catalog.CATALOG_COLUMNS)
    assert rows(feed_history.catalog_as_of(spark, small_dir, "2100-01-01 00:00:00")) == rows(final)
    # Before the first file nothing is applied.
    assert rows(feed_history.catalog_as_of(spark, small_dir, "2000-01-01 00:00:00")) == rows(read_table(spark, small_dir, "product_catalog"))


def test_replay_counts_agree_with_history_and_price_log(spark, small_dir):
    counts = {r["feed_file"]: r for r in feed_history.replay_change_counts(spark, small_dir).collect()}
    history = feed_history.catalog_history(spark, small_dir)
    # Every insert or update starts exactly one version.
    started = history.where(F.col("valid_from").isNotNull()).count()
    assert started == sum(r["inserts"] + r["updates"] for r in counts.values())
    prices = feed_history.price_change_log(spark, small_dir)
    per_file = {r["feed_file"]: r["count"] for r in prices.groupBy("feed_file").count().collect()}
    assert all(per_file.get(f, 0) <= r["updates"] for f, r in counts.items())


def _pandas(path):
    df = pd.read_parquet(path)
    return df.astype(object).where(df.notna(), None)


def test_fingerprints_find_exactly_the_changed_products(spark, small_dir):
    exact = {r["product_id"] for r in catalog.changed_rows(spark, small_dir).collect()}
    found = {r["product_id"] for r in catalog.fingerprint_diff(spark, small_dir).collect()}
    assert found <= exact
    assert found == exact


def test_changed_share_estimate_is_within_tolerance(spark, small_dir):
    est = catalog.changed_share_estimate(spark, small_dir).first()
    matched = catalog.match_rows(spark, small_dir).count()
    changed = catalog.changed_rows(spark, small_dir).count()
    assert est["matched"] == matched
    assert abs(est["changed_share"] - changed / matched) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_analytics_equal_file_by_file_syncs(spark, data_root, folder):
    """Counts per file, price changes and version history equal what applying
    the files one by one with the single-file sync produces."""
    from tidesync.operators.changes import change_summary, next_state
    from tidesync.sources.feed import file_order

    sf = os.path.join(data_root, folder)
    catalog_df = read_table(spark, sf, "product_catalog")
    feed = read_table(spark, sf, "catalog_feed")
    files = [(r["feed_file"], r["snapshot_ts"]) for r in file_order(feed).orderBy("file_seq").collect()]
    state = catalog_df.select(*catalog.CATALOG_COLUMNS)
    schema = state.schema
    counts, prices, versions, open_versions = {}, [], [], {}
    for r in state.collect():
        open_versions[r["product_id"]] = (None, tuple(r[c] for c in catalog.COMPARED))
    for name, ts in files:
        before = {r["product_id"]: r for r in state.collect()}
        result = catalog.sync_result(state, catalog.snapshot_lines(feed, file=name)).cache()
        s = {r["action"]: r["rows"] for r in change_summary(result).collect()}
        counts[name] = (s["insert"], s["update"], s["delete"], s["noop"], s["conflict"])
        for r in result.where("action in ('insert', 'update', 'delete')").collect():
            pid = r["product_id"]
            if r["action"] in ("update", "delete"):
                start, vals = open_versions.pop(pid)
                versions.append((pid, start, ts, *vals))
            if r["action"] == "update" and before[pid]["unit_price"] != r["unit_price"]:
                prices.append((pid, name, ts, before[pid]["unit_price"], r["unit_price"]))
            if r["action"] in ("insert", "update"):
                open_versions[pid] = (ts, tuple(r[c] for c in catalog.COMPARED))
        state = spark.createDataFrame(next_state(result).select(*catalog.CATALOG_COLUMNS).collect(), schema)
        result.unpersist()
    versions += [(pid, start, None, *vals) for pid, (start, vals) in open_versions.items()]
    got_counts = {r["feed_file"]: tuple(r[c] for c in ("inserts", "updates", "deletes", "noops", "conflicts"))
                  for r in feed_history.replay_change_counts(spark, sf).collect()}
    assert got_counts == counts
    assert rows(feed_history.price_change_log(spark, sf)) == rows(prices)
    assert rows(feed_history.catalog_history(spark, sf)) == rows(versions)


def test_uppercase_summary_counts_rewrites_and_skips(spark, small_dir):
    from tidesync.plans import accounts

    summary = {r["action"]: r["rows"] for r in accounts.uppercase_summary(spark, small_dir).collect()}
    total = read_table(spark, small_dir, "customer_accounts").count()
    assert summary["update"] == accounts.account_state_uppercase(spark, small_dir).count()
    assert summary["update"] + summary["noop"] == total
