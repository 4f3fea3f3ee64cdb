"""Plan checks: the shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import re

import pytest

from tidesync.plans import catalog, feed_history, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_sync_pushes_the_file_filter_and_shuffles_each_side_once(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(catalog.catalog_feed_sync(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(feed_file,", plan)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "SortMergeJoin" in plan


def test_consecutive_file_diff_needs_one_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feed_history.snapshot_pair_diff(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(stock.stock_late_moves(spark, small_dir))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "move_id" in read and "reason" not in read and "unit_cost" not in read
