"""A supplier file that gains, loses and widens columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tidesync.operators.changes import change_feed, next_state
from tidesync.plans import catalog
from tidesync.sources.sink import read_stored, scratch_path, widen_stored, write_table


@pytest.mark.parametrize("layout", [{}, {"join_by": ["product_id"]}], ids=["plain", "buckets"])
def test_the_stored_catalog_follows_a_new_format(spark, small_dir, layout):
    stored, feed = catalog.load(spark, small_dir)
    lines = catalog.snapshot_lines(feed).drop("color").withColumn("size", F.col("size").cast("bigint"))
    lines = lines.withColumn("weight", F.when(F.col("product_id") % 50 == 0, F.lit(1.5)))
    columns = [c for c in catalog.COMPARED if c != "color"] + ["weight"]
    path, out = scratch_path(spark, "format"), scratch_path(spark, "out")
    write_table(stored, path, "category", **layout)
    result = catalog.new_format_result(stored, lines, columns)
    want, feed_rows = rows(next_state(result)), change_feed(result).count()
    assert catalog.sync_new_format(spark, path, lines, columns, "new", out)["rewritten"]
    now = read_stored(spark, path)
    assert now.columns == [*stored.columns, "weight"] and now.schema["size"].dataType.simpleString() == "bigint"
    assert rows(now) == want
    kept = now.join(stored, "product_id").where(~now["color"].eqNullSafe(stored["color"]))
    assert kept.count() == 0 and now.where("weight IS NOT NULL").count() > 0
    for _ in range(2):
        assert spark.read.parquet(f"{out}/changes").count() == feed_rows
        assert catalog.sync_new_format(spark, path, lines, columns, "new", out) == {"rewritten": [], "emptied": []}
    with pytest.raises(ValueError, match="missing"):
        widen_stored(spark, path, stored.schema)
