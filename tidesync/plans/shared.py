"""Jobs on the shared TPC-H-like tables that need no prepared input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.plans import keyed
from tidesync.sources.tables import read_table


def nation_key_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift nation keys of 20 and above up by one, classified per key: a vacated
    key is deleted, a new one inserted, a reused one updated or a no-op."""
    nation = read_table(spark, data_dir, "nation")
    out = keyed.key_shift(nation, ["n_nationkey"], {"n_nationkey": F.col("n_nationkey") + 1}, F.col("n_nationkey") >= 20)
    return out.select("n_nationkey", "action", "n_name", "n_regionkey")


def lineitem_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the intended key (l_orderkey, l_linenumber) held by several rows."""
    lineitem = read_table(spark, data_dir, "lineitem")
    return keyed.compound_key_duplicates(lineitem, ["l_orderkey", "l_linenumber"])
