"""Stages of the corpus pipeline on rows with missing and repeated ids.

All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidesync.llm import shards
from tidesync.llm.hash_filter import size_filter

SCHEMA = "doc_id bigint, text string, source string"


def words(name, count=40):
    return " ".join(f"{name}{k}" for k in range(count))


def test_one_copy_stays_whatever_the_ids(spark):
    rows = [(None, words("a")), (None, words("a") + " end"), (5, words("a")), (3, words("a")), (3, words("a"))]
    rows += [(None, words("b")), (None, words("b")), (7, words("c")), (7, words("d")), (None, None)]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], SCHEMA).repartition(3)
    got = corpus_pipeline.keep_one_copy(spark, docs, "")
    want = [(3, words("a")), (None, words("b")), (7, words("c")), (7, words("d")), (None, None)]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)


def test_contaminated_rows_go_whatever_the_ids(spark, tmp_path):
    spark.createDataFrame([("i", words("q", 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, words("q")), (None, words("a")), (1, words("q")), (1, words("b")), (2, words("c")), (2, words("c"))]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], SCHEMA).repartition(3)
    got = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    want = [(None, words("a")), (1, words("b")), (2, words("c")), (2, words("c"))]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)


def test_copies_are_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "LEAST_CELLS", 2)  # large cells, as in a large table
    rows = [(k if k % 5 else None, words(f"w{k}x", 20), "abc"[k % 3]) for k in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.shard(spark, corpus_pipeline.mix(spark, docs, ""), "")
    assert got.columns == [*docs.columns, "shard", "slot"]
    places = defaultdict(list)
    for r in got.collect():
        places[r["text"]].append(r["shard"])
    together = [len(set(p)) == 1 for p in places.values() if len(p) == 2]
    assert len(together) > 200 and sum(together) < 0.12 * len(together)


def test_columns_that_operators_also_add_keep_their_values(spark, tmp_path):
    spark.createDataFrame([("i", words("q", 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, " ".join(f"the town of n{k}x{j} is old." for j in range(20)), "ab"[k % 2]) for k in range(40)]
    extra = {"quality": F.concat(F.lit("q"), "doc_id"), "size": -F.col("doc_id"), "taken": F.lit("t"), "copies": F.lit("c"), "a.b": F.lit(1)}
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(extra)
    for _, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert [c for c in docs.columns if c != "_copy"] == before.columns
    got = docs.collect()
    assert got and all((r["quality"], r["size"], r["taken"], r["copies"], r["a.b"]) == (f"q{r['doc_id']}", -r["doc_id"], "t", "c", 1) for r in got)


def test_a_filter_keeps_its_members_and_few_others(spark):
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 60_000)
    members, others = hashes[:20_000], hashes[20_000:]
    found = size_filter(spark.createDataFrame([(int(h),) for h in members], "h bigint"), "h")
    assert found.may_hold(members.view(np.uint64)).all()
    assert found.may_hold(others.view(np.uint64)).mean() < 0.03
    assert not size_filter(spark.range(0), "id").may_hold(others.view(np.uint64)).any()
