"""Turn a raw corpus into shuffled, sharded training data.

Each stage takes the documents that the one before kept. Stages are written as Parquet in the
shared checkpoint folder, so a lost executor never costs more than the stage at hand. Columns that
no stage reads come out as they went in, whatever their names; only ``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.decontaminate import find_contamination
from tidesync.llm.mixing import mix_sources, word_count
from tidesync.llm.near_duplicates import near_duplicates
from tidesync.llm.quality import score_quality, train_quality
from tidesync.llm.shards import shard_rows
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.sink import scratch_path
from tidesync.sources.tables import read_table

SHARDS = 24


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the columns ``used`` and all others within ``_others``, where the columns that an
    operator adds cannot meet them; and the expressions that restore the columns of ``docs``."""
    others = F.struct(F.lit(True).alias("_row"), *[col(c) for c in docs.columns if c not in used]).alias("_others")
    restored = [col(c) if c in used else F.col("_others").getField(c).alias(c) for c in docs.columns]
    return docs.select(*[col(c) for c in used], others), restored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than bad."""
    rows, restored = set_aside(docs, "text")
    scored = score_quality(rows, "text", train_quality(docs, "doc_id", "text"))
    return scored.where(F.col("quality") >= 0.5).select(*restored)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number in ``_row`` that no other row has, whatever the ids; stored, so that it stays."""
    return reliable_checkpoint(docs.withColumn("_row", F.monotonically_increasing_id()))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id, and one row of it.

    A document without an id stays only if no other of its group has one."""
    rows = number_rows(docs)
    groups = near_duplicates(rows, "_row", "text").join(rows.select("_row", "doc_id"), "_row")
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*[col(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item, each row judged by its own text."""
    rows = number_rows(docs)
    found = find_contamination(rows, "_row", "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    return rows.join(found.where("n_hit > 0").select("_row"), "_row", "left_anti").select(*[col(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; the last one of a source comes whole.

    A document without words adds nothing to a mix and leaves it. ``_copy`` numbers the copies of each row."""
    rows, restored = set_aside(docs, "doc_id", "text", "source")
    mixed = mix_sources(rows.withColumn("_words", word_count("text")), "source", F.col("_words"), "doc_id")
    return mixed.select(*restored, F.posexplode("copies").alias("_copy", "_shard")).drop("_shard")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its place there.

    Copies of a document, and different ones with the same id or none, are placed independently."""
    rows = docs.withColumn("_text", F.xxhash64("text"))
    return shard_rows(rows, SHARDS, ["doc_id", "_text", "_copy"]).drop("_text", "_copy")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
