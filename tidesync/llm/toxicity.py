"""Toxicity scores from character n-grams.

A linear classifier whose features are scaled by naive Bayes log-count ratios: how much
more often an n-gram stands in toxic than in clean texts. It learns from labelled texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.linear import fit_logistic, logistic
from tidesync.llm.words import LOWER, hash_spans, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

SIZES = (4, 5)
BITS = 20


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: start of every n-gram of characters within one text, and its feature."""
    data = LOWER[data]
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    text = np.searchsorted(offsets, chars, "right")
    for n in SIZES:
        if len(chars) > n:
            start, end = chars[:-n], chars[n:]
            inside = text[:-n] == text[n - 1 : -1]
            start, end = start[inside], end[inside]
            yield start, (hash_spans(data, start, end) >> np.uint64(64 - BITS)).astype(np.int64)


def _present(column: pa.Array, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the distinct features that ``wanted`` holds."""
    for _, data, offsets in pieces(column):
        codes = [np.zeros(0, np.int64)]
        for start, feature in _grams(data, offsets):
            use = wanted[feature]
            codes.append((np.searchsorted(offsets, start[use], "right") - 1 << BITS) | feature[use])
        found = np.unique(np.concatenate(codes))
        bounds = np.searchsorted(found, np.arange(len(offsets)) << BITS)
        for k in range(len(offsets) - 1):
            yield found[bounds[k] : bounds[k + 1]] & ((1 << BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each hashed n-gram; most are 0."""

    weights: np.ndarray
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        wanted = self.weights != 0
        return logistic(np.array([self.weights[f].sum() for f in _present(column, wanted)], float) + self.intercept)


def train_toxicity(texts: DataFrame, text: str, label: str, *, penalty: float = 1e-4, least: float = 4.0) -> ToxicityModel:
    """Fit on ``texts`` (a bounded sample: each text's features reach the driver).

    N-grams whose share differs between the classes by under ``least`` standard errors get
    no weight. Rows with a NULL label are left out. With one class only, every text gets that
    class's share.
    """
    rows = reliable_checkpoint(texts.select(F.coalesce(col(text), F.lit("")).alias("t"), col(label).cast("int").alias("y")).dropna())
    size = 1 << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, every = np.zeros((2, size), np.int64), np.ones(size, bool)
        for batch in batches:
            for features, y in zip(_present(batch.column(0), every), batch.column(1).to_pylist(), strict=True):
                sums[y, features] += 1
        used = np.flatnonzero(sums.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], ["f", "clean", "toxic"])

    totals = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1)
        return ToxicityModel(np.zeros(size), float(np.log(share / (1 - share))))
    counts = rows.mapInArrow(count, "f bigint, clean bigint, toxic bigint").groupBy("f").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    share = (F.col("c") + F.col("t")) / (clean + toxic)
    error = F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic)) + 1e-9
    telling = counts.where(F.abs(F.col("t") / toxic - F.col("c") / clean) > least * error).toPandas()  # 2 ** BITS rows at most
    ratio = np.zeros(size)
    ratio[telling["f"]] = np.log((telling["t"] + 1) / (toxic + 2)) - np.log((telling["c"] + 1) / (clean + 2))
    wanted = ratio != 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype(np.int32).tobytes() for f in _present(batch.column(0), wanted)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["f", "y"])

    sample = rows.mapInArrow(encode, "f binary, y int").toPandas()
    features = [np.frombuffer(f, np.int32) for f in sample["f"]]
    starts = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    flat = np.concatenate(features).astype(np.int64)
    weights, intercept = fit_logistic(starts, flat, ratio[flat], sample["y"].to_numpy(float), size, penalty=penalty)
    return ToxicityModel(weights * ratio, intercept)


def score_toxicity(rows: DataFrame, key: str, text: str, model: ToxicityModel) -> DataFrame:
    """Key and ``score`` (0 to 1) of every row. A NULL or empty text scores as one without
    any known n-gram. Texts are read whole; repeated rows get equal scores."""
    kind = rows.select(col(key)).schema[0].dataType.simpleString()
    used = np.flatnonzero(model.weights)
    values, intercept = model.weights[used], model.intercept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[used] = values
        own = ToxicityModel(weights, intercept)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.scores(batch.column(1)))], ["k", "score"])

    return rows.select(col(key).alias("k"), col(text).alias("t")).mapInArrow(run, f"k {kind}, score double").withColumnRenamed("k", key)


#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones; the rest are held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    model = train_toxicity(documents.join(F.broadcast(sample), "doc_id"), "text", "toxic")
    return score_toxicity(documents, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
