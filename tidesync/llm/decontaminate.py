"""Find passages of benchmark items in training documents.

Both sides are winnowed: of the word 5-grams in every sliding window of ten words the one
with the smallest hash is kept as a fingerprint. Two texts that share ten words in a row
share all 5-grams in them, and so a fingerprint. Fingerprints are joined, and every hit is
extended word by word to see how much is really shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.hash_filter import build_filter, may_hold
from tidesync.llm.words import LOWER, WORD, find_words, hash_runs, hash_spans, mix, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

WINDOW = 10
GRAM = 5
_REACH = WINDOW - GRAM
_AROUND = WINDOW + _REACH
_NONE = np.uint64(2**64 - 1)


def _prints(
    words: np.ndarray, first: np.ndarray, bits: np.ndarray | None, lengths: tuple[int, ...] | None, outside: int
) -> tuple[np.ndarray, ...]:
    """Fingerprints of texts whose words are ``words``: text, place, hash, length and the words around.

    With ``bits`` only those that the filter may hold. The length is 0, or that of a text too
    short for a window; such texts are fingerprinted whole, and looked for by each of ``lengths``.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    if len(words) >= WINDOW:
        grams = hash_runs(words, GRAM)
        least = grams[: len(grams) - _REACH].copy()
        for k in range(1, _REACH + 1):
            np.minimum(least, grams[k : len(grams) - _REACH + k], out=least)
        inside = owner[: len(least)] == owner[WINDOW - 1 :]
        if bits is not None:
            inside &= may_hold(bits, least)
        at = np.flatnonzero(inside)
        places = np.unique(np.concatenate([(at + k)[grams[at + k] == least[at]] for k in range(_REACH + 1)]))
        found.append((places, grams[places], np.zeros(len(places), np.int64)))
    counts = np.diff(first)
    for size in lengths if lengths is not None else range(1, WINDOW):
        runs = mix(hash_runs(words, size) + np.uint64(size))
        if lengths is None:
            at = first[:-1][counts == size]
        else:
            at = np.flatnonzero((owner[: len(runs)] == owner[size - 1 :]) & may_hold(bits, runs)) if len(runs) else np.zeros(0, np.int64)
        found.append((at, runs[at], np.full(len(at), size)))
    at, hashes, sizes = map(np.concatenate, zip(*found, strict=True))
    padded = np.concatenate([np.zeros(_REACH, np.uint64), words, np.zeros(WINDOW, np.uint64)])
    around = padded[at[:, None] + np.arange(_AROUND)]
    place = at[:, None] + np.arange(-_REACH, WINDOW)
    text = owner[at] if len(at) else at
    around[(place < first[text][:, None]) | (place >= first[text + 1][:, None])] = outside
    return text, at - first[text], hashes, sizes, around


def _binary(rows: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(rows).view(np.uint8)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * _AROUND), len(rows), [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def find_contamination(documents: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str) -> DataFrame:
    """Per document: its key, ``n_words``, ``n_hit`` (words inside shared windows) and ``items``
    (sorted keys, as text, of the items it shares a window with).

    Words are runs of digits, letters and non-ASCII characters, ASCII letters lower-cased. A
    window is ten words of an item, or the whole item if that is shorter. NULL and empty texts
    have no words; an item without words hits nothing, and one
    without key counts for ``n_hit`` but is not listed. Repeated documents give repeated
    results; other columns are not read. Items may be many: tasks get a filter of fixed size.
    """
    def item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                data = LOWER[data]
                starts, ends, first = find_words(data, offsets, WORD)
                owner, _, hashes, sizes, around = _prints(hash_spans(data, starts, ends), first, None, None, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + row)), pa.array(hashes.view(np.int64)), pa.array(sizes.astype(np.int32)), _binary(around)],
                    ["item", "print", "size", "theirs"],
                )

    wanted = items.select(col(item_key).cast("string").alias("k"), col(item_text).alias("t")).dropna(subset=["t"])
    marks = wanted.mapInArrow(item_prints, "item string, print bigint, size int, theirs binary")
    bits = build_filter(marks, F.col("print"))
    lengths = tuple(sorted(r["size"] for r in marks.where("size > 0").select("size").distinct().collect()))  # nine at most

    def document_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                data = LOWER[data]
                whole = hash_spans(data, offsets[:-1], offsets[1:])
                starts, ends, first = find_words(data, offsets, WORD)
                owner, at, hashes, sizes, around = _prints(hash_spans(data, starts, ends), first, bits, lengths, 0)
                texts = len(whole)
                # One row for each text, with a spread-out hash that meets nothing, then its fingerprints.
                text = np.concatenate([np.arange(texts), owner])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + row)),
                        pa.array(whole[text].view(np.int64)),
                        pa.array(np.diff(first)[text]),
                        pa.array(np.concatenate([mix(whole + np.arange(texts, dtype=np.uint64)), hashes]).view(np.int64)),
                        pa.array(np.concatenate([np.full(texts, -1), sizes]).astype(np.int32)),
                        pa.array(np.concatenate([np.zeros(texts, np.int64), at])),
                        pa.concat_arrays([pa.nulls(texts, pa.binary()), _binary(around)]),
                    ],
                    ["k", "whole", "n_words", "print", "size", "at", "ours"],
                )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, at = (batch.column(k).to_numpy(zero_copy_only=False) for k in (4, 3))
            ours, theirs = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint64).reshape(-1, _AROUND) for k in (5, 6))
            same = ours == theirs
            left = np.logical_and.accumulate(same[:, :_REACH][:, ::-1], axis=1).sum(1)
            right = np.logical_and.accumulate(same[:, _REACH:], axis=1).sum(1)
            start = np.where(size > 0, at, at - left)
            end = np.where(size > 0, at + size, at + right)
            real = np.where(size > 0, right >= size, (right >= GRAM) & (left + right >= WINDOW))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(start), pa.array(end)], ["k", "whole", "item", "start", "end"]).filter(pa.array(real))

    kind = documents.select(col(key)).schema[0].dataType.simpleString()
    texts = reliable_checkpoint(
        documents.select(col(key).alias("k"), col(text).alias("t")).mapInArrow(
            document_prints, f"k {kind}, whole bigint, n_words bigint, print bigint, size int, at bigint, ours binary"
        )
    )
    met = texts.where("size >= 0").join(marks, ["print", "size"]).select("k", "whole", "item", "at", "size", "ours", "theirs")
    hits = met.mapInArrow(extend, f"k {kind}, whole bigint, item string, start bigint, end bigint")
    every = texts.where("size < 0").select("k", "whole", "n_words", *[F.lit(None).cast(t).alias(c) for c, t in (("item", "string"), ("start", "bigint"), ("end", "bigint"))])
    spans = F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"), F.greatest(a["upto"], s["end"]).alias("upto")
        ),
        lambda a: a["n"],
    )
    return (
        every.unionByName(hits.withColumn("n_words", F.lit(None).cast("bigint")))
        .groupBy("k", "whole")
        .agg(F.count("n_words").alias("copies"), F.max("n_words").alias("n_words"), spans.alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
        .select(F.col("k").alias(key), "n_words", covered.alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
        .drop("_copy")
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover."""
    documents, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return find_contamination(documents, "doc_id", "text", items, "item_id", "text").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
