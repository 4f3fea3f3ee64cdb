"""Ranked search for the words of a query over whole document tables.

Documents are indexed in shards, one row each: for every term a posting list with the documents
that hold it and their impact (what one unit of the term's weight adds to the score). A sparse
table over each list gives the largest impact within any interval of documents at once. A query
starts with the interval of all documents of a shard. The interval whose summed largest impacts
promise most is split at the document with the largest one, which is scored exactly, until no
interval left can reach the best ``k``. So every document that is passed over provably scores less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.hash_filter import build_filter, may_hold
from tidesync.llm.words import LOWER, WORD, find_words, hash_spans, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

#: Bytes of text in a shard of the index; a longer text is a shard of its own.
SHARD_BYTES = 16 << 20
#: Queries that one pass over the index answers.
QUERY_BLOCK = 4096
#: Intervals that a search splits at a time.
STEP = 64
#: Groups in which the finds of all shards are first compared.
PARTS = 64
_SCALE, _SATURATION, _LENGTH = 1_000_000_000, 1000, 12


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, term hashes and the number of the first term of each text, for pieces of a column."""
    for row, data, offsets in pieces(column):
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets, WORD)
        yield row, hash_spans(data, starts, ends), first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words, first in _terms(batch.column(1)):
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)), pa.array(words.view(np.int64))], ["query", "term"])


def _index(documents: DataFrame, key: str, text: str, bits: np.ndarray) -> DataFrame:
    """One row for each shard: keys and lengths of its documents, shortest first, and the posting
    lists of all terms that ``bits`` may hold, end to end."""

    def shard(keys: list[pa.Array], lengths: list[np.ndarray], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        sizes = np.concatenate(lengths)
        order = np.argsort(sizes, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        owner = place[owner]
        by = np.lexsort((owner, term))
        term, owner = term[by], owner[by]
        new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])])) if len(term) else np.zeros(0, np.int64)
        counts, term, owner = np.diff(np.append(new, len(term))), term[new], owner[new]
        heads = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.zeros(0, np.int64)
        listed = [pa.concat_arrays(keys).take(pa.array(order)), pa.array(sizes[order]), pa.array(term[heads].view(np.int64)), pa.array(np.diff(np.append(heads, len(term))))]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in listed]
            + [pa.array([x.astype(np.int32).tobytes()], pa.binary()) for x in (owner, counts)],
            ["keys", "lengths", "terms", "document_counts", "documents", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, found, held, rows = [], [], [], 0, 0
        for batch in batches:
            for row, words, first in _terms(batch.column(1)):
                size = np.diff(first)
                owner = np.repeat(np.arange(len(size)), size)
                wanted = may_hold(bits, words)
                keys.append(batch.column(0).slice(row, len(size)))
                lengths.append(size)
                found.append((words[wanted], owner[wanted] + rows))
                rows += len(size)
                held += int(first[-1]) * 6 + 64 * len(size)
                if held >= SHARD_BYTES:
                    yield shard(keys, lengths, found)
                    keys, lengths, found, held, rows = [], [], [], 0, 0
        if rows:
            yield shard(keys, lengths, found)

    kind = documents.select(col(key)).schema[0].dataType.simpleString()
    return documents.select(col(key).alias("k"), col(text).alias("t")).mapInArrow(
        run, f"keys array<{kind}>, lengths array<bigint>, terms array<bigint>, document_counts array<bigint>, documents binary, counts binary"
    )


class _Shard:
    """Posting lists of one shard with their range-maximum tables."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, sizes: np.ndarray, documents: np.ndarray, counts: np.ndarray, wanted: np.ndarray, n: int, total: int):
        kept = np.isin(terms, wanted)
        inside = np.repeat(kept, sizes)
        documents, counts = documents[inside].astype(np.int64), counts[inside].astype(np.int64)
        self.rows, self.terms = len(lengths), terms[kept]
        self.ends = np.cumsum(sizes[kept])
        self.starts = self.ends - sizes[kept]
        weight = 100 - 25 + (25 * lengths.astype(np.int64) * n) // max(total, 1)
        self.impact = (_SCALE * counts) // (_SATURATION * counts + _LENGTH * weight[documents])
        self.documents = documents
        self.places = np.repeat(np.arange(len(self.terms)), sizes[kept]) * self.rows + documents
        longest = int(sizes[kept].max()) if len(self.terms) else 0
        # Level j holds the place of the largest of 2^j impacts from here on.
        self.best = [np.arange(len(documents), dtype=np.int32)]
        for j in range(1, longest.bit_length()):
            a, b = self.best[-1][: len(documents) - (1 << j) + 1], self.best[-1][1 << (j - 1) :][: len(documents) - (1 << j) + 1]
            level = np.zeros(len(documents), np.int32)
            level[: len(a)] = np.where(self.impact[a] >= self.impact[b], a, b)
            self.best.append(level)
        self.best = np.stack(self.best)

    def largest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact in each ``[start, end)`` of a list; 0 where that is empty."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        a = self.best[level, np.minimum(start, len(self.impact) - 1)]
        b = self.best[level, np.maximum(end - (1 << level), 0)]
        place = np.where(self.impact[a] >= self.impact[b], a, b)
        return place, np.where(size > 0, self.impact[place], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place) and scores of all that may be among the best ``k``."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        found, scores, least = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
        best = np.zeros(0, np.int64)
        start, end = self.starts[at][None, :], self.ends[at][None, :]
        place, value = self.largest(start, end) if len(at) else (start, start)
        bound = (value * weights).sum(1)
        split = self.documents[place[np.arange(len(place)), (value * weights).argmax(1)]] if len(at) else bound
        while True:
            open_ = bound >= least
            if not open_.any():
                break
            start, end, bound, split = start[open_], end[open_], bound[open_], split[open_]
            first = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            document = split[first]
            want = at * self.rows + document[:, None]
            place = np.searchsorted(self.places, want)
            hit = self.places[np.minimum(place, len(self.places) - 1)] == want
            score = (self.impact[np.minimum(place, len(self.places) - 1)] * hit * weights).sum(1)
            found.append(document)
            scores.append(score)
            best = np.sort(np.concatenate([best, score]))[-k:]
            if len(best) == k:
                least = max(1, int(best[0]))
            # What lies before and after each of these documents.
            new_start = np.concatenate([start[first], place + hit])
            new_end = np.concatenate([place, end[first]])
            place, value = self.largest(new_start, new_end)
            value = value * weights
            new_bound = value.sum(1)
            new_split = self.documents[place[np.arange(len(place)), value.argmax(1)]]
            rest = np.ones(len(bound), bool)
            rest[first] = False
            start, end = np.concatenate([start[rest], new_start]), np.concatenate([end[rest], new_end])
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
        found, scores = np.concatenate(found), np.concatenate(scores)
        good = scores >= least
        return found[good], scores[good]


def search_texts(documents: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 20) -> DataFrame:
    """The best ``k`` documents for each query: ``query``, ``rank`` (from 1), ``document``, ``score``.

    Terms are runs of digits, letters and non-ASCII characters, ASCII letters lower-cased; a term
    repeated in a query counts each time. A term weighs more the fewer documents hold it. A document
    gains from each occurrence, less from every further one, and less the longer it is. Only scores
    above 0 count; among equal ones the smaller document key comes first (NULL last). NULL and empty
    texts have no terms: such a document is never found, such a query finds nothing. Each row of
    ``documents`` ranks by itself and each row of ``queries`` is answered, also where keys repeat.
    Other columns are not read.
    """
    spark = documents.sparkSession
    asked = reliable_checkpoint(queries.select(F.monotonically_increasing_id().alias("n"), col(query_key).alias("query"), col(query_text).alias("t")))
    words = asked.select("n", "t").mapInArrow(_query_terms, "query bigint, term bigint").groupBy("query", "term").count()
    words = reliable_checkpoint(words)
    index = reliable_checkpoint(_index(documents, key, text, build_filter(words, F.col("term"))))
    filled = F.size(F.filter("lengths", lambda x: x > 0))
    total = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    n, length = index.agg(F.coalesce(F.sum(filled), F.lit(0)), F.coalesce(F.sum(total), F.lit(0))).first()
    holding = index.select(F.inline(F.arrays_zip("terms", "document_counts"))).groupBy(F.col("terms").alias("term")).agg(F.sum("document_counts").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1)))
    weighted = reliable_checkpoint(words.join(holding, "term").select("query", "term", (F.col("count") * weight).alias("weight")).where("weight > 0"))
    kind = documents.select(col(key)).schema[0].dataType.simpleString()
    blocks = -(-asked.count() // QUERY_BLOCK)
    best = spark.createDataFrame([], f"n bigint, part int, document {kind}, score bigint")
    for block in range(blocks):
        own = weighted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).orderBy("query", "term").toArrow()
        if len(own):
            best = best.unionByName(_search_block(index, own, kind, k, n, length))
    order = [F.desc("score"), F.asc_nulls_last("document")]
    for by in (["n", "part"], ["n"]):  # first within parts, so that one query's finds never meet in one task all at once
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
    return best.join(asked.select("n", "query"), "n").select("query", "rank", "document", "score")


def _search_block(index: DataFrame, asked: pa.Table, kind: str, k: int, n: int, length: int) -> DataFrame:
    """What each shard finds for a block of queries: at most ``k`` documents for each query."""
    query, term, weight = (asked.column(c).to_numpy() for c in ("query", "term", "weight"))
    numbers, first = np.unique(query, return_index=True)
    ends = np.append(first[1:], len(query))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = term.view(np.uint64)
        wanted = np.unique(terms)
        for batch in batches:
            for row in range(len(batch)):
                keys, lengths, own, sizes = (batch.column(c)[row].values for c in range(4))
                documents, counts = (np.frombuffer(batch.column(c)[row].as_py(), np.int32) for c in (4, 5))
                shard = _Shard(lengths.to_numpy(), own.to_numpy().view(np.uint64), sizes.to_numpy(), documents, counts, wanted, n, length)
                for number, a, b in zip(numbers, first, ends, strict=True):
                    places, scores = shard.search(terms[a:b], weight[a:b], k)
                    found = pa.table({"document": keys.take(pa.array(places)), "score": scores})
                    found = found.take(pc.sort_indices(found, [("score", "descending"), ("document", "ascending")])[:k])
                    if len(found):
                        part = pa.scalar(TaskContext.get().partitionId() % PARTS, pa.int32())
                        found = found.combine_chunks()
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(pa.scalar(int(number)), len(found)), pa.repeat(part, len(found)), *(c.chunk(0) for c in found.columns)],
                            ["n", "part", "document", "score"],
                        )

    return index.mapInArrow(run, f"n bigint, part int, document {kind}, score bigint")


#: Documents found for each benchmark item.
FOUND = 20


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share the most telling words with each benchmark item."""
    documents, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return search_texts(documents, "doc_id", "text", items, "item_id", "text", FOUND).select(
        F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score"
    )
