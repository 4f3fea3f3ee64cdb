"""A language model over word classes: how likely is a text, given the texts of a corpus.

The frequent words are dealt to classes by exchange clustering: each word in turn moves to the class
with which the classes of neighbouring words predict each other best. A word's probability is that of
its class after the class before, times its share of the class. Rarer words belong to fixed classes
by the look of the word, so every word that was ever seen keeps its own exact count.

All counts cover the whole corpus. Only tables of fixed size reach the driver and the tasks: the
frequent words, and pairs of classes. The counts of all other words stay in a table that is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.words import LOWER, UNSPACED, WORD, find_words, hash_spans, mix, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

#: Words that are clustered, and words whose counts every task holds (16 bytes each), at most.
CLUSTERED, HELD = 1 << 14, 1 << 20
#: Classes that the exchange fills, and its rounds.
CLASSES, ROUNDS = 64, 12
#: Looks of rarer words: with a digit, with a non-ASCII character, with a sign at the end.
LOOKS = 8
#: Tables of neighbours that the clustered words are dealt to.
BLOCKS = 128
#: Tokens that a task counts at a time.
COUNTED = 1 << 22
#: Weight of a class's overall frequency in its probability after another class.
PRIOR = 10.0

_PAIR = np.dtype([("own", np.int32), ("other", np.int32), ("count", np.int64)])
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_FOREIGN = np.arange(256) >= 128


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of a column the first row, hashes and looks of all words, the number of the first
    word of each text, and a hash of each text."""
    for row, data, offsets in pieces(column):
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets, UNSPACED)
        look = (~WORD[data[ends - 1]]).astype(np.int64) * 4
        for value, member in ((1, _DIGIT), (2, _FOREIGN)):
            seen = np.concatenate([[0], np.cumsum(member[data], dtype=np.int32)])
            look += value * (seen[ends] > seen[starts])
        yield row, hash_spans(data, starts, ends), look, first, hash_spans(data, offsets[:-1], offsets[1:])


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """``values`` with ``end`` before the first text and after each one."""
    out = np.full(len(values) + len(first), end, values.dtype)
    out[np.arange(len(values)) + np.repeat(np.arange(1, len(first)), np.diff(first))] = values
    return out


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table; the place after the last one if it is not there."""
    at = np.searchsorted(table, values)
    at[np.append(table, values[:1])[at] != values] = len(table)
    return at


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Equal values counted together, about :data:`COUNTED` at a time: value, what came with it, count."""

    def together() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        value, more = (np.concatenate(x) for x in zip(*held, strict=True))
        value, at, count = np.unique(value, return_index=True, return_counts=True)
        return value, more[at], count

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for pair in found:
        held.append(pair)
        if sum(len(x) for x, _ in held) >= COUNTED:
            yield together()
            held = []
    if held:
        yield together()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ((word, look) for batch in batches for _, word, look, *_ in _tokens(batch.column(0)))
    for word, look, count in _counted(found):
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(look), pa.array(count)], ["word", "look", "count"])


def _most_frequent(words: DataFrame, most: int) -> pa.Table:
    """Words by count, down to a count that ``most`` words at most reach. Equal counts stay together."""
    step = F.floor(8 * F.log2("count"))
    least, held = 1 << 20, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # some hundred rows
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    return words.where(step >= least).orderBy(F.desc("count"), "word").toArrow()


def _rarer(words: DataFrame, than: pa.Table) -> DataFrame:
    """All words that :func:`_most_frequent` left out."""
    return words.where(F.col("count") < pc.min(than["count"]).as_py()) if len(than) else words


def _neighbours(texts: DataFrame, text: str, frequent: np.ndarray) -> DataFrame:
    """For each block of words (by number, ``frequent`` first, then looks and the end of a text) one
    row with all pairs of a word and its neighbour: twice the word's number, and 1 more if the neighbour
    comes first, then the neighbour's number and the count."""
    order = np.argsort(frequent)
    known, numbers, size = frequent[order], np.append(order, -1), len(frequent) + LOOKS + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def codes() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for _, word, look, first, _ in _tokens(batch.column(0)):
                    number = numbers[_find(known, word)]
                    number = _with_ends(np.where(number < 0, len(frequent) + look, number), first, size - 1)
                    code = number[:-1] * size + number[1:]
                    yield code, code

        for code, _, count in _counted(codes()):
            yield pa.RecordBatch.from_arrays([pa.array(code // size), pa.array(code % size), pa.array(count)], ["a", "b", "count"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.rec.fromarrays([c.to_numpy() for c in batch.columns], dtype=_PAIR).tobytes() for batch in batches]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(found)], pa.binary())], ["pairs"])

    counted = texts.select(col(text)).mapInArrow(pairs, "a bigint, b bigint, count bigint").groupBy("a", "b").agg(F.sum("count").alias("count"))
    sides = F.array(*[F.struct((2 * F.col(x) + z).alias("own"), F.col(y).alias("other"), "count") for x, y, z in (("b", "a", 1), ("a", "b", 0))])
    blocks = counted.select(F.inline(sides)).repartition(BLOCKS, F.shiftright("own", 1)).mapInArrow(packed, "pairs binary")
    return reliable_checkpoint(blocks.coalesce(min(BLOCKS, 4 * texts.sparkSession.sparkContext.defaultParallelism)))


def _each_block(rows: DataFrame, run, schema: str) -> pa.Table:
    """``run`` on the pairs of each block; what it returns is small."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                pairs = np.frombuffer(value.as_py(), _PAIR)
                yield run(pairs["own"] >> 1, pairs["other"], pairs["own"] & 1, pairs["count"])

    return rows.mapInArrow(over, schema).toArrow()


def _class_pairs(neighbours: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    size = CLASSES + LOOKS + 1

    def run(own: np.ndarray, other: np.ndarray, before: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        first = before == 1
        total = np.bincount(classes[other[first]] * size + classes[own[first]], count[first], size * size).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    found = _each_block(neighbours, run, "total binary").column(0)
    return sum((np.frombuffer(x.as_py(), np.int64) for x in found), np.zeros(size * size, np.int64)).reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _likelihood(pairs: np.ndarray) -> float:
    """What the classes tell about each other: the part of the log-likelihood that exchanges change."""
    return _xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum() - _xlogx(pairs.sum(1)).sum()


def _best_class(own: int, before: np.ndarray, after: np.ndarray, itself: float, pairs: np.ndarray) -> int:
    """The class in which a word raises the likelihood most, all other words staying where they are.

    ``before`` and ``after`` count its neighbours by class, without ``itself``.
    """
    left = pairs.astype(float)
    left[:, own] -= before
    left[own] -= after
    left[own, own] -= itself
    now = _xlogx(left)
    ahead, behind = left.sum(1), left.sum(0)
    gain = (_xlogx(left + before[:, None]) - now).sum(0) + (_xlogx(left + after[None, :]) - now).sum(1)
    same = np.diag(left)
    gain += _xlogx(same + before + after + itself) + np.diag(now) - _xlogx(same + before) - _xlogx(same + after)
    gain -= _xlogx(ahead + after.sum() + itself) - _xlogx(ahead) + _xlogx(behind + before.sum() + itself) - _xlogx(behind)
    best = int(np.argmax(gain[:CLASSES]))
    return best if gain[best] > gain[own] + 1e-6 else own


def _exchange(neighbours: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word number, and the counts of class pairs, after :data:`ROUNDS` rounds of exchanges.

    In a round one word of every ``parts`` may move. Tasks decide for their own words at the same time,
    and many may choose one class, so that all lose. Such a round is taken back, and fewer move from then on.
    """
    classes = np.concatenate([np.arange(words) % CLASSES, CLASSES + np.arange(LOOKS + 1)])
    pairs, parts = _class_pairs(neighbours, classes), 3
    size = len(pairs)
    for turn in range(ROUNDS):

        def run(own: np.ndarray, other: np.ndarray, before: np.ndarray, count: np.ndarray, turn=turn, parts=parts, classes=classes, pairs=pairs) -> pa.RecordBatch:
            mine = (own < words) & (mix(own.astype(np.uint64)) % np.uint64(parts) == turn % parts)
            own, other, before, count = own[mine], other[mine], before[mine], count[mine]
            numbers, at = np.unique(own, return_inverse=True)
            alone = own == other
            code = (at * 2 + before) * size + classes[other]
            around = np.bincount(code[~alone], count[~alone], len(numbers) * 2 * size).reshape(-1, 2, size)
            once = alone & (before == 1)
            itself = np.bincount(at[once], count[once], len(numbers))
            moved = [_best_class(classes[w], x[1], x[0], s, pairs) for w, x, s in zip(numbers, around, itself, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(moved, pa.int64())], ["word", "class"])

        moved = _each_block(neighbours, run, "word bigint, class bigint")
        after = classes.copy()
        after[moved["word"].to_numpy()] = moved["class"].to_numpy()
        pairs_after = _class_pairs(neighbours, after)
        if _likelihood(pairs_after) >= _likelihood(pairs):
            classes, pairs = after, pairs_after
        else:
            parts *= 2
    return classes, pairs


@dataclass
class ClassModel:
    """Counts of words and classes. Of the ``held`` words, which are sorted, ``classes`` has -1 for those
    that only have a look; ``others`` has the ``count`` of every other ``word``."""

    held: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    others: DataFrame
    follows: np.ndarray  #: log10 of the probability of each class (columns) after each class (rows)
    sizes: np.ndarray  #: log10 of what the counts of a class's words are divided by
    texts: int
    tokens: int
    words: int


def train_class_model(texts: DataFrame, text: str) -> ClassModel:
    """Cluster the words of all ``texts`` and count words and classes.

    Words are runs of anything but white space, ASCII letters lower-cased; each text ends with a mark
    that counts as a word. NULL and empty texts consist of that mark. Without texts every word is
    unknown. Repeated texts count each time; other columns are not read.
    """
    words = texts.select(col(text)).mapInArrow(_count_words, "word bigint, look bigint, count bigint")
    words = reliable_checkpoint(words.groupBy("word", "look").agg(F.sum("count").alias("count")))
    clustered, held = _most_frequent(words, CLUSTERED), _most_frequent(words, HELD)
    frequent = clustered["word"].to_numpy().view(np.uint64)
    classes, pairs = _exchange(_neighbours(texts, text, frequent), len(frequent))

    counts = held["count"].to_numpy()
    own = np.full(len(held), -1)
    own[: len(frequent)] = classes[: len(frequent)]  # both tables begin with the same words
    sizes = np.bincount(classes[: len(frequent)], counts[: len(frequent)], len(pairs))
    sizes[CLASSES:-1] = 1
    for row in _rarer(words, clustered).groupBy("look").agg((F.sum("count") + F.count("*")).alias("n")).collect():
        sizes[CLASSES + row["look"]] += row["n"]
    sizes[-1] = 1
    possible = sizes > 0  # a class that the exchange left empty has no share
    overall = np.maximum((pairs.sum(0) + possible) / (pairs.sum() + possible.sum()), 1e-300)
    follows = (pairs + PRIOR * overall) / (pairs.sum(1, keepdims=True) + PRIOR)

    ends = texts.count()
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    hashes = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return ClassModel(
        hashes[order], counts[order], own[order], _rarer(words, held).select("word", "count"),
        np.log10(follows), np.log10(np.maximum(sizes, 1)), ends, total["n"] + ends, total["v"] + (ends > 0),
    )


def score_texts(rows: DataFrame, key: str, text: str, model: ClassModel) -> DataFrame:
    """Per text its key, ``n_tokens``, ``n_known`` (words that the model has seen), ``base_score``
    (log10 probability by word counts alone), ``score`` (by the class model) and ``perplexity``.

    The end of a text counts as a word. A NULL or empty text has only that. Repeated rows get equal
    results, one each. Other columns are not read.
    """
    held, follows, sizes = model.held, model.follows, model.sizes
    counts, own = np.append(model.counts, 0), np.append(model.classes, -1)  # the last for words that are not held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = np.log10(counts + 1)
        share = np.where(own < 0, more, np.log10(np.maximum(counts, 1)))
        for batch in batches:
            for row, word, look, first, whole in _tokens(batch.column(1)):
                texts = np.arange(len(whole))
                owner = np.repeat(texts, np.diff(first))
                at = _find(held, word)
                group = np.where(own[at] < 0, CLASSES + look, own[at])
                path = _with_ends(group, first, len(follows) - 1)
                chain = np.add.reduceat(follows[path[:-1], path[1:]], first[:-1] + texts)
                known, base, emitted = (np.bincount(owner, x, len(texts)).astype(float) for x in (at < len(held), more[at], share[at] - sizes[group]))
                # One row for each text, with a hash that meets nothing, then one for each word that is not held.
                away = np.flatnonzero(at == len(held))
                _, place, times = np.unique(mix(word[away] + mix(owner[away].astype(np.uint64))), return_index=True, return_counts=True)
                away = away[place]
                who = np.concatenate([texts, owner[away]])
                of_text = [np.diff(first) + 1, known.astype(np.int64), base, chain + emitted]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + who)),
                        pa.array(whole[who].view(np.int64)),
                        pa.array(np.concatenate([mix(whole + texts.astype(np.uint64)), word[away]]).view(np.int64)),
                        pa.array(np.concatenate([np.zeros(len(texts), np.int64), times])),
                        *[pa.concat_arrays([pa.array(x), pa.nulls(len(away), pa.array(x).type)]) for x in of_text],
                    ],
                    ["k", "whole", "word", "times", "n_tokens", "known", "base", "own"],
                )

    kind = rows.select(col(key)).schema[0].dataType.simpleString()
    found = rows.select(col(key).alias("k"), col(text).alias("t")).mapInArrow(
        run, f"k {kind}, whole bigint, word bigint, times bigint, n_tokens bigint, known bigint, base double, own double"
    )
    count = F.coalesce("count", F.lit(0))
    per_text = found.join(model.others, "word", "left").groupBy("k", "whole").agg(
        F.count("n_tokens").alias("copies"),
        *[F.max(c).alias(c) for c in ("n_tokens", "known", "base", "own")],
        F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(count + 1)).alias("more"),
    )
    more = F.col("more") / F.col("copies")
    end, total = float(np.log10(model.texts + 1)), float(np.log10(model.tokens + model.words + 1))
    return per_text.select(
        F.col("k").alias(key), "n_tokens",
        (F.col("known") + (F.col("more_known") / F.col("copies")).cast("bigint") + int(model.texts > 0)).alias("n_known"),
        (F.col("base") + more + end - F.col("n_tokens") * total).alias("base_score"),
        (F.col("own") + more).alias("score"),
        F.pow(F.lit(10.0), -(F.col("own") + more) / F.col("n_tokens")).alias("perplexity"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by a class model of the other ones; a seventh takes no part in training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_class_model(documents.where(~held_out), "text")
    return score_texts(documents, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score", "perplexity"
    )
