"""Text quality from weak labels.

Simple heuristics vote on every document: good, bad or no opinion. Expectation-maximisation
over the counts of all vote patterns estimates how accurate each heuristic is, without any
hand-made label. The resulting probabilities train a linear scorer on hashed shapes of the
text, which then judges every document.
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
from tidesync.llm.words import UNSPACED, find_words, hash_spans, pieces
from tidesync.sources.tables import read_table

GOOD, BAD, NONE = 1, 0, 2
HEURISTICS = ("symbols", "marked words", "plain words", "capitals", "repeats", "variety", "sentences", "word length")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_SYMBOL = np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{|}~!"))
_STOP = np.isin(_BYTES, list(b".?!"))
#: Byte classes: letters by case, digits, blanks and non-ASCII bytes; every sign for itself.
_SHAPE = np.where(_UPPER, 1, np.where(_LETTER, 2, np.where(_BYTES >= 128, 3, np.where((_BYTES >= 48) & (_BYTES <= 57), 4, np.where(_BYTES <= 32, 5, _BYTES + 6)))))
_BITS = 12
_FEATURES = (1 << _BITS) + 1
_REPEAT = 1 << _BITS
_SCALE = 10.0


def _measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text: words, share of symbols, of words with a symbol, of words of letters only
    (but for one sign at the end), of capitals among letters, of words like the one before, of
    distinct words, stops for each word, mean word length."""
    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])

    starts, ends, first = find_words(data, offsets, UNSPACED)
    words, count = hash_spans(data, starts, ends), np.diff(first)
    size = np.diff(offsets)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][count > 0]] = False
    repeats = np.diff(np.concatenate([[0], np.cumsum(again)])[first])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    signs = np.concatenate([[0], np.cumsum(~(_LETTER | (_BYTES >= 128))[data])])
    marked = symbols[ends] > symbols[starts]
    plain = ~marked & (signs[ends - 1] == signs[starts]) if len(ends) else marked
    marked, plain = (np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (marked, plain))
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)], float)
    length = total(UNSPACED[data] & ((data & 0xC0) != 0x80))
    def per(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a / np.maximum(b, 1)

    return count, per(total(_SYMBOL[data]), size), per(marked, count), per(plain, count), per(total(_UPPER[data]), total(_LETTER[data])), per(repeats, count), per(distinct, count), per(total(_STOP[data]), count), per(length, count)


def vote(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes of all heuristics, a row for each text. Under ten words nobody has an opinion."""
    count, symbols, marked, plain, capitals, repeats, variety, stops, length = _measures(data, offsets)

    def two(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.where(bad, BAD, np.where(good, GOOD, NONE))

    votes = np.stack(
        [
            two(symbols > 0.03, symbols < 0.01),
            two(marked > 0.2, marked < 0.05),
            two(plain < 0.6, plain > 0.85),
            two(capitals > 0.5, capitals < 0.2),
            two(repeats > 0.2, repeats < 0.05),
            two((variety < 0.1) & (count < 2000), variety > 0.3),
            two(stops < 0.01, (stops > 0.03) & (stops < 0.5)),
            two((length < 2.5) | (length > 15), (length > 3.5) & (length < 12)),
        ],
        axis=1,
    )
    votes[count < 10] = NONE
    return votes


@dataclass(frozen=True)
class LabelModel:
    """What each heuristic votes on good texts and on each kind of bad ones.

    Kind 0 is good. The others are as many as there are heuristics: votes that are no more
    independent once a text is known to be bad are so once its fault is known."""

    shares: np.ndarray  # kind
    chances: np.ndarray  # heuristic, kind, vote

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each kind, a row for each row of votes. No opinion tells nothing."""
        logs = np.zeros((len(votes), len(self.shares))) + np.log(self.shares)
        for k in range(votes.shape[1]):
            logs += np.where((votes[:, k] == NONE)[:, None], 0.0, np.log(self.chances[k][:, votes[:, k] % NONE]).T)
        chance = np.exp(logs - logs.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a text with these votes is good."""
        return self.kinds(votes)[:, 0]


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns.

    It starts from the number of bad votes, with the first heuristic to object as the kind."""
    width = patterns.shape[1]
    objections = (patterns == BAD).sum(1)
    bad = np.array([0.01, 0.3, 0.9])[np.minimum(objections, 2)]
    kinds = np.full((len(patterns), width + 1), 0.001)
    kinds[np.arange(len(patterns)), np.where(objections > 0, (patterns == BAD).argmax(1) + 1, width)] += bad
    kinds[:, 0] = 1 - bad
    for _ in range(steps):
        mass = (kinds * counts[:, None]).T
        votes = np.stack([[np.bincount(patterns[:, k], m, 3)[:2] + [0.5, 0.5] for m in mass] for k in range(width)])
        model = LabelModel((mass.sum(1) + 0.5) / (mass.sum() + 0.5 * len(mass)), votes / votes.sum(2, keepdims=True))
        kinds = model.kinds(patterns)
    return model


def _shapes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its hashed runs of three byte classes and their shares, and its share of repeated words."""
    shape = _SHAPE[data].astype(np.uint32)
    codes = np.zeros(len(data), np.int64)
    codes[2:] = ((shape[:-2] * 73856093 ^ shape[1:-1] * 19349663 ^ shape[2:] * 83492791) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    repeats = _measures(data, offsets)[5]
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        seen = np.bincount(codes[a + 2 : b], minlength=1)
        used = np.flatnonzero(seen)
        yield np.append(used, _REPEAT), np.append(_SCALE * np.sqrt(seen[used] / max(1, b - a - 2)), _SCALE * repeats[k])


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def scores(self, column: pa.Array) -> np.ndarray:
        found = [float(self.weights[f] @ v) for _, data, offsets in pieces(column) for f, v in _shapes(data, offsets)]
        return logistic(np.array(found, float) + self.intercept)


#: Documents that the linear scorer is fitted on, at most. Vote patterns are counted over all.
SAMPLE_ROWS = 10_000


def train_quality(rows: DataFrame, key: str, text: str, *, sample_rows: int = SAMPLE_ROWS, penalty: float = 1e-4) -> QualityModel:
    """Learn from unlabelled texts. Of ``rows``, the driver sees the counts of vote patterns
    and the hashed shapes of ``sample_rows`` texts. An empty table gives a model that calls
    every text good."""
    # The sample is drawn by this hash, which has to differ between texts without an id, too.
    texts = rows.select(F.xxhash64(col(key), col(text)).alias("k"), col(text).alias("t"))
    width = len(HEURISTICS)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(3**width, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                np.add.at(sums, vote(data, offsets) @ 3 ** np.arange(width), 1)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["p", "n"])

    counted = texts.select("t").mapInArrow(votes, "p bigint, n bigint").groupBy("p").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return QualityModel(LabelModel(np.ones(1), np.ones((width, 1, 2))), np.zeros(_FEATURES), 3.0)
    counted = counted.sort_values("p")
    patterns = counted["p"].to_numpy()[:, None] // 3 ** np.arange(width) % 3
    labels = fit_label_model(patterns, counted["n"].to_numpy(float))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[bytes, bytes, float]] = []
            for _, data, offsets in pieces(batch.column(0)):
                good = labels.posterior(vote(data, offsets))
                out += [(f.astype(np.int32).tobytes(), v.astype(np.float32).tobytes(), g) for (f, v), g in zip(_shapes(data, offsets), good, strict=True)]
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.float64()), strict=True)], ["f", "v", "y"])

    # The smallest hashes: one pass to find the bound, and a filter that the scan applies.
    total = int(counted["n"].sum())
    share = min(1.0, sample_rows / total)
    picked = texts.where(F.col("k") < int(-(2**63) + share * (2**64 - 1))) if share < 1 else texts
    sample = picked.select("t").mapInArrow(encode, "f binary, v binary, y double").toPandas()
    if sample.empty:
        return QualityModel(labels, np.zeros(_FEATURES), 3.0)
    features = [np.frombuffer(f, np.int32) for f in sample["f"]]
    starts = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    values = np.concatenate([np.frombuffer(v, np.float32) for v in sample["v"]]).astype(float)
    weights, intercept = fit_logistic(starts, np.concatenate(features).astype(np.int64), values, sample["y"].to_numpy(float), _FEATURES, penalty=penalty, steps=400)
    return QualityModel(labels, weights, intercept)


def score_quality(rows: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """``rows`` with ``quality``, the probability (0 to 1) that a text is good.

    A NULL or very short text offers no evidence and keeps about the score of a usual one.
    Texts are read whole; repeated rows get equal scores; a like-named column is replaced."""
    from pyspark.sql import types as T

    names = [c for c in rows.columns if c != "quality"]
    kept = rows.select(*[col(c) for c in names])
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column(at)))], [*names, "quality"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("quality", T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether a training corpus should keep it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, "text", train_quality(documents, "doc_id", "text"))
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("keep"))
