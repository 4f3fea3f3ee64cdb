"""Ranked search, the class model and the divergence audit against plain versions of what they compute."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tidesync.llm.class_model import CLASSES, _tokens, score_texts, train_class_model
from tidesync.llm.lexical_search import search_texts
from tidesync.llm.source_divergence import compare_sources

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two vocabularies, with copies, NULLs, blanks, signs only and one very long text."""
    draw = random.Random(7)
    words = [[f"{a}{b}{c}" for a in "bdk" for b in "aeé" for c in ("", "n", "r7")], [f"{a}{b}" for a in ("st", "Gr", "pl") for b in ("o", "um", "ün", "it")]]
    rows = [" ".join(draw.choices(words[i % 2], weights=range(len(words[i % 2]), 0, -1), k=draw.choice((1, 3, 20, 60)))) + "." for i in range(150)]
    rows += [rows[0]] * 5 + [None, "", "  \t", "... !!", "ABC abc Äbc äbc", " ".join(draw.choices(words[0], k=20_000))]
    return rows


def _plain_search(documents, queries, k):
    counted = [(key, Counter(_terms(text))) for key, text in documents]
    holding = Counter(t for _, c in counted for t in c)
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    out = []
    for name, text in queries:
        scores = []
        for key, c in counted:
            m = 75 + 25 * c.total() * n // max(total, 1)
            gain = [math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t]]
            scores.append((-sum(gain), key is None, key or 0))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(name, rank, None if none else key, -score) for rank, (score, none, key) in enumerate(best, 1)]
    return out


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_search_finds_the_best_documents(spark, texts, k):
    documents = [(i if i != 3 else None, t) for i, t in enumerate(texts)]
    queries = [("a", texts[2]), ("b", texts[1]), ("a", "ban ban kér7 unseen"), (None, "plum"), ("none", None), ("signs", "?!")]
    found = search_texts(
        spark.createDataFrame([(*d, "x") for d in documents], "id long, body string, score string").repartition(3), "id", "body",
        spark.createDataFrame(queries, "item string, body string"), "item", "body", k,
    )
    assert _sorted(found.collect()) == _sorted(_plain_search(documents, queries, k))


def test_search_over_several_shards_and_query_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr("tidesync.llm.lexical_search.QUERY_BLOCK", 2)
    documents, queries = list(enumerate(texts)), [(i, texts[i]) for i in range(5)]
    found = search_texts(spark.createDataFrame(documents, "id long, t string").repartition(5), "id", "t", spark.createDataFrame(queries, "q long, t string"), "q", "t", 4)
    assert _sorted(found.collect()) == _sorted(_plain_search(documents, queries, 4))


def test_search_without_documents_or_queries(spark):
    none, some = spark.createDataFrame([], "id long, t string"), spark.createDataFrame([(1, "ban")], "id long, t string")
    assert search_texts(none, "id", "t", some, "id", "t").collect() == []
    assert search_texts(some, "id", "t", none, "id", "t").collect() == []


def _words(text: str | None) -> list[str | None]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER)), None]


@pytest.mark.parametrize("held", [1 << 20, 10])
def test_class_model_counts_and_beats_word_counts(spark, texts, monkeypatch, held):
    """With few held words most counts come from the joined table; the results stay the same."""
    monkeypatch.setattr("tidesync.llm.class_model.HELD", held)
    monkeypatch.setattr("tidesync.llm.class_model.CLUSTERED", min(held, 20))
    trained, rest = texts[:120], texts[120:]
    model = train_class_model(spark.createDataFrame([(t,) for t in trained], "t string"), "t")
    got = score_texts(spark.createDataFrame([(i, t, 0.0) for i, t in enumerate([*rest, rest[0]])], "id long, t string, score double"), "id", "t", model).collect()
    counts = Counter(w for t in trained for w in _words(t))
    n, v = counts.total(), len(counts)
    assert (model.tokens, model.words) == (n, v)
    assert len(got) == len(rest) + 1
    for row in got:
        words = _words([*rest, rest[0]][row["id"]])
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(w in counts for w in words))
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert row["perplexity"] == pytest.approx(10 ** (-row["score"] / len(words)))
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)


def test_class_model_probabilities_sum_to_one(spark):
    """After any word, all known words, the end of the text and one unknown word of each look share all probability."""
    texts = ["ba ba do ba", "do ki. ba7", "ki. do"] * 3
    model = train_class_model(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    looks = ["x", "x1", "ä", "ä1", "x.", "x1.", "ä.", "ä1."]
    nexts = [f"ba {w}" for w in ("ba", "do", "ki.", "ba7", *looks)]
    scores = {r["t"]: r["score"] for r in score_texts(spark.createDataFrame([(t, t) for t in ["ba", *nexts]], "t string, u string"), "t", "u", model).collect()}
    end = 10.0 ** model.follows[:, -1]
    of = dict(zip(model.held.tolist(), model.classes.tolist(), strict=True))
    assert len(of) == 4 and (10.0 ** model.follows).sum(1) == pytest.approx(1)
    # The probability of a two-word text holds that of its end, which depends on the last word's class.
    total = 0.0
    for text in nexts:
        _, words, look, _, _ = next(_tokens(pa.array([text])))
        classes = [of.get(int(w), -1) if of.get(int(w), -1) >= 0 else CLASSES + int(k) for w, k in zip(words, look, strict=True)]
        first = scores["ba"] - math.log10(end[classes[0]])
        total += 10 ** (scores[text] - first - math.log10(end[classes[1]]))
    assert total + end[classes[0]] == pytest.approx(1)


def test_class_model_without_texts(spark):
    model = train_class_model(spark.createDataFrame([], "t string"), "t")
    got = score_texts(spark.createDataFrame([(1, "ba do"), (None, None)], "id long, t string"), "id", "t", model).collect()
    assert {(r["id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in got} == {(1, 3, 0, 0.0), (None, 1, 0, 0.0)}
    assert all(math.isfinite(r["score"]) for r in got)


def _plain_divergence(rows, least, listed):
    counts, holding = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", t) for a, b, t in rows):
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)))
        counts[lang][source] += terms
        holding[lang].update(terms.keys())
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in holding[lang].items() if n >= least]

        def shares(c, kept=kept):
            n = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // n for t in kept}

        own, usual = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            apart = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            more = sorted((usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t])[:listed]
            out += [(lang, s, part, i.decode(), -v, r) for part, found in (("pair", apart), ("term", more)) for r, (v, i) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("least", [1, 4, 1000])
def test_divergence_of_sources(spark, texts, least):
    draw = random.Random(3)
    rows = [(draw.choice(("en", "en", "de", None)), draw.choice(("a", "a", "a", "b", "ü", "", None)), t) for t in texts * 2]
    rows += [("xx", "only", "ban"), ("en", "silent", None)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(3)
    got = compare_sources(frame, "lang", "source", "text", least, 6)
    assert _sorted(got.collect()) == _sorted(_plain_divergence(rows, least, 6))


def test_divergence_without_rows(spark):
    assert compare_sources(spark.createDataFrame([], "l string, s string, t string"), "l", "s", "t").collect() == []
