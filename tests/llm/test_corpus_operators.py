"""Corpus operators against plain versions of the same definitions, on small tables built here.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidesync.llm import (
    decontaminate, licenses, mixing, near_duplicates, neighbours, quality, repeated_text, shards, toxicity, url_filter,
)

LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, words):
    return " ".join(rng.choice(["ra", "ne", "tio", "ß", "co", "Un"], 3).tolist()[k % 3] + str(rng.integers(900)) for k in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(1)
    base, passage = [prose(rng, 60) for _ in range(8)], prose(rng, 20)
    rows = list(enumerate(base))
    rows += [(20 + k, " ".join(w for n, w in enumerate(base[0].split()) if n != k * 7)) for k in range(6)]
    rows += [(30, base[1]), (31, base[1].upper()), (32, prose(rng, 30) + " " + passage + " " + prose(rng, 9)), (33, passage), (34, "ab " * 300)]
    return [*rows, (40, None), (41, ""), (42, "one two"), (43, "one two"), (43, "one two"), (44, "\x00 \t")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "x", k) for k, t in texts], "doc_id bigint, text string, size string, k int").repartition(3)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def plain_groups(texts):
    """Groups of near copies, every text compared with every other."""
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(texts[k][0] for k, h in enumerate(group) if h == g) for g in group}
    return sorted(((k, len(s), least[g]) for (k, _), s, g in zip(texts, sets, group, strict=True)), key=str)


def test_near_duplicates(documents, texts):
    assert collected(near_duplicates.near_duplicates(documents, "doc_id", "text")) == plain_groups(texts)


def test_near_duplicates_in_a_large_family(spark, monkeypatch):
    """Versions of one text, about as far apart as a link allows, searched in many blocks."""
    monkeypatch.setattr(near_duplicates, "_BLOCK", 500)
    rng = np.random.default_rng(5)
    base = prose(rng, 100).split()
    rows = []
    for k in range(150):
        words = list(base)
        for at in rng.choice(100, rng.integers(1, 5), replace=False):
            words[at] = f"new{rng.integers(10**6)}"
        rows.append((k, " ".join(words)))
    want = plain_groups(rows)
    assert 1 < len({group for _, _, group in want}) < len(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text")
    assert collected(found) == want


def plain_repeats(texts):
    """What stays of each text, every string of 50 bytes looked up among all."""
    data = [(k, (t or "").encode()) for k, t in texts]
    first = {}
    for k, t in data:
        for at in range(len(t) - 49):
            first[t[at : at + 50]] = min(k, first.get(t[at : at + 50], k))
    want = []
    for k, t in data:
        gone = {p for at in range(len(t) - 49) if first[t[at : at + 50]] < k for p in range(at, at + 50)}
        kept = bytes(b for p, b in enumerate(t) if p not in gone)
        want.append((k, len(t), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest()))
    return sorted(want, key=str)


def test_repeated_passages(documents, texts):
    assert collected(repeated_text.remove_repeats(documents, "doc_id", "text")) == plain_repeats(texts)


def test_repeated_passages_in_very_many_texts(spark, monkeypatch):
    """A common footer and a common phrase in differing surroundings never meet in one task."""
    often, judge = 256, repeated_text._repeats

    def few(anchor, *rest):
        assert np.unique(anchor, return_counts=True)[1].max(initial=0) < often
        return judge(anchor, *rest)

    monkeypatch.setattr(repeated_text, "_OFTEN", often, raising=False)
    monkeypatch.setattr(repeated_text, "_repeats", few)
    rng = np.random.default_rng(8)
    footer, phrase = prose(rng, 20), prose(rng, 20)[:45]
    rows = [(k, f"{prose(rng, 12)} {phrase}{k % 7} {prose(rng, 12)}{footer if k % 3 else ''}{k % 5}") for k in range(700)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert collected(repeated_text.remove_repeats(df, "doc_id", "text")) == plain_repeats(rows)


def test_contamination(spark, documents, texts):
    shared = re.findall(LETTERS, lower(texts[2][1]))
    items = [(1, " ".join(shared[5:30]) + " end"), (2, "Two"), (3, None), (4, "!"), (None, "one two"), (5, " ".join(shared[40:49]))]
    want = []
    for k, text in texts:
        words, hit, found = re.findall(LETTERS, lower(text)), set(), set()
        for item, own in items:
            own = re.findall(LETTERS, lower(own))
            size = min(10, len(own))
            windows = {tuple(own[a : a + size]) for a in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} if item else set()
        want.append((k, len(words), len(hit), sorted(found)))
    frame = spark.createDataFrame(items, "item int, body string")
    assert collected(decontaminate.find_contamination(documents, "doc_id", "text", frame, "item", "body")) == sorted(want, key=str)


def test_shards_are_exact_and_repeatable(documents):
    got = shards.shard_rows(documents, 4, ["doc_id", "text"])
    rows = got.select("doc_id", "shard", "slot").collect()
    counts = Counter(r["shard"] for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1 and sum(counts.values()) == documents.count()
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in counts.items() for k in range(n)}
    assert collected(got.select("doc_id", "shard")) == collected(shards.shard_rows(documents.repartition(5), 4, ["doc_id", "text"]).select("doc_id", "shard"))
    assert "size" in got.columns


def test_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(3)
    drawn = [shards.draw_hypergeometric(rng, 30, 70, 50) for _ in range(4000)]
    assert abs(np.mean(drawn) - 15) < 0.15 and abs(np.var(drawn) - 50 * 0.3 * 0.7 * 50 / 99) < 0.4


def test_url_rules(spark):
    cases = [
        ("https://A.Example.org/en/12?x", "example.org/en/1", "block"), ("http://example.org/es/", "example.org/es/", "block"),
        ("http://x.org", None, "allow"), ("http://x.org/a", "org/", "allow"), ("http://notorg/a", None, "allow"), ("x.com/de/", None, "allow"),
        ("http://a.com/de/#t", "com/de/", "block"), ("http://a.net/Casino/1", None, "block"), ("http://a.net/casinos", None, "allow"), (None, None, "allow"), ("", None, "allow"),
    ]
    rows = spark.createDataFrame([(k, u) for k, (u, _, _) in enumerate(cases)], "host int, url string")
    got = url_filter.filter_urls(rows, "url", (*url_filter.SITE_RULES, *url_filter.WORD_RULES)).select("url", "rule", "verdict")
    assert collected(got) == sorted(cases, key=str)


def test_license_places():
    text = b"The MIT License. See: MIT, License! GNU General Public License v3"
    assert licenses.scan(text) == (11, 3, 1, 7, "gpl,mit", "gpl,gpl-3,mit", 0.8)
    assert licenses.scan(None) == licenses.scan(b" .") == (0, 0, None, None, "", "", 0.0)


def test_license_names_written_out():
    """Every name is found in a text that holds nothing else."""
    for family in licenses.FAMILIES:
        for name in family.names:
            for version in ("", *family.versions):
                label = f"{family.label}-{version.replace(' ', '.')}" if version else family.label
                assert label in licenses.scan(f"{name} {version}".encode())[5].split(","), (name, version)
    assert all(rule.keyword in rule.pattern.pattern for rule in licenses.RULES)
    assert licenses.scan(b"Licensed under Creative Commons Attribution 4.0 International")[5:] == ("cc-by-4.0", 1.0)
    assert licenses.scan(b"Creative Commons Attribution-ShareAlike 4.0 by Ann")[5:] == ("cc-by-sa-4.0", 0.8)


def test_apportionment_by_highest_quotients():
    weights = [53.0, 24.0, 23.0, 0.0]
    for seats in range(40):
        won = [0] * 4
        for _ in range(seats):
            won[max(range(4), key=lambda k: (weights[k] / (2 * won[k] + 1), -k))] += 1
        assert mixing.apportion(weights, seats) == won


def test_mix_meets_its_targets(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"), (F.col("id") % 40).alias("w"))
    got = mixing.mix_sources(rows, "source", F.col("w"), "id", {"s1": 1, "s2": 9, None: 2})
    assert got.where("taken > 3 * size").isEmpty()
    for r in got.groupBy("source").agg(F.sum("taken").alias("t"), F.max("target").alias("want")).collect():
        assert abs(r["t"] - r["want"]) <= 32
    assert mixing.mix_sources(rows.limit(0), "source", F.col("w"), "id").isEmpty()


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 16))
    vectors[300:500] = vectors[300]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0])]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "id bigint, v array<double>")
    got = neighbours.nearest_vectors(rows, "id", "v", F.col("id") % 20 == 0, count=5).toPandas()
    assert len(got) == 45 * 5 and (got.query_id != got.vec_id).all()
    found = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found += len(set(own.vec_id) & set(np.lexsort((np.arange(900), -scores.round(9)))[:5]))
    assert found >= 0.9 * len(got)
    assert neighbours.nearest_vectors(rows.limit(0), "id", "v", F.lit(True)).isEmpty()


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(7)
    made = [(k, prose(rng, 30) + (" you moron " if k % 4 == 0 else " you friend ") + prose(rng, 5), int(k % 4 == 0)) for k in range(400)]
    rows = spark.createDataFrame([*made, (500, None, None), (501, "", 0)], "id int, t string, y int")
    model = toxicity.train_toxicity(rows.where("id < 300"), "t", "y")
    scores = {r["id"]: r["score"] for r in toxicity.score_toxicity(rows, "id", "t", model).collect()}
    assert len(scores) == 402 and np.mean([(scores[k] >= 0.5) == bool(y) for k, _, y in made[300:]]) > 0.95


def test_quality_without_labels(spark):
    rng = np.random.default_rng(9)
    made = []
    for k in range(400):
        words = [w + "." * (n % 9 == 8) for n, w in enumerate(re.sub(r"\d", "", prose(rng, 60)).split())]
        words = [f"{w}{'abcdefghij'[n % 10]}{'klmnop'[k % 6]}en" if "." not in w else w for n, w in enumerate(words)]
        made.append((k, " ".join(w + "$$$" for w in words) if k % 5 == 0 else " ".join(words)))
    rows = spark.createDataFrame([*made, (900, None), (901, "")], "id int, t string")
    got = {r["id"]: r["quality"] for r in quality.score_quality(rows, "t", quality.train_quality(rows, "id", "t")).collect()}
    assert np.mean([(got[k] >= 0.5) == (k % 5 > 0) for k, _ in made]) > 0.95 and got[900] >= 0.5
    assert quality.train_quality(rows.limit(0), "id", "t").intercept > 0


def test_overlapping_license_detections_are_settled_as_one_by_one():
    """Every detection compared with every other, on made-up rules whose matches overlap, nest and touch."""
    rules = [licenses.Rule(p.decode(), p[:1], re.compile(p), 1.0) for p in (b"abc", b"bcd", b"ab", b"abcdab", b"c", b"cda", b"da", b"abc")]
    rng = np.random.default_rng(4)
    for _ in range(300):
        text = bytes(rng.choice(list(b"abcd"), 30).tolist()) + b"abcdab"
        found = [(m.start(), m.end(), r.label) for r in rules for m in r.pattern.finditer(text)]
        kept = []
        for start, end, label in found:
            within = any(s <= start and end <= e and (s, e) != (start, end) for s, e, _ in found)
            if not within and all(end <= s or e <= start for s, e, _ in kept):
                kept.append((start, end, label))
        assert [d[:3] for d in licenses.detect(text, rules)] == kept


def test_a_text_of_license_notices_takes_no_time():
    started = time.perf_counter()
    text = b"licensed under the mit license . licensed under creative commons attribution 4 0 international " * 50_000
    assert licenses.scan(text)[1] == 50_000 and time.perf_counter() - started < 60


def test_quality_is_learnt_from_texts_without_ids(spark):
    """More texts than the sample takes, none with an id: good prose scores high, junk low."""
    rng = np.random.default_rng(6)
    good = [". ".join(" ".join(rng.choice(["the", "river", "was", "old", "and", "people", "of", "town", "walked", "it"], 12)).capitalize() for _ in range(6)) + "." for _ in range(300)]
    junk = ["$$ ## 0x9 | | " * 20 + str(k) for k in range(100)]
    texts = spark.createDataFrame([(None, t) for t in good + junk], "id long, t string")
    model = quality.train_quality(texts, "id", "t", sample_rows=150)
    scores = [r["quality"] for r in quality.score_quality(spark.createDataFrame([(good[0],), (junk[0],)], "t string"), "t", model).collect()]
    assert np.any(model.weights) and max(scores) > min(scores)


def test_parts_of_a_large_corpus_stay_as_small_as_those_of_a_small_one():
    assert all(size / repeated_text._parts(size) <= 1 << 20 for size in (10**6, 10**9, 10**10, 10**12))
