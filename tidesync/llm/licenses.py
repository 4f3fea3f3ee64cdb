"""Find license texts and notices in documents.

Every license family is described by a few facts; from them an ordered list of some hundred
signature rules is built. A rule's regular expression runs only on texts that hold the
rule's keyword. Where detections overlap, the rule with the higher priority stays, and one
that lies within another's span goes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidesync.sources.tables import read_table

#: Everything between words of lower-cased text.
_GAPS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases whose every occurrence is counted, with the label each one gives.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))


@dataclass(frozen=True)
class Family:
    """``names`` as written in notices; ``versions`` with single digits."""

    label: str
    names: tuple[str, ...]
    versions: tuple[str, ...] = ()


FAMILIES = (
    Family("agpl", ("gnu affero general public license", "affero general public license"), ("1", "3")),
    Family("lgpl", ("gnu lesser general public license", "lesser general public license"), ("2 1", "3")),
    Family("gpl", ("gnu general public license", "general public license"), ("1", "2", "3")),
    Family("gfdl", ("gnu free documentation license",), ("1 1", "1 2", "1 3")),
    Family("apache", ("apache software license", "apache license"), ("1 0", "1 1", "2 0")),
    Family("mpl", ("mozilla public license",), ("1 0", "1 1", "2 0")),
    Family("epl", ("eclipse public license",), ("1 0", "2 0")),
    Family("cddl", ("common development and distribution license",), ("1 0", "1 1")),
    Family("eupl", ("european union public licence", "european union public license"), ("1 1", "1 2")),
    Family("osl", ("open software license",), ("1 0", "2 1", "3 0")),
    Family("afl", ("academic free license",), ("2 1", "3 0")),
    Family("artistic", ("artistic license",), ("1 0", "2 0")),
    Family("ofl", ("sil open font license",), ("1 0", "1 1")),
    Family("bsl", ("boost software license",), ("1 0",)),
    Family("zpl", ("zope public license",), ("2 0", "2 1")),
    Family("cc-by-nc-nd", ("creative commons attribution noncommercial noderivatives", "cc by nc nd"), ("3 0", "4 0", "3", "4")),
    Family("cc-by-nc-sa", ("creative commons attribution noncommercial sharealike", "cc by nc sa"), ("3 0", "4 0", "3", "4")),
    Family("cc-by-nc", ("creative commons attribution noncommercial", "cc by nc"), ("3 0", "4 0", "3", "4")),
    Family("cc-by-nd", ("creative commons attribution noderivatives", "cc by nd"), ("3 0", "4 0", "3", "4")),
    Family("cc-by-sa", ("creative commons attribution sharealike", "cc by sa"), ("3 0", "4 0", "3", "4")),
    Family("cc-by", ("creative commons attribution", "cc by"), ("3 0", "4 0", "3", "4")),
    Family("cc0", ("cc0 universal", "cc0"), ("1 0", "1")),
    Family("bsd", ("3 clause bsd license", "2 clause bsd license", "new bsd license", "simplified bsd license", "bsd license")),
    Family("mit", ("mit license",)),
    Family("isc", ("isc license",)),
    Family("zlib", ("zlib license", "zlib libpng license")),
    Family("unlicense", ("the unlicense",)),
    Family("wtfpl", ("do what the fuck you want to public license",)),
)

#: Sentences that only one license holds.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
)


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on text that holds ``keyword``; earlier rules have priority."""

    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    certainty: float


def _rule(label: str, keyword: str, pattern: str, certainty: float) -> Rule:
    return Rule(label, keyword.encode(), re.compile(rf"(?<= ){pattern}(?= )".encode()), certainty)


def signature_rules() -> list[Rule]:
    """Surest first: typical sentences, then names in a grant with a version, in a grant
    without one, with a version alone, and bare names."""
    grant = r"(?:licensed|released|distributed|available|provided|published) under (?:the )?(?:terms of (?:the )?)?"
    out = [_rule(label, text, text, 1.0) for label, text in SENTENCES]
    tail = {v: rf"(?: license| licence)?(?: international)?(?: version| v)? ?v?{v}(?: or (?:any )?later)?" for f in FAMILIES for v in f.versions}
    for before, versioned, certainty in ((grant, True, 1.0), (grant, False, 0.9), ("", True, 0.8), ("", False, 0.6)):
        for family in FAMILIES:
            for name in family.names:
                for version in sorted(family.versions, key=len, reverse=True) if versioned else ("",):
                    label = f"{family.label}-{version.replace(' ', '.')}" if version else family.label
                    out.append(_rule(label, name, before + name + tail.get(version, ""), certainty))
    return out


RULES = tuple(signature_rules())


def detect(text: bytes, rules: Sequence[Rule] = RULES) -> list[tuple[int, int, str, float]]:
    """Detections in normalised text (words between single blanks, one at either end) as
    ``(start, end, label, certainty)``, without those that an earlier rule overlaps or
    whose span lies within another's."""
    present: dict[bytes, bool] = {}
    found = []
    for rank, rule in enumerate(rules):
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in text
        if present[rule.keyword]:
            found += [(rank, m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    # By start, longest first: what ends no later than a span before it lies within that one.
    inner, reach = set(), -1
    for start, end in sorted({(start, end) for _, start, end, _ in found}, key=lambda span: (span[0], -span[1])):
        if end <= reach:
            inner.add((start, end))
        reach = max(reach, end)
    kept: list[tuple[int, int, str, float]] = []
    taken: list[tuple[int, int]] = []  # of those kept, sorted; they do not overlap
    for _, start, end, rule in found:  # in order of priority
        at = bisect_left(taken, (end, 0))
        if (start, end) not in inner and (at == 0 or taken[at - 1][1] <= start):
            taken.insert(at, (start, end))
            kept.append((start, end, rule.label, rule.certainty))
    return kept


#: No rule can match a text without one of these.
_ANY = re.compile(b"licen[sc]e|cc by|cc0|creative commons|permi(?:ssion|tted)|public domain|rights reserved|altered source")


def scan(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of :data:`PHRASES`, first and last such place, their labels, all labels, best certainty."""
    flat = b" " + _GAPS.sub(b" ", (text or b"").lower()).strip(b" ") + b" "
    words = flat.count(b" ") - 1 if len(flat) > 2 else 0
    if not _ANY.search(flat):
        return words, 0, None, None, "", "", 0.0
    places, base = [], set()
    for phrase, label in PHRASES:
        needle = b" " + phrase.encode() + b" "
        at = flat.find(needle)
        while at >= 0:
            places.append(at)
            base.add(label)
            at = flat.find(needle, at + 1)
    detected = detect(flat)
    ends = [flat.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
    labels = base | {label for _, _, label, _ in detected}
    score = max([c for _, _, _, c in detected] + [0.6] * bool(base), default=0.0)
    return words, len(places), ends[0], ends[1], ",".join(sorted(base)), ",".join(sorted(labels)), score


_COLUMNS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
)


def scan_licenses(rows: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each row of ``rows``: its key, its number of words, how often and where the
    base phrases stand, their labels, all labels found, and how sure the surest one is.

    A NULL or empty text has no words, labels or places and the score 0. Other columns are not
    read, repeated rows give repeated results, and texts are read whole."""
    from tidesync.functions.names import col

    kind = rows.select(col(key)).schema[0].dataType.simpleString()
    names = [c.split()[0] for c in _COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = [scan(t.as_buffer().to_pybytes() if t.is_valid else None) for t in batch.column(1)]
            columns = list(zip(*found, strict=True)) or [()] * len(kinds)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["_key", *names])

    found = rows.select(col(key).alias("_key"), col(text).alias("_text")).mapInArrow(run, f"_key {kind}, {_COLUMNS}")
    return found.withColumnRenamed("_key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document of the corpus."""
    return scan_licenses(read_table(spark, data_dir, "documents"), "doc_id", "text")
