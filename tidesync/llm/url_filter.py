"""Allow or block web pages by URL rules.

A rule is a regular expression over host and path. Running every expression on every
URL would cost rules times URLs, so each rule is filed under the rarest word that any
URL it fits must hold; a URL's words fetch its few candidate rules, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.sources.tables import read_table

#: Host and path after the first "://".
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host followed by path. ``words`` are whole words that
    every fitting URL holds (none: the rule is tried on every URL). A higher ``rank`` wins."""

    name: str
    action: str
    pattern: str
    words: tuple[str, ...]
    rank: int
    site: bool


def site_rule(text: str, action: str) -> UrlRule:
    """A host with the start of a path, as ``example.org/en/``; it fits subdomains too. The longest one wins."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    if re.search(r"[a-zA-Z0-9]$", text):
        words = words[:-1]  # the URL's word may go on
    quoted = re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)
    return UrlRule(text, action, rf"^([^/]*\.)?{quoted}", tuple(words), 1_000_000 + len(text), True)


def word_rule(word: str, action: str = "block") -> UrlRule:
    """A whole word anywhere in host or path; it counts only where no site rule fits."""
    return UrlRule(word, action, rf"(?i)(^|[^a-z0-9]){word}([^a-z0-9]|$)", (word,), len(word), False)


SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)
#: Adult, gambling and piracy sites, and pages without prose.
WORD_RULES = tuple(
    word_rule(w)
    for w in (
        "adult", "bet", "betting", "cart", "casino", "checkout", "crack", "escort", "hentai", "keygen", "login",
        "nsfw", "poker", "porn", "signin", "signup", "slots", "torrent", "warez", "webcam", "xxx",
    )
)


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def _rule_value(rule: UrlRule) -> Column:
    return F.struct(
        F.lit(rule.rank).alias("rank"), F.lit(rule.name).alias("name"), F.lit(rule.action).alias("action"),
        F.lit(rule.pattern).alias("pattern"), F.lit(rule.site).alias("site"),
    )


def filter_urls(rows: DataFrame, url: str, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``rows`` with ``host``, ``path``, ``rule`` (the deciding site rule, else NULL) and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, its ASCII letters
    lower-cased; the path goes on to the next ``?`` or ``#``. A URL that is NULL or has no ``://``
    has neither and gets ``default``. Of rules with one rank the greater name wins. Every row is
    judged alone, so repeated rows agree; like-named columns are replaced. The rules travel
    with the plan: keep them to some thousands.
    """
    made = ("host", "path", "rule", "verdict")
    parts = rows.select(
        *[col(c) for c in rows.columns if c not in made or c == url],
        F.translate(F.coalesce(F.regexp_extract(col(url), _PARTS, 1), F.lit("")), _UPPER, _LOWER).alias("_host"),
        F.coalesce(F.regexp_extract(col(url), _PARTS, 2), F.lit("")).alias("_path"),
    )
    address = F.concat("_host", "_path")
    known = sorted({w for r in rules for w in r.words})
    seen = (
        parts.select(F.explode(_words(address)).alias("word")).where(F.col("word").isin(known)).groupBy("word").count()
    )
    often = {r["word"]: r["count"] for r in seen.collect()}  # one row for each word of the rules at most
    filed: dict[str, list[UrlRule]] = {"": []}
    for rule in rules:
        filed.setdefault(min(rule.words, key=lambda w: (often.get(w, 0), w), default=""), []).append(rule)
    index = F.create_map(*[x for w, own in filed.items() if own for x in (F.lit(w), F.array(*map(_rule_value, own)))])
    words = F.filter(F.array_union(_words(address), F.array(F.lit(""))), lambda w: w.isin([w for w, own in filed.items() if own]))
    candidates = F.flatten(F.transform(words, lambda w: index[w]))
    fitting = F.filter(candidates, lambda r: F.rlike(address, r["pattern"]))
    return (
        parts.withColumn("_best", F.array_max(fitting))
        .withColumns({
            "host": F.col("_host"), "path": F.col("_path"),
            "rule": F.when(F.col("_best.site"), F.col("_best.name")),
            "verdict": F.coalesce("_best.action", F.lit(default)),
        })
        .drop("_host", "_path", "_best")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, "url", (*SITE_RULES, *WORD_RULES)).select("page_id", "host", "path", "rule", "verdict")
