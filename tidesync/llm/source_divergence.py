"""How far the sources of a corpus differ in the words they use.

Every source gives each term a share, smoothed so that a missing term has a small one too. Two
sources differ by the sum of the differences of their shares over all terms. Most terms are missing
from most sources, where the share is the same small number, so that only what differs from it is
added up: first what a term adds by being in one source, whatever the other, then a correction for
each pair of sources that both hold it. For the corrections terms become rows of sources with their
shares, in a fixed order of sources, and the rows become a frequent-pattern tree: rows that begin
alike share a path, and each node meets each of its ancestors once for all rows that pass it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.words import LOWER, cut_spans, find_words, hash_spans, mix, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

_BYTES = np.arange(256)
#: Letters and every byte of a non-ASCII character (for lower-cased text).
LETTERS = (_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122))
#: What a share of 1 counts as, and what is added to each count before shares are taken.
WHOLE, ADDED = 1_000_000_000, 5
#: Bytes of text whose terms are counted together in a task.
COUNT_BYTES = 16 << 20
#: Pair corrections that a task gathers before it adds up equal pairs.
GATHERED = 1 << 20
#: Documents of a language that must hold a term, and terms listed for each source.
LEAST_DOCUMENTS, LISTED = 30, 50


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each language and source, and the texts that hold it there."""
    names = ["lang", "source", "term"]

    def added(found: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(found).group_by(names).aggregate([("count", "sum"), ("texts", "sum")])
        return sums.rename_columns([*names, "count", "texts"]).to_batches()

    found, held = [], 0
    for batch in batches:
        langs, sources = (batch.column(c).dictionary_encode() for c in (0, 1))
        group = langs.indices.to_numpy().astype(np.uint64) * np.uint64(len(batch)) + sources.indices.to_numpy().astype(np.uint64)
        for row, data, offsets in pieces(batch.column(2)):
            data = LOWER[data]
            starts, ends, first = find_words(data, offsets, LETTERS)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            # A cell is a term in a group; each text counts once for it.
            cell = mix(hash_spans(data, starts, ends) + mix(group[row + owner] + np.uint64(1)))
            once = np.unique(mix(cell + owner.astype(np.uint64)), return_index=True)[1]
            _, place, texts = np.unique(cell[once], return_index=True, return_counts=True)
            _, count = np.unique(cell, return_counts=True)
            place = once[place]
            text = pa.array(row + owner[place])
            found.append(
                pa.table([batch.column(0).take(text), batch.column(1).take(text), cut_spans(data, starts[place], ends[place]), count, texts], [*names, "count", "texts"])
            )
            held += len(data)
            if held >= COUNT_BYTES:
                yield from added(found)
                found, held = [], 0
    if found:
        yield from added(found)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count, as a whole number, rounded down once and exact before."""
    part = (count + ADDED).cast("decimal(28,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", part, F.greatest(total + ADDED * terms, F.lit(1)).cast("decimal(28,0)")) + 1


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What pairs of sources that share terms add to their difference, from sorted rows of terms.

    Sorted rows run through their tree from left to right, so only the path to the present row is
    kept. A node that no later row can pass has its full multiplicity, and meets its ancestors then.
    """
    path, passed, lang = np.zeros((64, 3), np.int64), [], None
    pairs, held = [], 0

    def close(depth: int) -> int:
        met = 0
        while len(passed) > depth:
            times, at = passed.pop(), len(passed)
            if at:
                passed[-1] += times
                source, own, without = path[at]
                sources, others, missing = path[:at].T
                value = abs(own - others) - abs(own - missing) - abs(without - others) + abs(without - missing)
                pairs.append(np.stack([sources, np.full(at, source), value * times]))
                met += at
        return met

    def added() -> Iterator[pa.RecordBatch]:
        if pairs:
            a, b, value = np.concatenate(pairs, axis=1)
            order = np.lexsort((b, a))
            a, b, value = a[order], b[order], value[order]
            new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(new), pa.string()), pa.array(a[new]), pa.array(b[new]), pa.array(np.add.reduceat(value, new))], ["lang", "a", "b", "value"]
            )
            pairs.clear()

    for batch in batches:
        rows = batch.column(1)
        places = rows.offsets.to_numpy()
        nodes = np.stack([rows.values.field(k).to_numpy() for k in range(3)], axis=1)
        for k, (name, times) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            row = nodes[places[k] : places[k + 1]]
            if name != lang:
                close(0)
                yield from added()
                lang, held = name, 0
            shared = min(len(row), len(passed))
            differs = np.flatnonzero((row[:shared] != path[:shared]).any(axis=1))
            shared = int(differs[0]) if len(differs) else shared
            held += close(shared)
            if held >= GATHERED:
                yield from added()
                held = 0
            if len(row) > len(path):
                path = np.concatenate([path, np.zeros((len(row), 3), np.int64)])
            path[shared : len(row)] = row[shared:]
            passed.extend([0] * (len(row) - shared))
            passed[-1] += times
    close(0)
    yield from added()


def compare_sources(documents: DataFrame, lang: str, source: str, text: str, least: int = LEAST_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """Per language and source its distance to every other source of the language (``part`` is
    ``pair``) and the terms it uses more than the language as a whole (``part`` is ``term``).

    Terms are runs of letters and non-ASCII characters, ASCII letters lower-cased; a language keeps
    those that at least ``least`` of its texts hold. A share is a count plus 5, in billionths of all
    kept counts so smoothed, rounded down, plus 1. ``value`` is the sum of the differences between
    the shares of two sources, or the difference for one term, and ``rank`` orders it, largest first,
    equal ones by ``item``; only the first ``listed`` terms are returned. NULL in any column counts
    as empty text. A source without terms is compared too; a language without kept terms has
    distances of 0. Repeated rows count each time. Other columns are not read.
    """
    rows = documents.select(*[F.coalesce(col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "t"))])
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, count bigint, texts bigint")
    cells = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))
    kept = cells.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("count").alias("all"), F.collect_list(F.struct("source", "count")).alias("cells"))
    kept = reliable_checkpoint(kept.where(F.col("texts") >= least).drop("texts"))
    each = kept.select("lang", "term", "all", F.inline("cells"))

    # One row for each language and source, a short table.
    sizes = each.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.count("*").alias("held"))
    totals = kept.groupBy("lang").agg(F.sum("all").alias("lang_n"), F.count("*").alias("terms"))
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(totals, "lang", "left").fillna(0)
    without = _share(F.lit(0).cast("bigint"), F.col("n"), F.col("terms"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("held"), "source")).cast("bigint")
    groups = reliable_checkpoint(groups.withColumns({"without": without, "place": place}))

    shares = each.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("n"), F.col("terms")))
    usual = _share(F.col("all"), F.col("lang_n"), F.col("terms"))
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - usual).alias("value")).where("value > 0")
    by_value = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = terms.withColumn("rank", by_value).where(F.col("rank") <= listed)

    paths = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("place", "share", "without"))).alias("row"))
    paths = paths.groupBy("lang", "row").agg(F.count("*").alias("times")).repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
    both = paths.mapInArrow(_pair_corrections, "lang string, a bigint, b bigint, value bigint")

    # What a term in one source adds whatever the other holds: its share less the other's share
    # without it, and twice what that falls short of 0.
    one = shares.groupBy("lang", F.col("place").alias("a"), F.col("without").alias("without_a"), "share").agg(F.count("*").alias("times"))
    other = groups.select("lang", F.col("place").alias("b"), F.col("without").alias("without_b"))
    short = one.join(other, (one["lang"] == other["lang"]) & (F.col("a") != F.col("b")) & (F.col("share") < F.col("without_b")))
    short = short.select(one["lang"], "a", "b", (2 * F.col("times") * (F.col("without_b") - F.col("share"))).alias("value"))
    summed = one.groupBy("lang", F.col("a").alias("place")).agg(F.sum(F.col("times") * F.col("share")).alias("summed"))

    added = both.unionByName(short).select("lang", F.explode(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value"))).alias("x"))
    added = added.select("lang", "x.*").groupBy("lang", "a", "b").agg(F.sum("value").alias("added"))
    ends = groups.join(summed, ["lang", "place"], "left").fillna(0)
    a, b = (ends.select("lang", "terms", *[F.col(c).alias(f"{c}_{x}") for c in ("source", "place", "without", "held", "summed")]) for x in "ab")
    # As if every term were missing from both; then one side at a time for the terms that it holds.
    apart = F.abs(F.col("without_a") - F.col("without_b"))
    base = F.col("terms") * apart + sum(
        F.col(f"summed_{x}") - F.col(f"held_{x}") * (F.col(f"without_{y}") + apart) for x, y in ("ab", "ba")
    )
    pairs = a.join(b.drop("terms"), "lang").where("place_a != place_b")
    pairs = pairs.join(added.select("lang", F.col("a").alias("place_a"), F.col("b").alias("place_b"), "added"), ["lang", "place_a", "place_b"], "left")
    value = (base + F.coalesce("added", F.lit(0))).alias("value")
    pairs = pairs.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), value)
    return pairs.withColumn("rank", by_value).unionByName(terms)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of the documents lie apart in each language, and the terms that set each apart."""
    return compare_sources(read_table(spark, data_dir, "documents"), "lang", "source", "text")
