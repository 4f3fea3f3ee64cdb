"""Groups of documents whose word 5-grams overlap by a Jaccard similarity of at least 0.75.

Documents with equal 5-gram sets form one class. Similar classes meet through min-hash
bands; each class is first compared with the usual leaders of its bands only, which already
joins most copies into groups. The rest is done with a token-group matrix: every group has the
union of its members' 5-grams as a row of bits, and a group is opened for a class only if
that union can hold enough of its 5-grams. All links are checked on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.components import connected_components
from tidesync.llm.hash_filter import build_filter, may_hold
from tidesync.llm.words import LOWER, UNSPACED, find_words, hash_runs, hash_spans, mix, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

GRAM = 5
#: Two sets at similarity s share none of the bands with a chance of (1 - s ** ROWS) ** BANDS: 2e-7 at 0.75, 1e-14 at 0.85.
BANDS, ROWS = 40, 4
#: Bits of a row of the token-group matrix, in 64-bit columns.
COLUMNS = 32
#: Grams of a group's members that are searched at once; a larger group is dealt over several tasks.
_BLOCK = 1 << 18
#: Grams whose frequency is taken into account, at most.
_FREQUENT = 1 << 19
#: Leaders that a class is compared with to find its group. More only save work later.
_LEADERS = 3
_PARTS = [f"u{k}" for k in range(COLUMNS)]
_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the word 5-grams of each text, text after text, and where each begins.
    A shorter text counts as one gram."""
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, UNSPACED)
    words, counts = hash_spans(data, starts, ends), np.diff(first)
    grams = hash_runs(words, GRAM)
    sets = []
    for at, n in zip(first[:-1], counts, strict=True):
        if n >= GRAM:
            sets.append(np.unique(grams[at : at + n - GRAM + 1]))
        else:
            sets.append(mix(hash_runs(words[at : at + n], n) + np.uint64(n)) if n else words[:0])
    return np.concatenate([*sets, words[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _classes(grams: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for each set; an empty set takes that of its key, as it equals no other."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)))])
    sizes = np.diff(bounds)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)), mix(keys)).view(np.int64)


def _bands(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Band keys of non-empty sets, a row for each."""
    small, begin = (grams >> np.uint64(32)).astype(np.uint32), bounds[:-1]
    out = np.zeros((len(begin), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(begin), band, np.uint64)
        for k in range(band * ROWS, (band + 1) * ROWS):
            key = mix(key + np.minimum.reduceat(small * _FACTORS[k] + _SHIFTS[k], begin))
        out[:, band] = key
    return out


def _pack(grams: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, enough to tell apart the grams of two texts."""
    return (grams >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def _outside(own: str, other: str) -> Column:
    """At least so many grams of ``own`` are missing in ``other``: its bits that the other lacks."""
    return sum((F.bit_count(F.col(f"{own}.{p}").bitwiseAND(F.bitwise_not(F.col(f"{other}.{p}")))) for p in _PARTS), F.lit(0))


def _verified(pairs: DataFrame, bits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough. The bits rule out most others,
    so that few sets have to travel."""
    most = F.least(F.col("x.n") - _outside("x", "y"), F.col("y.n") - _outside("y", "x"))
    pairs = (
        pairs.join(bits.alias("x"), F.col("a") == F.col("x.cls")).join(bits.alias("y"), F.col("b") == F.col("y.cls"))
        .where((100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))).select("a", "b")
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = _unpack(x.as_py()), _unpack(y.as_py())
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                fits.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(fits, pa.bool_()))

    one, other = (sets.select(F.col("cls").alias(c), F.col("grams").alias(f"{c}s")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "as", "bs").mapInArrow(check, "a bigint, b bigint")


def _rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """``gram``, ``cls`` and ``grp`` for the rarest grams of each set: so many that two sets which are
    similar enough must have one of them in common, whatever the order, if it is one for all.

    The order puts the most frequent grams of a sample last, so that what many texts quote brings no
    two of them together. The sample only decides how much work is left."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([_unpack(g.as_py()) for g in batch.column(0)] or [np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])

    counted = sets.where(F.pmod("cls", F.lit(4)) == 0).select("grams").mapInArrow(explode, "gram bigint").groupBy("gram").count()
    often = counted.where("count > 1").orderBy(F.desc("count"), "gram").limit(_FREQUENT).toArrow()
    known, counts = often["gram"].to_numpy().view(np.uint64), often["count"].to_numpy()
    order = np.argsort(known)
    known, counts = np.append(known[order], np.uint64(2**64 - 1)), np.append(counts[order], 0)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for packed in batch.column(2):
                grams = _unpack(packed.as_py())
                at = np.searchsorted(known, grams)
                rank = np.lexsort((grams, np.where(known[at] == grams, counts[at], 0)))
                kept.append(grams[rank[: len(grams) + percent * len(grams) // -100 + 1]])
            row = pa.array(np.repeat(np.arange(len(kept)), [len(k) for k in kept]))
            grams = np.concatenate([*kept, np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row)], ["gram", "cls", "grp"])

    return sets.select("cls", "grp", "grams").mapInArrow(rarest, "gram bigint, cls bigint, grp bigint").distinct()


def _search_groups(opened: DataFrame, member: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` from each class ``a`` in ``opened`` to the components of similar members of ``grp``.

    Members of a group are dealt into blocks and the classes that ask into shares. Every share
    meets every block once, so that sets travel by the block and never by the pair."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            places = zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True)
            for at, asking, own, packed in zip(places, *[batch.column(k).to_pylist() for k in (3, 4, 5)], strict=True):
                grams = _unpack(packed)
                if at != place:
                    place, held, index = at, [], None
                if not asking:
                    held.append((own, grams))
                    continue
                if index is None:
                    sizes = np.array([len(g) for _, g in held], np.int64)
                    every = np.concatenate([np.zeros(0, np.uint64), *[g for _, g in held]])
                    order = np.argsort(every, kind="stable")
                    index = every[order], np.repeat(np.arange(len(held)), sizes)[order], sizes, np.array([c for c, _ in held], np.int64)
                every, owner, sizes, components = index
                begin, end = np.searchsorted(every, grams), np.searchsorted(every, grams, "right")
                counts = end - begin
                hits = np.repeat(end - np.cumsum(counts), counts) + np.arange(counts.sum())
                shared = np.bincount(owner[hits], minlength=len(sizes))
                near = np.unique(components[100 * shared >= percent * (len(grams) + sizes - shared)])
                found.append((np.full(len(near), own), near))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    shares = opened.groupBy("grp").agg(F.first("blocks").alias("blocks"), F.ceil(F.sum("n") / (4 * _BLOCK)).cast("int").alias("shares"))

    def dealt(value: str, parts: str) -> Column:
        return F.pmod(F.xxhash64(value), F.col(parts)).cast("int")

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    held = member.join(shares, "grp").select("grp", dealt("cls", "blocks").alias("block"), each("shares").alias("share"), F.lit(False).alias("asking"), F.col("component").alias("own"), "cls")
    asks = opened.select("grp", "a").join(shares, "grp").select("grp", each("blocks").alias("block"), dealt("a", "shares").alias("share"), F.lit(True).alias("asking"), F.col("a").alias("own"), F.col("a").alias("cls"))
    place = ["grp", "block", "share"]
    rows = held.union(asks).join(sets, "cls").select(*place, "asking", "own", "grams")
    return rows.repartition(*place).sortWithinPartitions(*place, "asking").mapInArrow(search, "a bigint, b bigint").where("a != b")


def near_duplicates(rows: DataFrame, key: str, text: str, *, percent: int = 75) -> DataFrame:
    """For each row its key, ``n_shingles`` (distinct 5-grams) and ``component_id``, the smallest
    key that it reaches over links; ``percent`` is the similarity of a link, 75 at least.

    Words are runs without ASCII white space, ASCII letters lower-cased. A text of fewer than
    five words is one gram; a NULL or empty one has none, links with nothing and is its own
    component. Repeated rows give repeated results; other columns are not read. Copies with
    equal sets count once, so a large group of copies costs no more than its rows.
    """
    if percent < 75:
        raise ValueError("the bands are laid out for similarities from 75 per cent")
    kind = rows.select(col(key)).schema[0].dataType.simpleString()
    source = rows.select(col(key).alias("k"), F.xxhash64(col(key)).alias("h"), col(text).alias("t"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for row, data, offsets in pieces(batch.column(2)):
                grams, bounds = _shingles(data, offsets)
                texts, sizes = len(offsets) - 1, np.diff(bounds)
                filled = np.flatnonzero(sizes)
                bands: list[bytes | None] = [None] * texts
                bits = np.zeros((texts, COLUMNS * 64), bool)
                bits[np.repeat(np.arange(texts), sizes), (grams >> np.uint64(53)).astype(np.int64)] = True
                if len(filled):
                    for k, band in zip(filled, _bands(grams, np.append(bounds[:-1][filled], len(grams))), strict=True):
                        bands[k] = band.tobytes()
                union = [b.tobytes() for b in np.packbits(bits, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, texts), pa.array(_classes(grams, bounds, keys[row : row + texts])), pa.array(sizes), pa.array(bands, pa.binary()), pa.array(union, pa.binary())],
                    ["k", "cls", "n", "bands", "union"],
                )

    sketches = reliable_checkpoint(source.mapInArrow(sketch, f"k {kind}, cls bigint, n bigint, bands binary, union binary"))
    classes = sketches.groupBy("cls").agg(F.min("k").alias("first"))

    def meetings(wanted: np.ndarray | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(batch.column(1).is_valid())
                bands = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
                owners = np.repeat(batch.column(0).to_numpy(), BANDS)
                if wanted is not None:
                    use = may_hold(wanted, bands)
                    bands, owners = bands[use], owners[use]
                yield pa.RecordBatch.from_arrays([pa.array(bands.view(np.int64)), pa.array(owners)], ["band", "cls"])

        return sketches.select("cls", "bands").mapInArrow(run, "band bigint, cls bigint")

    # Bands in which different classes meet; the filter spares the others a second shuffle.
    leaders = reliable_checkpoint(
        meetings(None).groupBy("band").agg(F.min("cls").alias("leader"), F.max("cls").alias("last")).where("leader != last").drop("last")
    )
    met = meetings(build_filter(leaders, F.col("band"))).distinct().join(leaders, "band")
    met = reliable_checkpoint(met)
    involved = met.select("cls").distinct()
    wanted = build_filter(classes.join(involved, "cls", "left_semi").select(F.xxhash64("first").alias("h")), F.col("h"))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            use = may_hold(wanted, keys)
            keys, texts = keys[use], batch.column(1).filter(pa.array(use))
            for row, data, offsets in pieces(texts):
                grams, bounds = _shingles(data, offsets)
                found = [_pack(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(_classes(grams, bounds, keys[row : row + len(found)])), pa.array(found, pa.binary())], ["cls", "grams"])

    sets = reliable_checkpoint(source.select("h", "t").mapInArrow(shingle_sets, "cls bigint, grams binary"))
    parts = [F.conv(F.hex(F.substring("union", 8 * k + 1, 8)), 16, -10).cast("bigint").alias(p) for k, p in enumerate(_PARTS)]
    bits = reliable_checkpoint(sketches.select("cls", "n", *parts).join(involved, "cls", "left_semi").dropDuplicates(["cls"]))
    # At most BANDS leaders for each class; those that share most bands with it come first.
    shared = met.where("cls != leader").groupBy("cls", "leader").agg((-F.count(F.lit(1))).alias("order"))
    ranked = reliable_checkpoint(shared.groupBy("cls").agg(F.sort_array(F.collect_list(F.struct("order", "leader"))).alias("all")))
    lead = ranked.select(F.col("cls").alias("a"), F.explode(F.slice("all", 1, _LEADERS)).alias("l")).select("a", F.col("l.leader").alias("b"))
    groups = connected_components(_verified(lead, bits, sets, percent))

    # A linked class is in the group of its component, any other in that of its usual leader.
    component = groups.withColumnRenamed("node", "cls")
    usual = ranked.select("cls", F.col("all")[0]["leader"].alias("leader")).join(groups.select(F.col("node").alias("leader"), F.col("component").alias("near")), "leader", "left")
    member = involved.join(component, "cls", "left").join(usual, "cls", "left").select(
        "cls", F.coalesce("component", "cls").alias("component"), F.coalesce("component", "near", "leader", "cls").alias("grp")
    )
    member = reliable_checkpoint(member)
    # Only classes that meet another component in a band can have a link left.
    met = met.select("band", "cls").join(member.select("cls", "component"), "cls")
    ends = met.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("band")
    member = reliable_checkpoint(member.join(met.join(ends, "band", "left_semi").select("cls").distinct(), "cls", "left_semi"))
    matrix = reliable_checkpoint(
        member.join(bits, "cls").groupBy("grp")
        .agg(F.count(F.lit(1)).alias("members"), F.ceil(F.sum("n") / _BLOCK).cast("int").alias("blocks"), *[F.bit_or(p).alias(p) for p in _PARTS])
    )
    # Unlinked classes ask their own group; groups with a rare gram in common ask each other, the smaller one the larger.
    rare = _rare_grams(sets.join(member.select("cls", "grp"), "cls"), percent)
    ends = rare.groupBy("gram").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where("lo != hi").select("gram")
    sided = reliable_checkpoint(rare.join(ends, "gram", "left_semi").join(matrix.select("grp", "members"), "grp"))
    asks = sided.select("gram", F.col("cls").alias("a"), F.struct("members", "grp").alias("own"))
    holds = sided.select("gram", F.struct("members", "grp").alias("other")).distinct()
    asked = asks.join(holds, "gram").where("own < other").select("a", F.col("other.grp").alias("grp")).distinct()
    asked = asked.union(member.where("component != grp").select("cls", "grp"))
    opened = reliable_checkpoint(
        asked.join(bits.alias("q"), F.col("a") == F.col("q.cls")).join(matrix.alias("m"), "grp")
        .where(100 * (F.col("q.n") - _outside("q", "m")) >= percent * F.col("q.n")).select("a", "grp", "q.n", "m.blocks")
    )
    late = _search_groups(opened, member, sets, percent)
    final = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late))
    named = classes.join(final.withColumnRenamed("node", "cls"), "cls", "left").select("cls", "first", F.coalesce("component", "cls").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (
        sketches.select("k", "cls", "n").join(named.join(smallest, "component").select("cls", "component_id"), "cls")
        .select(F.col("k").alias(key), F.col("n").alias("n_shingles"), "component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text")
