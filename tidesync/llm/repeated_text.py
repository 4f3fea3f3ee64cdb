"""Remove passages of 50 bytes and more that an earlier document already holds.

Every 50-byte string has an anchor: its 26-byte piece with the smallest hash. Strings with one
anchor meet in one task, whatever documents they come from, so the suffixes of a corpus can be
ordered in independent parts. A first pass finds the anchors that several documents hold. Their
surroundings are then sorted shard by shard as Burrows-Wheeler transforms, which are merged;
intervals of the merged rows with 50 letters in common are the repeated strings.

An anchor in very many places, such as one in a common footer, would be too much for one task.
Its strings are dealt out by their own hashes instead, each distinct one once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.llm.bwt import merge, transform
from tidesync.llm.hash_filter import size_filter
from tidesync.llm.words import hash_spans, hash_windows, mix, pieces
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

LENGTH = 50
PIECE = 26
_SPREAD = LENGTH - PIECE + 1  # pieces in a string, and so the most strings in a row with one anchor
_WIDTH = LENGTH + _SPREAD - 1
#: Text that a task gathers before it sends off what it has found.
_HELD_BYTES = 1 << 25
#: Rows of one shard's transform, about.
_SHARD_ROWS = 1 << 18
#: Places from which on an anchor is never left to one task. Their number is known to within steps.
_OFTEN = 1 << 15
_STEP = 64


def _parts(size: int) -> int:
    """Parts for a corpus of ``size`` bytes. Merging passes over the letters of a part fifty times, which
    is twice as fast while they fit into a processor's cache, so parts do not grow with the corpus."""
    return max(1024, size >> 19)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first start, number of starts, anchor hash."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    hashes = hash_windows(data, PIECE)
    # The leftmost smallest of two pieces, of twice as many, then of all in a string.
    least, covered = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1
    while covered < _SPREAD:
        step = min(covered, _SPREAD - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = least.astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = np.arange(len(place)) + LENGTH <= offsets[text + 1]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(starts)
    count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    return text[first], first, count, mix(hashes[place[first]])


def _packed(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    filled, begin = np.unique(bucket[order], return_index=True)
    ends = np.append(begin, len(order))[1:]
    columns = [c[order] for c in columns]
    data = [pa.array([c[a:b].tobytes() for a, b in zip(begin, ends, strict=True)], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int64)), *data], ["bucket", *[f"c{k}" for k in range(len(data))]])


def _repeats(anchor: np.ndarray, name: np.ndarray, owner: np.ndarray, count: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each run of strings, a bit for every one that also starts in a text with a smaller owner."""
    _, kept, which = np.unique(name, return_index=True, return_inverse=True)
    least = np.full(len(kept), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owner)
    # Where all runs of an anchor are alike, nothing needs sorting.
    _, group, variants = np.unique(anchor[kept], return_inverse=True, return_counts=True)
    sort = np.flatnonzero(variants[group] > 1)
    first = np.broadcast_to(least[:, None], (len(kept), _SPREAD)).copy()
    if len(sort):
        letters = text[kept[sort]] + np.uint8(1)  # UTF-8 has no byte 255
        sizes = count[kept[sort]] + LENGTH
        letters[np.arange(len(sort)), sizes - 1] = 0
        per = max(1, _SHARD_ROWS // _WIDTH, -(-len(sort) // 250))
        parts, rows = [], []
        for k in range(0, len(sort), per):
            own = np.arange(_WIDTH + 1) < sizes[k : k + per, None]
            parts.append(transform(letters[k : k + per][own], np.concatenate([[0], np.cumsum(sizes[k : k + per])])))
            rows.append(np.flatnonzero(own) + k * (_WIDTH + 1))
        if len(parts) == 1:
            cell, interval = rows[0][parts[0].starts], None
        else:
            source, starts, interval = merge(parts, LENGTH)
            cell = np.empty(len(starts), np.int64)
            for k, own in enumerate(rows):
                mine = source == k
                cell[mine] = own[starts[mine]]
        run, place = cell // (_WIDTH + 1), cell % (_WIDTH + 1)
        whole = place < count[kept[sort]][run]
        run, place = run[whole], place[whole]
        if interval is None:  # nothing to merge: equal strings are neighbours
            strings = np.lib.stride_tricks.sliding_window_view(letters.ravel(), LENGTH)[cell[whole]]
            interval = np.concatenate([[0], np.cumsum((strings[1:] != strings[:-1]).any(1))])
        else:
            interval = interval[whole]
        smallest = np.full(int(interval.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, interval, least[sort][run])
        first[sort[run], place] = smallest[interval]
    again = (first[which] < owner[:, None]) & (np.arange(_SPREAD) < count[:, None])
    return (again.astype(np.int64) << np.arange(_SPREAD)).sum(1)


def _cut(text: bytes, starts: np.ndarray, bits: np.ndarray) -> tuple[int, int, str]:
    """Bytes and maximal runs removed, and the hash of what stays."""
    run, place = np.nonzero(bits[:, None] >> np.arange(_SPREAD) & 1)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts[run] + place, 1)
    np.add.at(edges, starts[run] + place + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(text) else 0
    return int(gone.sum()), spans, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


def remove_repeats(rows: DataFrame, key: str, text: str) -> DataFrame:
    """For each row its key (a whole number), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the UTF-8 bytes that stay.

    A byte goes if a 50-byte string that covers it also starts in a text with a smaller key,
    judged on the texts as given. A NULL text is empty; shorter texts stay whole; rows with one key do
    not judge each other, and repeated rows give repeated results. A NULL key sorts before all others.
    Other columns are not read. Whole copies are settled by their hash alone.
    """
    low = -(2**63)
    source = rows.select(F.coalesce(col(key).cast("bigint"), F.lit(low)).alias("k"), col(text).alias("t"))
    result = "k bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

    def tags(keys: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return mix(mix(keys.view(np.uint64)) ^ whole)

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                keys, whole = batch.column(0).slice(row, len(offsets) - 1), hash_spans(data, offsets[:-1], offsets[1:])
                tag = tags(keys.to_numpy(), whole)
                yield pa.RecordBatch.from_arrays([keys, pa.array(whole.view(np.int64)), pa.array(tag.view(np.int64)), pa.array(np.diff(offsets))], ["k", "whole", "tag", "n"])

    outlines = reliable_checkpoint(source.mapInArrow(outline, "k bigint, whole bigint, tag bigint, n bigint"))
    copied = outlines.groupBy("whole", "n").agg(F.min("k").alias("first"), F.max("k").alias("last")).where(f"first < last and n >= {LENGTH}")
    copies = outlines.join(copied, ["whole", "n"]).where("k > first")
    # Texts that take part: all but copies. The filter may let a copy through, which changes no result.
    single = size_filter(outlines.join(copies.select("tag"), "tag", "left_anti"), "tag")
    size = outlines.agg(F.sum("n")).first()[0] or 0
    buckets = _parts(size)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Keys, tags, bytes and offsets of the texts that take part."""
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                keys = batch.column(0).to_numpy()[row : row + len(offsets) - 1]
                tag = tags(keys, hash_spans(data, offsets[:-1], offsets[1:]))
                use = single.may_hold(tag) & (np.diff(offsets) >= LENGTH)
                data = data[np.repeat(use, np.diff(offsets))]
                yield keys[use], tag[use], data, np.concatenate([[0], np.cumsum(np.diff(offsets)[use])]).astype(np.int64)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        weight = 0

        def sent() -> pa.RecordBatch:
            both = np.concatenate(held)
            both = both[np.lexsort((both[:, 1], both[:, 0]))]
            # Of one anchor the smallest and the largest text are enough to see that they differ,
            # and one place in each step to see that it is frequent.
            edge = np.ones(len(both) + 1, bool)
            edge[1:-1] = both[1:, 0] != both[:-1, 0]
            begin = np.flatnonzero(edge)
            place = np.arange(len(both)) - np.repeat(begin[:-1], np.diff(begin))
            both = both[edge[:-1] | edge[1:] | ((place % _STEP == 0) & (place < _OFTEN))]
            bucket = both[:, 0] % np.uint64(buckets)
            return _packed(bucket, [(both[:, 0] >> np.uint64(32)).astype(np.uint32), (both[:, 1] >> np.uint64(32)).astype(np.uint32)])

        for _, tag, data, offsets in texts(batches):
            owner, _, _, anchor = _anchors(data, offsets)
            held.append(np.column_stack([anchor, tag[owner]]))
            weight += len(data)
            if weight > 4 * _HELD_BYTES:
                yield sent()
                held, weight = [], 0
        if held:
            yield sent()

    def shared(found: pd.DataFrame) -> pd.DataFrame:
        anchor, owner = (np.frombuffer(b"".join(found[c]), np.uint32) for c in ("c0", "c1"))
        order = np.argsort(anchor, kind="stable")
        anchor, owner = anchor[order], owner[order]
        differ = (anchor[1:] == anchor[:-1]) & (owner[1:] != owner[:-1])
        met = np.unique(anchor[1:][differ])
        places = np.searchsorted(anchor, met, "right") - np.searchsorted(anchor, met)
        bucket = found["bucket"].iat[0]
        # The filter reads all bits: spread what is known of the anchor over them.
        return pd.DataFrame({"h": mix(met.astype(np.uint64) << np.uint64(32) | np.uint64(bucket)).view(np.int64), "often": places >= _OFTEN // _STEP})

    met = reliable_checkpoint(source.mapInArrow(gather, "bucket bigint, c0 binary, c1 binary").groupBy("bucket").applyInPandas(shared, "h bigint, often boolean"))
    wanted, often = size_filter(met, "h"), size_filter(met.where("often"), "h")

    def runs(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """Bytes of some texts, and of their runs with a frequent or another shared anchor: where
        they start there, anchor, name, key, tag, start in the text and number of strings."""
        for keys, tag, data, offsets in texts(batches):
            owner, start, count, anchor = _anchors(data, offsets)
            known = mix(anchor >> np.uint64(32) << np.uint64(32) | anchor % np.uint64(buckets))
            use = wanted.may_hold(known) & (often.may_hold(known) == frequent)
            owner, start, count, anchor = owner[use], start[use], count[use], anchor[use]
            if len(start):
                name = hash_spans(data, start, start + count + LENGTH - 1)
                yield data, start, anchor, name, keys[owner], tag[owner], start - offsets[owner], count

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        weight = 0

        def sent() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            return _packed(columns[0] % np.uint64(buckets), columns)

        for data, at, *found, count in runs(batches, False):
            padded = np.concatenate([data, np.zeros(_WIDTH + 1, np.uint8)])
            around = padded[at[:, None] + np.arange(_WIDTH + 1)]
            around[np.arange(_WIDTH + 1) >= (count + LENGTH - 1)[:, None]] = 0
            held.append([*found, count.astype(np.uint8), around])
            weight += around.nbytes
            if weight > _HELD_BYTES:
                yield sent()
                held, weight = [], 0
        if held:
            yield sent()

    def judge(found: pd.DataFrame) -> pd.DataFrame:
        kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.uint8, np.uint8)
        anchor, name, owner, tag, start, count, around = (np.frombuffer(b"".join(found[f"c{k}"]), kind) for k, kind in enumerate(kinds))
        bits = _repeats(anchor, name, owner, count.astype(np.int64), around.reshape(-1, _WIDTH + 1))
        again = bits != 0
        return pd.DataFrame({"tag": tag[again], "start": start[again], "bits": bits[again]})

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, at, anchor, name, keys, tag, start, count in runs(batches, True):
            # Hashes of the strings of a run, once for all like it.
            listed = np.zeros(len(at), np.int64)
            once = np.unique(name, return_index=True)[1]
            listed[once] = count[once]
            ends = np.cumsum(listed)
            first = np.repeat(at - ends + listed, listed) + np.arange(ends[-1])
            hashes = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(hash_spans(data, first, first + LENGTH).view(np.int64)))
            columns = [pa.array(c.view(np.int64)) for c in (anchor, name, keys, tag, start, count)]
            yield pa.RecordBatch.from_arrays([*columns, hashes], ["anchor", "name", "k", "tag", "start", "n", "strings"])

    def frequent_repeats() -> DataFrame:
        """What ``judge`` finds, for frequent anchors. A run that a smaller key also has is repeated as
        a whole, so strings are compared only between the first owners of distinct runs."""
        places = reliable_checkpoint(source.mapInArrow(strings, "anchor bigint, name bigint, k bigint, tag bigint, start bigint, n bigint, strings array<bigint>"))
        distinct = reliable_checkpoint(places.groupBy("anchor", "name").agg(F.min("k").alias("least"), F.max("strings").alias("strings")))
        each = distinct.select("anchor", "name", "least", F.posexplode("strings").alias("place", "string"))
        first = reliable_checkpoint(each.groupBy("anchor", "string").agg(F.min("least").alias("first"), F.max("least").alias("last")).where("first < last"))
        again = each.join(first, ["anchor", "string"]).where("first < least").groupBy("anchor", "name").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))
        judged = reliable_checkpoint(distinct.drop("strings").join(again, ["anchor", "name"], "left"))
        bits = F.when(F.col("k") > F.col("least"), F.expr("shiftleft(1L, cast(n as int)) - 1")).otherwise(F.col("bits"))
        return places.drop("strings").join(judged, ["anchor", "name"]).select("tag", "start", bits.alias("bits")).where("bits is not null")

    layout = "bucket bigint, " + ", ".join(f"c{k} binary" for k in range(7))
    found = source.mapInArrow(surroundings, layout).groupBy("bucket").applyInPandas(judge, "tag bigint, start bigint, bits bigint")
    if often.members:
        found = found.union(frequent_repeats())
    repeats = reliable_checkpoint(found.groupBy("tag").agg(F.collect_list(F.struct("start", "bits")).alias("repeats")))
    touched = size_filter(repeats.select("tag").union(copies.select("tag")), "tag")

    def finish(cut: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, offsets in pieces(batch.column(1)):
                    keys = batch.column(0).to_numpy()[row : row + len(offsets) - 1]
                    tag = tags(keys, hash_spans(data, offsets[:-1], offsets[1:]))
                    use = np.flatnonzero((touched.may_hold(tag) & single.may_hold(tag)) if cut else ~touched.may_hold(tag))
                    own = [data[offsets[k] : offsets[k + 1]].tobytes() for k in use]
                    if cut:
                        yield pa.RecordBatch.from_arrays([pa.array(keys[use]), pa.array(tag[use].view(np.int64)), pa.array(own, pa.binary())], ["k", "tag", "t"])
                    else:
                        none = pa.array(np.zeros(len(use), np.int64))
                        kept = pa.array([hashlib.sha256(t).hexdigest() for t in own], pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array(keys[use]), pa.array(np.diff(offsets)[use]), none, none, kept], [c.split()[0] for c in result.split(", ")])

        return source.mapInArrow(run, "k bigint, tag bigint, t binary" if cut else result)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, found in zip(batch.column(1), batch.column(2), strict=True):
                pairs = found.values.flatten() if found.is_valid else [np.zeros(0, np.int64)] * 2
                out.append(_cut(body.as_py(), *(np.asarray(p, np.int64) for p in pairs)))
            removed, spans, kept = list(zip(*out, strict=True)) or ((), (), ())
            sizes = pa.array([len(b.as_buffer()) for b in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.string())], [c.split()[0] for c in result.split(", ")]
            )

    partly = finish(True).join(copies.select("tag").distinct(), "tag", "left_anti").join(repeats, "tag", "left").select("k", "t", "repeats").mapInArrow(cut, result)
    gone = copies.select("k", F.col("n").alias("n_bytes"), F.col("n").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    return finish(False).union(partly).union(gone).select(F.when(F.col("k") != low, F.col("k")).alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are gone."""
    return remove_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
