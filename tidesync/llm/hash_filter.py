"""A fixed-size filter over 64-bit hashes, small enough to send to every task.

It never loses a member. How many strangers it lets through depends on how full it is, so
what passes still has to be joined; a very large set only makes that join larger.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25  # 4 MB


def build_filters(hashes: DataFrame, value: Column, *kinds: Column) -> list[np.ndarray]:
    """For each condition in ``kinds`` bytes with one bit for the leading :data:`BITS` bits of
    every ``value`` (a bigint) that meets it, from one pass."""
    names = [f"b{k}" for k in range(len(kinds))]
    bit = F.expr("shiftleft(1L, cast(s & 63 as int))")
    words = (
        hashes.select(F.shiftrightunsigned(value, 64 - BITS).alias("s"), *[kind.alias(c) for c, kind in zip(names, kinds, strict=True)])
        .groupBy(F.shiftright("s", 6).alias("w"))
        .agg(*[F.bit_or(F.when(F.col(c), bit).otherwise(0)).alias(c) for c in names])
        .toArrow()
    )
    out = np.zeros((len(kinds), 1 << (BITS - 6)), np.int64)
    for row, c in zip(out, names, strict=True):
        row[words["w"].to_numpy()] = words[c].to_numpy()
    return [row.view(np.uint8) for row in out]


def build_filter(hashes: DataFrame, value: Column) -> np.ndarray:
    """Bytes with one bit for the leading :data:`BITS` bits of every ``value`` (a bigint)."""
    return build_filters(hashes, value, F.lit(True))[0]


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - BITS)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


#: Size of a :class:`SizedFilter` for each member, and at most (64 MB).
_BITS_EACH, _MOST_BITS = 12, 29
_PROBES = 3


@dataclass(frozen=True)
class SizedFilter:
    """A Bloom filter that grows with its members, so that the share of strangers it lets through
    stays at about one in 50 up to 45 million members. Its hashes have to be mixed in all 64 bits."""

    bits: np.ndarray
    members: int

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), self.members > 0)
        first, step = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF) | np.uint64(1)
        for k in range(_PROBES):
            slot = first + np.uint64(k) * step & np.uint64(8 * len(self.bits) - 1)
            found &= self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
        return found


def size_filter(hashes: DataFrame, value: str) -> SizedFilter:
    """A filter that holds every ``value`` (a bigint) of ``hashes``, which is read twice."""
    members = hashes.count()
    size = min(_MOST_BITS, max(10, (_BITS_EACH * members).bit_length()))
    probes = ", ".join(f"shiftrightunsigned({value}, 32) + {k}L * ({value} & 4294967295L | 1L)" for k in range(_PROBES))
    words = (
        hashes.select(F.explode(F.expr(f"transform(array({probes}), s -> s & {(1 << size) - 1}L)")).alias("s"))
        .groupBy(F.shiftright("s", 6).alias("w"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(s & 63 as int)))").alias("b"))
        .toArrow()
    )
    bits = np.zeros(1 << (size - 6), np.int64)
    bits[words["w"].to_numpy()] = words["b"].to_numpy()
    return SizedFilter(bits.view(np.uint8), members)
