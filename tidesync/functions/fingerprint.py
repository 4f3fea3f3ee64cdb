"""Compact row fingerprints for cheap change detection.

A fingerprint is two 64-bit xxHash values over the columns in order, each
column preceded by its NULL flag. The flag keeps NULL apart from every value
(a NULL column is otherwise skipped by the hash), and hashing column by column
with a running seed keeps values moved between columns apart. Equal rows always
have equal fingerprints; two different rows share one with probability about
2^-128 for a random-like hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidesync.functions.names import col


def row_fingerprint(columns: Sequence[str]) -> Column:
    parts: list[Column] = []
    for c in columns:
        parts += [col(c).isNull(), col(c)]
    first = F.xxhash64(*parts)
    # A second, independent hash: a different leading constant changes every
    # running seed of the chain.
    second = F.xxhash64(F.lit("fingerprint-2"), *reversed(parts))
    return F.struct(first.alias("h1"), second.alias("h2"))
