"""Burrows-Wheeler transforms of many short texts, and their merge.

The rows of a transform are the rotations of all texts, each closed by a sign that sorts
first. Transforms are merged without sorting anything again: starting from "all rows of the
first, then all of the second", each round moves every row to where its preceding letter
sends it. After n rounds the rows are in the order of their first n letters, and the borders
that a round adds are those between rows that share one letter less.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transform:
    """For each row in sorted order the letter before it (0: the closing sign) and where it starts in the input."""

    letters: np.ndarray
    starts: np.ndarray


def transform(letters: np.ndarray, bounds: np.ndarray) -> Transform:
    """The transform of the texts ``letters[bounds[i]:bounds[i + 1]]``, each of which ends in the
    closing sign. Letters are from 1 to 255; texts must differ. Ranks cover seven letters, then twice as many each time."""
    sizes = np.diff(bounds)
    begin, size = np.repeat(bounds[:-1], sizes), np.repeat(sizes, sizes)
    place = np.arange(len(letters)) - begin
    keys, covered, longest = np.zeros(len(letters), np.int64), 0, int(sizes.max(initial=0))
    while covered < 7:
        keys = keys << 8 | letters[begin + (place + covered) % size]
        covered += 1
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.empty_like(keys)
        rank[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        if covered >= longest:
            break
        keys = rank << 32 | rank[begin + (place + covered) % size]
        covered *= 2
    return Transform(letters[begin + (place - 1) % size][order], order)


def merge(parts: Sequence[Transform], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of all ``parts`` in the order of their first ``depth`` letters: part, start there, and
    the number of the interval of rows that share those letters. Rows that meet the closing sign
    before ``depth`` may share an interval with others that do; read them as texts that end there."""
    source = np.repeat(np.arange(len(parts), dtype=np.uint8), [len(p.letters) for p in parts])
    every = np.concatenate([p.letters for p in parts])
    letters, interval = every, np.zeros(len(every), np.int32)
    for _ in range(depth):
        moved = np.argsort(letters, kind="stable")
        first, before = letters[moved], interval[moved]
        border = (first[1:] != first[:-1]) | (before[1:] != before[:-1])
        interval = np.concatenate([[0], np.cumsum(border)]).astype(np.int32)
        source = source[moved]
        letters = np.empty_like(every)
        letters[np.argsort(source, kind="stable")] = every
    starts = np.empty(len(every), np.int64)
    starts[np.argsort(source, kind="stable")] = np.concatenate([p.starts for p in parts])
    return source, starts, interval
