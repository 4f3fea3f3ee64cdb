"""Changes folded over several runs act like all of them in order."""

from __future__ import annotations

import random

import pytest

from conftest import rows
from tidesync.operators.changes import next_state
from tidesync.operators.fold import apply_folded, fold_changes
from tidesync.sources.sink import  write_table
from tidesync.spec import TableSpec

SCHEMA = "k int, first int, last int, old struct<v:string>, new struct<v:string>"


def test_folding_in_any_grouping_gives_the_same(spark):
    draw = random.Random(2)
    start = {k: draw.choice("ab") for k in range(0, 40, 2)} | {4: None}
    state, changes = dict(start), []
    for at in range(300):
        k, value = draw.randrange(40), draw.choice(["a", "b", None, "gone", "gone"])
        old = (state[k],) if k in state else None
        new = None if value == "gone" else (value,)
        if old != new:
            changes.append((k, at, at, old, new))
            state.pop(k, None)
            if new:
                state[k] = value
    runs = [spark.createDataFrame(changes[a : a + 100], SCHEMA) for a in range(0, len(changes), 100)]
    once = fold_changes(spark.createDataFrame(changes, SCHEMA), ["k"])
    folded = [fold_changes(run, ["k"]).drop("action") for run in runs]
    twice = fold_changes(folded[0].union(fold_changes(folded[1].union(folded[2]), ["k"]).drop("action")), ["k"])
    values = ["k", "action", "old", "new"]
    assert rows(once.select(values)) == rows(twice.select(values)) and once.count() < len(changes)

    table = spark.createDataFrame(list(start.items()), "k int, v string")
    assert rows(next_state(apply_folded(table, once, TableSpec(keys=("k",), preserved=())))) == rows(list(state.items()))
