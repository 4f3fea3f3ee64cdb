"""Property tests: the one-join decision equals running the trigger's three
statements in order, on random small tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tidesync.operators.changes import apply_changes, next_state
from tidesync.spec import TableSpec

VAL = st.sampled_from([None, "a", "b"])
AUDIT = st.sampled_from([1, 2])


def _three_steps(stored, inserted, deleted):
    """Update matched rows that differ, insert new keys, delete vanished ones."""
    table = dict(stored)
    ins = dict(inserted)
    dels = set(deleted)
    for k in list(table):
        if k in ins and k in dels:
            v, audit = ins[k]
            if (v, audit) != table[k]:
                table[k] = (v, table[k][1])
    for k, (v, audit) in ins.items():
        if k not in dels and k not in table:
            table[k] = (v, audit)
    for k in dels:
        if k not in ins:
            table.pop(k, None)
    return table


@settings(max_examples=15, deadline=None)
@given(
    stored=st.dictionaries(st.integers(1, 4), st.tuples(VAL, AUDIT), max_size=4),
    images=st.dictionaries(st.integers(1, 5), st.tuples(VAL, AUDIT), max_size=4),
    deleted=st.sets(st.integers(1, 5), max_size=4),
)
def test_decision_equals_three_ordered_steps(spark, stored, images, deleted):
    # A lone after image on a stored key is an error (covered elsewhere); keep it out.
    images = {k: v for k, v in images.items() if k in deleted or k not in stored}
    deleted = {k for k in deleted if k in stored or k in images}
    schema = "k int, v string, audit int"
    t = spark.createDataFrame([(k, *v) for k, v in stored.items()], schema)
    i = spark.createDataFrame([(k, *v) for k, v in images.items()], schema)
    d = spark.createDataFrame([(k,) for k in deleted], "k int")
    got = {r["k"]: (r["v"], r["audit"]) for r in next_state(apply_changes(t, i, d, TableSpec(keys=("k",), preserved=("audit",)))).collect()}
    assert got == _three_steps(stored, images, deleted)
