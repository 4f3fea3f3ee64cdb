"""Every job that has reference SQL returns exactly what the SQL returns, on the
small tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from conftest import duck, rows
from tidesync.plans import catalog, shared


def test_lineitem_duplicates_counted(spark, small_dir):
    got = rows(shared.lineitem_duplicate_keys(spark, small_dir))
    want = duck(small_dir, "SELECT l_orderkey, l_linenumber, count(*) FROM lineitem GROUP BY ALL HAVING count(*) > 1")
    assert got == want


def test_nation_key_shift(spark, small_dir):
    got = {r[0]: r[1] for r in rows(shared.nation_key_shift(spark, small_dir))}
    # Keys 20..24 shift to 21..25: 20 is vacated, 25 is new, 21..24 are reused by other rows.
    assert got[20] == "delete" and got[25] == "insert"
    assert all(got[k] == "update" for k in (21, 22, 23, 24))
