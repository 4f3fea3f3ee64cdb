"""Folding the changes of several runs into one per key.

A change says what a row was before (``old``, NULL if it was not there) and after it (``new``, NULL if
it is gone), and from when to when it reaches (``first``, ``last``). Folding keeps the earliest ``old``
and the latest ``new``. That may be done in any grouping, run by run or all at once: the result is the
same, and applying it to a copy of the table leaves what applying every change in order would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.operators.changes import apply_changes
from tidesync.operators.classify import ACTION, DELETE, INSERT, UPDATE
from tidesync.spec import TableSpec


def fold_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One change per key with its ``action``; keys that end as they began are absent.

    A key has at most one change at any time. Tasks fold what they hold before anything moves,
    so a row that changes all the time is no hot key.
    """
    folded = changes.groupBy(*[col(k) for k in keys]).agg(
        F.min_by("old", "first").alias("old"), F.max_by("new", "last").alias("new"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    action = F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).otherwise(UPDATE)
    return folded.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn(ACTION, action)


def apply_folded(table: DataFrame, folded: DataFrame, spec: TableSpec) -> DataFrame:
    """The change result of applying folded changes to a copy of the table as it was before them."""
    keys = [col(k) for k in spec.keys]
    return apply_changes(table, folded.where("new IS NOT NULL").select(*keys, "new.*"), folded.where("old IS NOT NULL").select(*keys), spec)
