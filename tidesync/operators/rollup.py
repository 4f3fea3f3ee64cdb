"""Keeping an aggregate table fresh from the rows that came and went, without the rows that stayed.

Counts and sums move by what the new rows add and the old ones take away. A maximum only rises with
new rows; where the row that held it has gone, it is looked up again, for those groups alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidesync.functions.compare import any_true
from tidesync.functions.names import col
from tidesync.operators.classify import ACTION, DELETE, INSERT, NOOP, STORED_FLAG, UPDATE, key_join


@dataclass(frozen=True)
class Rollup:
    """An aggregate per group: ``count`` names its number of rows; ``sums`` and ``maxima`` what is added up
    (never NULL) or compared. A NULL group is a group of its own."""

    group_by: tuple[str, ...]
    count: str
    sums: Mapping[str, Column] = field(default_factory=dict)
    maxima: Mapping[str, Column] = field(default_factory=dict)

    @property
    def values(self) -> list[str]:
        return [self.count, *self.sums, *self.maxima]

    def compute(self, rows: DataFrame) -> DataFrame:
        """The aggregate over all ``rows``."""
        sums = [F.sum(e).cast("bigint").alias(c) for c, e in self.sums.items()]
        maxima = [F.max(e).alias(c) for c, e in self.maxima.items()]
        return rows.groupBy(*[col(g) for g in self.group_by]).agg(F.count("*").alias(self.count), *sums, *maxima)

    def adjust(self, stored: DataFrame, entering: DataFrame, leaving: DataFrame | None = None, remaining: DataFrame | None = None) -> DataFrame:
        """The groups of ``entering`` and ``leaving`` rows with their new values and ``action``.

        ``remaining`` holds all rows that count from now on; without leaving rows it is not needed. A group
        without rows is deleted and keeps its stored values; ``_old_<value>`` has the stored value of each.
        """
        groups = [col(g) for g in self.group_by]

        def signed(rows: DataFrame, sign: int) -> DataFrame:
            return rows.select(*groups, F.lit(sign).alias("_n"), *[(sign * e).alias(c) for c, e in self.sums.items()], *[e.alias(c) for c, e in self.maxima.items()])

        moved = signed(entering, 1) if leaving is None else signed(entering, 1).unionByName(signed(leaving, -1))
        delta = moved.groupBy(*groups).agg(
            F.sum("_n").alias(f"_by_{self.count}"),
            *[F.sum(col(c)).alias(f"_by_{c}") for c in self.sums],
            *[F.max(F.when(F.col("_n") == sign, col(c))).alias(f"_{name}_{c}") for c in self.maxima for sign, name in ((1, "in"), (-1, "out"))],
        )
        before = stored.select(*groups, *[col(c).alias(f"_old_{c}") for c in self.values], F.lit(True).alias(STORED_FLAG))
        touched = key_join(delta, before, self.group_by, "left", null_safe=True)
        now = {c: (F.coalesce(col(f"_old_{c}"), F.lit(0)) + col(f"_by_{c}")).cast("bigint") for c in (self.count, *self.sums)}
        touched = touched.withColumns(now | {STORED_FLAG: F.coalesce(STORED_FLAG, F.lit(False))})

        kept = {}
        for c in self.maxima:
            gone = F.coalesce(col(f"_out_{c}") >= col(f"_old_{c}"), F.lit(False)) & ~F.coalesce(col(f"_in_{c}") >= col(f"_old_{c}"), F.lit(False))
            kept[f"_gone_{c}"] = gone & (col(self.count) > 0)
            kept[c] = F.greatest(col(f"_old_{c}"), col(f"_in_{c}"))
        touched = touched.withColumns(kept)
        if leaving is not None and self.maxima:
            lost = touched.where(reduce(Column.__or__, [col(f"_gone_{c}") for c in self.maxima])).select(*groups)
            again = key_join(remaining, lost, self.group_by, "left_semi", null_safe=True)
            again = again.groupBy(*groups).agg(*[F.max(e).alias(f"_new_{c}") for c, e in self.maxima.items()])
            touched = key_join(touched, again, self.group_by, "left", null_safe=True)
            touched = touched.withColumns({c: F.when(col(f"_gone_{c}"), col(f"_new_{c}")).otherwise(col(c)) for c in self.maxima})

        differs = any_true([~col(c).eqNullSafe(col(f"_old_{c}")) for c in self.values])
        action = F.when(~col(STORED_FLAG), INSERT).when(col(self.count) == 0, DELETE).when(differs, UPDATE).otherwise(NOOP)
        return touched.where(F.col(STORED_FLAG) | (col(self.count) > 0)).withColumn(ACTION, action).select(
            *groups, ACTION, STORED_FLAG,
            *[F.when(F.col(ACTION) == DELETE, col(f"_old_{c}")).otherwise(col(c)).alias(c) for c in self.values],
            *[col(f"_old_{c}") for c in self.values],
        )
