"""Column rules applied around table changes: preserved, computed, identity,
default values and constraint checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.compare import any_true
from tidesync.functions.names import col
from tidesync.spec import TableSpec


def preserve_columns(result: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Put the stored value of each preserved column back on updated rows.

    The change operators already do this; this form serves rows updated by
    other means, paired with their stored row on the key.
    """
    keep = [c for c in spec.preserved if c in result.columns and c in stored.columns]
    if not keep:
        return result
    right = stored.select(
        *[col(k) for k in spec.keys], *[col(c).alias(f"_keep_{c}") for c in keep], F.lit(True).alias("_was_stored")
    )
    joined = result.join(right, list(spec.keys), "left")
    # A stored NULL is kept too: the flag, not the value, says the row was stored.
    kept = {c: F.when(F.col("_was_stored").isNotNull(), col(f"_keep_{c}")).otherwise(col(c)) for c in keep}
    return joined.withColumns(kept).drop("_was_stored", *[f"_keep_{c}" for c in keep])


def recompute_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Derive every computed column again from the row."""
    return rows.withColumns(spec.computed_columns()) if spec.computed else rows


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Column], *, nulls_too: bool = False) -> DataFrame:
    """Fill columns an insert omitted.

    An absent column takes its default. With ``nulls_too`` a NULL also counts
    as omitted (for clients that send NULL for "not given"); otherwise an
    explicit NULL stays NULL.
    """
    out = rows
    for c, value in defaults.items():
        if c not in out.columns:
            out = out.withColumn(c, value)
        elif nulls_too:
            out = out.withColumn(c, F.coalesce(col(c), value))
    return out


def row_index(rows: DataFrame, order_by: Sequence[Column | str], *, partitions: int | None = None) -> DataFrame:
    """Add ``_row_index`` = 1, 2, ... in ``order_by`` order, without sending all
    rows to one task.

    Rows are range-partitioned and sorted within partitions; a row's index is
    the number of rows in earlier partitions plus its position in its own. The
    per-partition counts are a table of one row per partition (broadcast, its
    size bounded by the partition count). The sorted rows are materialized once
    with ``checkpoint`` so counting and numbering see the same partitions.
    """
    order = [col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before")
    ).fillna(0, ["_before"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn("_row_index", F.col("_before") + local + 1)
        .drop("_pid", "_mid", "_before")
    )


def widened_schema(target: DataFrame, source: DataFrame) -> StructType:
    """The columns of ``target`` and then those that only ``source`` has, each with a type that holds both sides' values."""
    return target.limit(0).unionByName(source.limit(0), allowMissingColumns=True).schema


def fit_schema(rows: DataFrame, schema: StructType, fill: bool = False) -> DataFrame:
    """``rows`` with the types of ``schema``; with ``fill`` also with the columns that they lack, as NULL."""
    return rows.select(
        *[(col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema if fill or f.name in rows.columns]
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint folder and cut its lineage."""
    from tidesync.sources.sink import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def assign_identity(
    rows: DataFrame,
    spec: TableSpec,
    order_by: Sequence[Column | str],
    high_water: int | Column | None = None,
    target: DataFrame | None = None,
) -> DataFrame:
    """Drop supplied identity values and number rows after ``high_water`` in
    ``order_by`` order. ``high_water`` is the highest id ever issued, so ids
    are never reused even after the top row was deleted; without it, the
    largest id in ``target`` (one scalar) is used."""
    if spec.identity is None:
        raise ValueError("the spec has no identity column")
    if high_water is None:
        if target is None:
            raise ValueError("give high_water or the target table")
        high_water = int(target.agg(F.max(col(spec.identity))).first()[0] or 0)
    idx = row_index(rows.drop(spec.identity) if spec.identity in rows.columns else rows, order_by)
    hw = high_water if isinstance(high_water, Column) else F.lit(high_water)
    return idx.withColumn(spec.identity, (hw + F.col("_row_index")).cast("bigint")).drop("_row_index")


def check_constraints(rows: DataFrame, keys: str | Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """Three-or-more-row report: ``duplicate_key`` (key values held by more than
    one row, NULL counting as a value), ``null_key`` (rows with a NULL key
    column) and ``null_<column>`` for each required column.

    Counts come from one scan and one aggregation by key; the per-key counts are
    partial-aggregated on the map side, so even a hot key costs one row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not keys:
        raise ValueError("a constraint check needs a key")
    per_key = rows.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(any_true([col(k).isNull() for k in keys])).alias("_null_key"),
        *[F.count_if(col(c).isNull()).alias(f"_null_{c}") for c in not_null],
    )
    totals = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_key"),
        F.sum("_null_key").alias("null_key"),
        *[F.sum(f"_null_{c}").alias(f"null_{c}") for c in not_null],
    )
    names = ["duplicate_key", "null_key", *[f"null_{c}" for c in not_null]]
    pairs = ", ".join(f"'{n}', cast(coalesce(`{n}`, 0) as bigint)" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {pairs}) as (check_name, violations)"))


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with their number of copies."""
    return rows.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def check_spec(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """:func:`check_constraints` with the key and required columns of ``spec``."""
    return check_constraints(rows, spec.keys, spec.not_null)
