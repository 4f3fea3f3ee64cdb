"""Snapshot feeds: loading supplier files and deciding which lines can be applied.

A feed is a table of lines, each tagged with the file it came from. Within one
file a line is rejected when its key is NULL (``null_key``); lines that agree on
the key and every value column count once; and a key that still has two or more
distinct versions in the file is ``conflict``: all of its lines are rejected and
its stored row is left alone by a sync.

Everything here is one shuffle on ``(file, key)``: the per-key minimum and
maximum of the value struct are equal exactly when every line of that key agrees
(NULL fields compare equal inside a struct), and both aggregate partially on the
map side, so repeated lines collapse before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.names import col

NULL_KEY = "null_key"
CONFLICT = "conflict"


def load_feed_csv(spark: SparkSession, path: str, schema: StructType, *, line_breaks: bool = True, **options) -> DataFrame:
    """Load a supplier CSV file or folder with a declared schema.

    Malformed lines fail the read (``FAILFAST``) instead of turning into NULLs.
    The options keep NULL and empty text apart, keep leading and trailing
    blanks, and allow quoted values with line breaks, so a file written by
    :func:`tidesync.sources.csv.write_csv` reads back unchanged.

    A file whose values may hold line breaks has to be read from its start, by one
    task. Without ``line_breaks`` large files are split over tasks.
    """
    from tidesync.sources.csv import CSV_READ_OPTIONS, marker_texts

    opts = {**CSV_READ_OPTIONS, "multiLine": str(line_breaks).lower(), "mode": "FAILFAST", **options}
    return marker_texts(spark.read.schema(schema).options(**opts).csv(path))


def file_by_snapshot(feed: DataFrame, newest: bool = True, file_col: str = "feed_file", ts_col: str = "snapshot_ts") -> str | None:
    """Name of the file with the greatest (or smallest) snapshot time.

    Only two columns are scanned and a single value reaches the driver, so the
    later filter on the file name is pushed into the parquet scan.
    """
    pick = F.max_by if newest else F.min_by
    row = feed.select(pick(col(file_col), col(ts_col)).alias("f")).first()
    return None if row is None else row["f"]


def accepted_rows(
    lines: DataFrame,
    key: str,
    values: Sequence[str],
    group: Sequence[str] = ("feed_file", "snapshot_ts"),
    keep_conflicts: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``(group, key)`` with a non-NULL key.

    Columns: ``group``, ``key``, ``carry``, ``_conflict`` (the key has
    differing lines) and the value columns (NULL for conflicted keys). With
    ``keep_conflicts=False`` only accepted keys are returned. ``carry`` names
    columns that are constant within a group (such as a file's snapshot time);
    they ride along as aggregates instead of widening the grouping key, so
    the output stays hash-partitioned on exactly ``(group, key)``.
    """
    group = list(group)
    vals = F.struct(*[col(c) for c in values])
    agg = (
        lines.where(col(key).isNotNull())
        .groupBy(*[col(g) for g in group], col(key))
        .agg(F.min(vals).alias("_lo"), F.max(vals).alias("_hi"), *[F.max(col(c)).alias(c) for c in carry])
    )
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    out = agg.select(
        *[col(g) for g in group],
        col(key),
        *[col(c) for c in carry],
        conflict.alias("_conflict"),
        *[F.when(~conflict, F.col("_lo").getField(c)).alias(c) for c in values],
    )
    if not keep_conflicts:
        out = out.where(~F.col("_conflict")).drop("_conflict")
    return out


def line_status(lines: DataFrame, key: str, values: Sequence[str], file_col: str = "feed_file") -> DataFrame:
    """Every line with a ``reason``: ``null_key``, ``conflict`` or NULL (usable).

    A window over ``(file, key)`` marks conflicts without joining the lines back
    to an aggregate.
    """
    vals = F.struct(*[col(c) for c in values])
    w = Window.partitionBy(col(file_col), col(key))
    reason = (
        F.when(col(key).isNull(), F.lit(NULL_KEY))
        .when(~F.min(vals).over(w).eqNullSafe(F.max(vals).over(w)), F.lit(CONFLICT))
    )
    return lines.withColumn("reason", reason)


def quarantine(lines: DataFrame, key: str, values: Sequence[str], file_col: str = "feed_file", line_col: str = "line_no") -> DataFrame:
    """The lines that cannot be applied, with their reason."""
    named = [col(file_col), col(line_col), col(key)]
    # Lines without a key need no comparison: kept out of the window, they never meet in one task.
    keyed = lines.where(col(key).isNotNull()).select(*named, *[col(c) for c in values])
    conflicts = line_status(keyed, key, values, file_col).where(F.col("reason").isNotNull()).select(*named, "reason")
    return lines.where(col(key).isNull()).select(*named, F.lit(NULL_KEY).alias("reason")).union(conflicts)


def file_checks(lines: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Per file: line counts, NULL keys, repeated lines, conflicted and accepted keys,
    and whether the file arrived after a file with a later snapshot."""
    vals = F.struct(*[col(c) for c in values])
    # Distinct versions per (file, key): one shuffle, partial aggregation on the map side.
    versions = (
        lines.where(col(key).isNotNull())
        .groupBy("feed_file", key, vals.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("feed_file", key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .groupBy("feed_file")
        .agg(
            F.sum("versions").alias("distinct_rows"),
            F.count_if(F.col("versions") > 1).alias("conflicted_keys"),
            F.count_if(F.col("versions") == 1).alias("accepted_keys"),
        )
    )
    per_file = lines.groupBy("feed_file").agg(
        F.max("snapshot_ts").alias("snapshot_ts"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(col(key).isNull()).alias("null_key_lines"),
    )
    # A file is late when a file with a later snapshot arrived before it: the
    # earliest arrival among later snapshots, over the small per-file table.
    by_snapshot = per_file.groupBy("snapshot_ts").agg(F.min("received_at").alias("_first_arrival"))
    later = Window.orderBy(F.col("snapshot_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_later = by_snapshot.select("snapshot_ts", F.min("_first_arrival").over(later).alias("_later_arrival"))
    late = per_file.join(first_later, "snapshot_ts").select(
        "feed_file", F.coalesce(F.col("_later_arrival") < F.col("received_at"), F.lit(False)).alias("late")
    )
    return (
        per_file.join(versions, "feed_file", "left")
        .join(late, "feed_file", "left")
        .select(
            "feed_file",
            "snapshot_ts",
            "received_at",
            "lines",
            "null_key_lines",
            (F.col("lines") - F.col("null_key_lines") - F.coalesce(F.col("distinct_rows"), F.lit(0))).alias("repeated_lines"),
            F.coalesce(F.col("conflicted_keys"), F.lit(0)).alias("conflicted_keys"),
            F.coalesce(F.col("accepted_keys"), F.lit(0)).alias("accepted_keys"),
            F.coalesce(F.col("late"), F.lit(False)).alias("late"),
        )
    )


def file_order(feed: DataFrame) -> DataFrame:
    """One row per file with its position (1, 2, ...) in snapshot order.

    The feed's file-name and time columns are scanned once and aggregated to
    one row per delivered file; that list grows with time, not with the data
    volume, so it is brought to the driver and handed back as a small local
    table that later plans can broadcast without scanning the feed again.
    """
    spark = feed.sparkSession
    files = feed.groupBy("feed_file").agg(F.max("snapshot_ts").alias("snapshot_ts")).collect()
    ordered = sorted(files, key=lambda r: (r["snapshot_ts"] is None, r["snapshot_ts"], r["feed_file"]))
    data = [(r["feed_file"], r["snapshot_ts"], i) for i, r in enumerate(ordered, start=1)]
    return spark.createDataFrame(data, "feed_file string, snapshot_ts timestamp_ntz, file_seq int")


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(text).cast("timestamp_ntz")
