"""Keeping the catalog in step with snapshots that arrive as many files.

A large snapshot is sent in parts. Under the landing folder lie the parts, at
``lines/feed_file=<snapshot>/part=<part>/``, and, in ``manifests``, for each snapshot the
parts it consists of and how many lines each has (:data:`MANIFEST`). Files may arrive in any
order, a part may be cut off and sent again, and the manifest may come first or last.

The stream takes whatever files are new and only counts their lines. A snapshot is complete
once every part in its manifest has a file with the promised number of lines. Then it is read from
the landing folder and applied as a whole; nothing is copied on the way, and no part is applied
by itself, as the products of the missing parts would be taken for deleted.

Complete snapshots are applied in the order in which they were received. One that is not later
than a snapshot applied before is stale. What became of each snapshot is kept in a log, and for an
applied one the log is written in the same run as the catalog, its change feed and the rejected
lines: a run that is cut short leaves all of them complete for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.names import col
from tidesync.plans.catalog import CATALOG_COLUMNS, KEY, apply_snapshot
from tidesync.sources.sink import Output, finish_pending, path_exists, read_stored, table_exists, write_table

#: What a manifest says of each part of a snapshot.
MANIFEST = "feed_file string, snapshot_ts timestamp_ntz, received_at timestamp_ntz, part string, lines bigint"
LOG = "snapshot_ts timestamp_ntz, status string, parts bigint, complete_parts bigint, feed_file string"
ARRIVALS = "feed_file string, part string, file string, lines bigint, batch_id bigint"
APPLIED, STALE, INCOMPLETE, EMPTY = "applied", "stale", "incomplete", "empty"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _replace(rows: DataFrame, path: str, *by: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def snapshot_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per snapshot: applied, stale, empty (no usable line) or incomplete, with its parts."""
    return _read(spark, f"{table_dir}/snapshots", LOG)


def complete_files(spark: SparkSession, landing_dir: str, table_dir: str) -> DataFrame:
    """Every part in the manifests, with a file that holds all of its lines, or NULL while there is none."""
    promised = _read(spark, f"{landing_dir}/manifests", MANIFEST).distinct()
    arrived = _read(spark, f"{table_dir}/arrivals", ARRIVALS).groupBy("feed_file", "part", "lines").agg(F.min("file").alias("file"))
    return promised.join(arrived, ["feed_file", "part", "lines"], "left")


def apply_complete(spark: SparkSession, landing_dir: str, table_dir: str, schema: StructType, partition_col: str) -> None:
    """Apply every snapshot that is complete by now and note what becomes of the others."""
    finish_pending(spark, f"{table_dir}/catalog")
    log = snapshot_log(spark, table_dir)
    files = complete_files(spark, landing_dir, table_dir)
    settled = log.where(F.col("status") != INCOMPLETE).select("feed_file")
    states = files.join(settled, "feed_file", "left_anti").groupBy("feed_file").agg(
        *[F.max(c).alias(c) for c in ("snapshot_ts", "received_at")], F.count("*").alias("parts"), F.count("file").alias("complete_parts")
    )
    # One row for each snapshot that is still open, a short list.
    waiting = states.orderBy("received_at", "feed_file").collect()
    latest = log.where(F.col("status") == APPLIED).agg(F.max("snapshot_ts")).first()[0]
    for row in waiting:
        name, whole = row["feed_file"], row["parts"] == row["complete_parts"]

        def entry(status: str, row=row) -> DataFrame:
            return spark.createDataFrame([(row["snapshot_ts"], status, row["parts"], row["complete_parts"], row["feed_file"])], LOG)

        if not whole or latest is not None and row["snapshot_ts"] <= latest:
            _replace(entry(STALE if whole else INCOMPLETE), f"{table_dir}/snapshots", "feed_file")
            continue
        # A part that was sent again is read from its complete file only.
        wanted = files.where(F.col("feed_file") == name).select("file")
        # Only this snapshot's folders are listed, however many others have landed.
        folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(name)
        lines = spark.read.schema(schema).option("basePath", f"{landing_dir}/lines").parquet(f"{landing_dir}/lines/feed_file={folder}")
        lines = lines.withColumn("file", F.col("_metadata.file_path")).join(wanted, "file", "left_semi").drop("file", "part")
        lines = lines.repartition(col(KEY)).persist()  # read several times, from what may be many small files
        if lines.where(col(KEY).isNotNull()).isEmpty():  # it would delete the whole catalog
            _replace(entry(EMPTY), f"{table_dir}/snapshots", "feed_file")
            lines.unpersist()
            continue
        done = Output(f"{table_dir}/snapshots", "feed_file", lambda _, done=entry(APPLIED): done)
        apply_snapshot(spark, f"{table_dir}/catalog", lines, name, table_dir, partition_col, also=[done])
        lines.unpersist()
        latest = row["snapshot_ts"]


def snapshot_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    initial: DataFrame,
    *,
    partition_col: str = "category",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Take all files that have landed (``availableNow``) and return the catalog afterwards.

    ``schema`` is that of a line, ``feed_file`` included. ``initial`` seeds the catalog on the first run.
    Under ``table_dir`` lie ``catalog``, ``changes``, ``quarantine`` and ``snapshots`` (the log).
    """
    landing_dir, table_dir = landing_dir.rstrip("/"), table_dir.rstrip("/")
    if not table_exists(spark, f"{table_dir}/catalog"):
        if path_exists(spark, f"{table_dir}/snapshots"):
            raise ValueError(f"snapshots were applied to {table_dir}, but its catalog is gone")
        write_table(initial.select(*[col(c) for c in CATALOG_COLUMNS]), f"{table_dir}/catalog", partition_col)
    schema = StructType([f for f in schema if f.name not in ("feed_file", "part")]).add("feed_file", "string").add("part", "string")

    def take(files: DataFrame, batch_id: int) -> None:
        counted = files.groupBy("feed_file", "part", "file").agg(F.count("*").alias("lines"))
        _replace(counted.withColumn("batch_id", F.lit(batch_id)).coalesce(1), f"{table_dir}/arrivals", "batch_id")
        apply_complete(spark, landing_dir, table_dir, schema, partition_col)

    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing_dir}/lines")
    files = files.select("feed_file", "part", F.col("_metadata.file_path").alias("file"))
    query = files.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    apply_complete(spark, landing_dir, table_dir, schema, partition_col)  # a manifest may have come after the last file
    return read_stored(spark, f"{table_dir}/catalog").select(*[col(c) for c in CATALOG_COLUMNS])
