"""Keeping the catalog in step with supplier files as they land.

Each file dropped into the landing folder is one complete snapshot. The stream
reads the folder with a declared schema and ``maxFilesPerTrigger=1``, so every
micro-batch is exactly one whole file, in arrival order. ``foreachBatch``
applies it with the sync rules and rewrites only the catalog partitions that
hold a real change.

Restarts and replays are safe:

* the stream checkpoint remembers which files were taken, so a restart resumes
  after the last file;
* an ``_applied`` log (one row per batch) records what each batch did; a batch
  found there is not applied again;
* applying the same snapshot twice changes nothing anyway (the sync is
  idempotent), so a crash between writing the table and the log is harmless.

A file whose snapshot time is not later than the latest one applied is stale: it
is logged as such and skipped whole. An empty file, or one without a usable
line, is refused: applied as a snapshot it would delete the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.names import col
from tidesync.plans.catalog import CATALOG_COLUMNS, sync_result
from tidesync.sources.sink import open_table, path_exists, read_stored, table_exists, write_changed, write_table

APPLIED, STALE = "applied", "stale"


def _log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_applied"


def _catalog_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/catalog"


def _read_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The log, or None before the first batch; a log that cannot be read fails the job."""
    return spark.read.parquet(_log_path(table_dir)) if path_exists(spark, _log_path(table_dir)) else None


def apply_file(spark: SparkSession, lines: DataFrame, batch_id: int, table_dir: str, partition_col: str = "category") -> str:
    """Apply one micro-batch (one supplier file) to the catalog under ``table_dir``."""
    log = _read_log(spark, table_dir)
    if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return "replayed"
    # The batch is read several times (checks, then the sync); keep it in memory once. One file may
    # reach few tasks, so its lines are dealt out by product, as the sync needs them.
    lines = lines.repartition(col("product_id")).persist()
    # One row per file in the batch: a handful of values reach the driver.
    files = lines.groupBy("feed_file").agg(F.max("snapshot_ts").alias("snapshot_ts"), F.count(F.lit(1)).alias("n")).collect()
    if not files:
        raise ValueError(f"batch {batch_id} holds no lines: an empty snapshot would delete the whole catalog")
    if len(files) != 1:
        raise ValueError(f"batch {batch_id} holds {len(files)} files; each batch must be one whole snapshot")
    name, ts = files[0]["feed_file"], files[0]["snapshot_ts"]
    if lines.where(col("product_id").isNotNull()).limit(1).count() == 0:
        raise ValueError(f"file {name} holds no usable line; refusing to apply an empty snapshot")
    latest = None if log is None else log.where(F.col("status") == APPLIED).agg(F.max("snapshot_ts")).first()[0]
    status = APPLIED
    if latest is not None and ts <= latest:
        status = STALE
    else:
        current = open_table(spark, _catalog_path(table_dir)).select(*[col(c) for c in CATALOG_COLUMNS])
        # Read twice: to find the changed partitions, and to write their rows.
        result = sync_result(current, lines, old_values=(partition_col,)).persist()
        write_changed(spark, _catalog_path(table_dir), result, partition_col, old_partition_col=f"_old_{partition_col}")
        result.unpersist()
    entry = spark.createDataFrame(
        [(batch_id, name, ts, status)], "batch_id long, feed_file string, snapshot_ts timestamp_ntz, status string"
    )
    entry.write.mode("append").parquet(_log_path(table_dir))
    lines.unpersist()
    return status


def sync_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    initial: DataFrame | None = None,
    *,
    file_format: str = "parquet",
    partition_col: str = "category",
) -> DataFrame:
    """Run the stream over every file present (``availableNow``) and return the
    catalog afterwards. ``initial`` seeds the table on the first run."""
    from tidesync.sources.csv import CSV_READ_OPTIONS, marker_texts

    if initial is not None and not table_exists(spark, _catalog_path(table_dir)):
        if _read_log(spark, table_dir) is not None:
            raise ValueError(f"files were applied to {table_dir}, but its table is gone")
        write_table(initial.select(*[col(c) for c in CATALOG_COLUMNS]), _catalog_path(table_dir), partition_col)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    if file_format == "csv":
        reader = reader.options(**CSV_READ_OPTIONS, mode="FAILFAST")
    stream = reader.format(file_format).load(landing_dir)
    if file_format == "csv":
        stream = marker_texts(stream)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_file(spark, df, bid, table_dir, partition_col))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stored(spark, _catalog_path(table_dir)).select(*[col(c) for c in CATALOG_COLUMNS])


def applied_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """What each batch did: applied or skipped as stale."""
    return _read_log(spark, table_dir)
