"""Applying statement images to the note table as they arrive.

Image files land in a folder, each holding whole statements (a statement is
never split across files). The stream takes one file per micro-batch in arrival
order; ``foreachBatch`` applies the batch's statements in (stmt_ts, stmt_id)
order with the no-op-skipping rules.

The note table is stored partitioned by a hash bucket of ``note_id`` (their
number is a parameter of the first run). A batch
reads only the notes its images name, computes their new state, and rewrites
only the buckets holding a real change; buckets the batch does not touch keep
their files.

Exactly-once effect across restarts: a ``_log`` table holds, per applied batch,
the identity high-water mark after it. A batch already in the log is skipped,
so a replay changes nothing and issues no ids; a restart reads the latest entry
and goes on from there. A crash between the table write and the log entry is
safe too: the batch is applied again to the already-updated notes, its
updates are then no-ops, and new notes get the same ids (they follow the
logged high-water mark), so each bucket is rewritten with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.names import col
from tidesync.operators.classify import ACTION, STORED_FLAG
from tidesync.plans.notes import KEY, NOTE_COLUMNS, final_notes, high_water, note_events
from tidesync.sources.sink import BUCKETS, open_table, path_exists, read_stored, table_exists, write_changed, write_table

BUCKET = "_bucket"


def _log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_log"


def _notes_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/notes"


def _read_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The log, or None before the first run; a log that cannot be read fails the job."""
    return spark.read.parquet(_log_path(table_dir)) if path_exists(spark, _log_path(table_dir)) else None


def _bucket(c, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def apply_batch(spark: SparkSession, images: DataFrame, batch_id: int, table_dir: str) -> None:
    log = _read_log(spark, table_dir)
    if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return
    state = log.agg(F.max("high_water").alias("h"), F.max("buckets").alias("b")).first()
    high, buckets_n = state["h"], state["b"]
    images = images.persist()
    open_table(spark, _notes_path(table_dir))
    named = images.where(col(KEY).isNotNull()).select(col(KEY)).distinct()
    # Buckets are a fixed, small set: the list of named buckets prunes the scan
    # to those partitions, and only notes the batch names can change. The
    # bucket list (at most one entry per bucket) is what reaches the driver.
    buckets = [r[0] for r in named.select(_bucket(col(KEY), buckets_n)).distinct().collect()]
    in_named = read_stored(spark, _notes_path(table_dir), buckets)
    reached = in_named.join(named, KEY, "left_semi").select(*[col(c) for c in NOTE_COLUMNS])
    events = note_events(reached, images, high=high).cache()
    effective = F.col("action").isin("insert", "update", "delete")
    # One small aggregation gives both the new ids issued and the buckets touched.
    summary = events.agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.collect_set(F.when(effective, _bucket(col(KEY), buckets_n))).alias("buckets"),
    ).first()
    inserted, touched_buckets = summary["inserted"], list(summary["buckets"])
    after = final_notes(events)
    touched = events.where(effective).select(col(KEY)).distinct()
    deleted = events.where(F.col("action") == "delete").select(col(KEY))
    changed_rows = after.join(touched, KEY, "left_semi").withColumn(ACTION, F.lit("update"))
    gone = reached.join(deleted, KEY, "left_semi").withColumn(ACTION, F.lit("delete"))
    # The rest of each touched bucket is carried unchanged so the bucket can be rewritten whole.
    untouched = (
        read_stored(spark, _notes_path(table_dir), touched_buckets)
        .drop(BUCKET)
        .join(touched, KEY, "left_anti")
        .withColumn(ACTION, F.lit(None).cast("string"))
    )
    result = (
        changed_rows.unionByName(gone)
        .unionByName(untouched)
        .withColumn(STORED_FLAG, F.lit(True))
        .withColumn(BUCKET, _bucket(col(KEY), buckets_n))
    )
    write_changed(spark, _notes_path(table_dir), result, BUCKET)
    events.unpersist()
    images.unpersist()
    spark.createDataFrame([(batch_id, high + inserted, buckets_n)], "batch_id long, high_water long, buckets int").write.mode(
        "append"
    ).parquet(_log_path(table_dir))


def image_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    initial: DataFrame,
    *,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Run the stream over every file present (``availableNow``) and return the
    note table afterwards. ``initial`` seeds the table on the first run."""
    if not table_exists(spark, _notes_path(table_dir)):
        log = _read_log(spark, table_dir)
        if log is not None and not log.where("batch_id >= 0").isEmpty():
            raise ValueError(f"statements were applied to {table_dir}, but its table is gone")
        # The log comes first, so that a table never lacks its bucket count and high-water mark.
        spark.createDataFrame([(-1, high_water(initial), buckets)], "batch_id long, high_water long, buckets int").write.mode(
            "overwrite"
        ).parquet(_log_path(table_dir))
        seeded = initial.select(*[col(c) for c in NOTE_COLUMNS]).withColumn(BUCKET, _bucket(col(KEY), buckets))
        write_table(seeded, _notes_path(table_dir), BUCKET)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stored(spark, _notes_path(table_dir)).select(*[col(c) for c in NOTE_COLUMNS])
