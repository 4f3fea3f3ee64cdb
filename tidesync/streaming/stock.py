"""Keeping the stock rollup current from a stream of moves.

Moves land as files in ascending ``loaded_at``. The stream drops redelivered
moves by their id, so copies count once however far apart they land, and a move
counts however late it comes. The ids seen are kept in the state store, eight bytes
and some overhead for each. A streaming aggregation then keeps each group's totals over the whole
stream in Spark's checkpointed state store; in update mode every micro-batch
hands over exactly the groups whose totals moved, with their full values.

The rollup table is stored partitioned by a hash bucket of the group (their
number is a parameter of the first run). Each
batch reads only the buckets its groups fall in, compares the new totals with
the stored rows (NULL warehouse matching NULL), and rewrites only buckets with
a real change. A replayed batch carries the same totals, finds nothing to
change and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.names import col
from tidesync.operators.changes import merge
from tidesync.sources.sink import BUCKETS, open_table, read_stored, table_exists, write_changed, write_table
from tidesync.spec import TableSpec

GROUP = ["warehouse_code", "product_id"]
VALUES = ["on_hand", "move_count", "last_moved_at"]
BUCKET = "_bucket"
ROLLUP_SPEC = TableSpec(keys=tuple(GROUP), null_safe_keys=True, preserved=())


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[col(c) for c in GROUP]), F.lit(buckets)).cast("int")


def _table_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/rollup"


def _meta_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/_meta"


def apply_totals(spark: SparkSession, totals: DataFrame, state_dir: str) -> None:
    """Write the groups of one micro-batch whose rollup values really change."""
    buckets_n = spark.read.parquet(_meta_path(state_dir)).first()["buckets"]
    totals = totals.withColumn(BUCKET, _bucket(buckets_n)).persist()
    # Buckets are a fixed, small set; only the batch's buckets are read and rewritten.
    buckets = [r[0] for r in totals.select(BUCKET).distinct().collect()]
    if not buckets:
        totals.unpersist()
        return
    path = _table_path(state_dir)
    current = open_table(spark, path, buckets)
    result = merge(current, totals, ROLLUP_SPEC, old_values=(BUCKET,))
    write_changed(spark, path, result, BUCKET, old_partition_col=f"_old_{BUCKET}")
    totals.unpersist()


def rollup_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    base: DataFrame,
    *,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Run the stream over every file present (``availableNow``) and return the
    rollup afterwards. ``base`` seeds the rollup table on the first run."""
    path = _table_path(state_dir)
    if not table_exists(spark, path):
        # The bucket count comes first, so that a table never lacks it.
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(_meta_path(state_dir))
        write_table(base.select(*GROUP, *VALUES).withColumn(BUCKET, _bucket(buckets)), path, BUCKET)
    moves = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing_dir)
    # No watermark: a move counts however late it is first delivered. The state holds one key for each move.
    distinct = moves.dropDuplicates(["move_id"])
    totals = distinct.groupBy(*[col(c) for c in GROUP]).agg(
        F.sum("qty").cast("bigint").alias("on_hand"),
        F.count(F.lit(1)).cast("bigint").alias("move_count"),
        F.max("moved_at").alias("last_moved_at"),
    )
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: apply_totals(spark, df, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_stored(spark, path).select(*GROUP, *VALUES)


def current_rollup(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rollup as the stream has left it."""
    return read_stored(spark, _table_path(state_dir)).select(*GROUP, *VALUES)
