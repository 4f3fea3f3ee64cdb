"""Writing tables so that only what changed is rewritten.

A table is a parquet folder partitioned by :data:`PART`, a text made from one of its
columns that keeps NULL, empty text and digits apart; the column itself stays in the data.
A partition is rewritten only when it holds a real change, an emptied one is overwritten
with nothing, and a run without changes writes no file at all.

Spark refuses to overwrite a table it is reading, and a run often has more to write than the
table: its change feed, the lines it refused, a log. So all new content is staged beside the
table first. Then a journal names every output of the run, and only then are they written, one
after the other. A run that was cut short before the journal has changed nothing; one that was
cut short after it is finished by the next one (:func:`open_table`), whichever output it had
reached. The journal is empty again after each run. The stage of a run that was cut short is
replaced by the next write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.functions.names import col, quote

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged writes.

    It is the cluster's ``spark.checkpoint.dir``. When the session names none,
    a folder inside the session's warehouse (the shared location where the
    cluster keeps its tables) is used instead, never a machine-local temp dir.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_tidesync_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints go to the shared checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for staged data of this run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/tidesync-{name}-{uuid.uuid4().hex}"


PART = "_part"


def part_value(value: Column) -> Column:
    """The partition of a row with this value."""
    return F.when(value.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), value.cast("string")))


def _hadoop(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is something at ``path``, on any file system; other failures are raised."""
    files, where = _hadoop(spark, path)
    return files.exists(where)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    files, where = _hadoop(spark, path)
    out = files.create(where, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    files, where = _hadoop(spark, path)
    stream = files.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _schema_path(path: str) -> str:
    return f"{path.rstrip('/')}/_schema"


def _journal_path(path: str) -> str:
    return f"{path.rstrip('/')}/_journal"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path`` in full (its schema comes last)."""
    return path_exists(spark, _schema_path(path))


@dataclass(frozen=True)
class Layout:
    """How the rows of a table lie in the files of its partitions, also after later writes.

    ``find_by`` names the key columns by which small statements find their rows: files hold narrow
    ranges of the first one and Bloom filters of all. ``join_by`` names the key by which large sources
    are joined: each of the ``buckets`` holds all rows with some of its values, so that a join on it
    moves only the other side. A bucket is read by one task and should stay within some GB. With fewer
    buckets than ``spark.sql.shuffle.partitions`` Spark may still choose to move the table.
    """

    find_by: Sequence[str] = ()
    join_by: Sequence[str] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if self.find_by and self.join_by:
            raise ValueError("a table is laid out either by find_by or by join_by")


def write_table(df: DataFrame, path: str, partition_by: str, find_by: Sequence[str] = (), join_by: Sequence[str] = (), buckets: int | None = None) -> None:
    """Write the first version of a table; it may be empty. For the last three see :class:`Layout`; there
    are as many buckets as shuffle partitions if their number is not given."""
    spark = df.sparkSession
    layout = Layout(list(find_by), list(join_by), buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = df.withColumn(PART, part_value(col(partition_by)))
    _save(_dealt(rows, layout), path, PART, "static", layout)
    _describe(spark, path, df.schema, layout)


def _describe(spark: SparkSession, path: str, schema: StructType, layout: Layout) -> None:
    """Replace what is known of a table in one step, so that there is always a whole description."""
    jvm, fresh = spark._jvm, f"{_schema_path(path)}-new"
    _write_text(spark, fresh, json.dumps({"rows": schema.jsonValue(), **asdict(layout)}))
    files, where = _hadoop(spark, _schema_path(path))
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(_hadoop(spark, fresh)[1], where, options)


def widen_stored(spark: SparkSession, path: str, schema: StructType) -> None:
    """Give the table at ``path`` new columns or wider types. No file is written anew: what the
    stored files lack reads as NULL, and narrower numbers are widened as they are read."""
    finish_pending(spark, path)
    now, layout = _about(spark, path)
    lost = [c for c in now.names if c not in schema.names]
    if lost:
        raise ValueError(f"columns {lost} of the table are missing from its new schema")
    if [(f.name, f.dataType) for f in now] != [(f.name, f.dataType) for f in schema]:
        _describe(spark, path, schema, layout)


def _dealt(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rows dealt to tasks as they should lie in files. Buckets are dealt when they are saved."""
    if layout.join_by:
        return rows
    if not layout.find_by:
        return rows.hint("rebalance", PART)
    order = [F.col(PART), *[col(c) for c in layout.find_by]]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _save(df: DataFrame, path: str, partition_by: str, mode: str, layout: Layout = Layout()) -> None:
    if layout.join_by:
        columns = [c for c in df.columns if c != PART]
        with _registered(df.sparkSession, path, df.select(*[col(c) for c in columns]).schema, layout, mode) as table:
            dealt = df.repartition(layout.buckets, *[col(c) for c in layout.join_by])
            dealt.select(*[col(c) for c in columns], PART).write.mode("overwrite").insertInto(table)
        return
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in layout.find_by}
    df.write.mode("overwrite").options(partitionOverwriteMode=mode, **filters).partitionBy(partition_by).parquet(path)


@contextmanager
def _registered(spark: SparkSession, path: str, schema: StructType, layout: Layout, mode: str = "static") -> Iterator[str]:
    """A passing name for the folder at ``path`` in the session's catalog, the only place where Spark
    looks up buckets. The partitions are those found in the folder."""
    settings = {"spark.sql.hive.manageFilesourcePartitions": "false", "spark.sql.sources.partitionOverwriteMode": mode}
    before = {name: spark.conf.get(name) for name in settings}
    table = f"_tidesync_t_{uuid.uuid4().hex}"
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    keys, location = ", ".join(quote(c) for c in layout.join_by), path.replace("'", "\\'")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sql(
            f"CREATE TABLE {table} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout.buckets} BUCKETS LOCATION '{location}'"
        )
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        for name, value in before.items():
            spark.conf.set(name, value)


def _about(spark: SparkSession, path: str) -> tuple[StructType, Layout]:
    """The schema of a table and how its rows are laid out."""
    about = json.loads(_read_text(spark, _schema_path(path)))
    return StructType.fromJson(about.pop("rows")), Layout(**about)


def _schema(spark: SparkSession, path: str) -> StructType:
    return _about(spark, path)[0]


def read_stored(spark: SparkSession, path: str, values: Sequence | None = None) -> DataFrame:
    """The table at ``path``; with ``values`` only the partitions of these."""
    schema, layout = _about(spark, path)
    names = list(schema.names)
    if layout.join_by:
        with _registered(spark, path, schema, layout) as table:
            rows = spark.table(table)
    else:
        rows = spark.read.schema(schema.add(PART, "string")).parquet(path)
    if values is not None:
        rows = rows.where(F.col(PART).isin(["n" if v is None else f"v{v}" for v in values]))
    return rows.select(*[col(c) for c in names])


def open_table(spark: SparkSession, path: str, values: Sequence | None = None) -> DataFrame:
    """:func:`read_stored` for a job that will write: a run that was cut short is finished first."""
    finish_pending(spark, path)
    return read_stored(spark, path, values)


def finish_pending(spark: SparkSession, path: str) -> None:
    """Write all outputs of a run over the table at ``path`` that was cut short after its journal."""
    if not path_exists(spark, _journal_path(path)):
        return
    try:
        outputs = json.loads(_read_text(spark, _journal_path(path)) or "[]")
    except json.JSONDecodeError:  # cut off while the journal was written: no output had been touched
        return
    if outputs:
        _finish(spark, path, outputs)


def _note(spark: SparkSession, path: str, outputs: list[dict], done: bool) -> None:
    _write_text(spark, _journal_path(path), "" if done else json.dumps(outputs))


def _finish(spark: SparkSession, path: str, outputs: list[dict]) -> None:
    """Bring the staged rows into all outputs. Doing it again changes nothing."""
    from tidesync.operators.changes import next_state

    for output in outputs:
        rows = spark.read.schema(StructType.fromJson(output["schema"])).parquet(output["staged"])
        if output["by"] != PART:
            _save(rows, output["path"], output["by"], "dynamic")
            continue
        if output["rewritten"]:
            rows = next_state(rows.where(F.col(PART).isin(output["rewritten"])))
            _save(rows.drop(*[c for c in rows.columns if c.startswith("_old_")]), path, PART, "dynamic", _about(spark, path)[1])
        for part in output["emptied"]:
            _empty_partition(spark, path, part)
    _note(spark, path, outputs, True)


@dataclass(frozen=True)
class Output:
    """Rows that a run writes besides its table, such as its change feed: those of ``rows``, which
    takes the table's rows in changed partitions with their ``action``. Partitions of ``by`` that
    get rows are replaced, so that a repeated run leaves the same."""

    path: str
    by: str
    rows: Callable[[DataFrame], DataFrame]


def write_changed(
    spark: SparkSession,
    path: str,
    result: DataFrame,
    partition_col: str,
    *,
    old_partition_col: str | None = None,
    action_col: str = "action",
    also: Sequence[Output] = (),
) -> dict:
    """Rewrite only the partitions of the table at ``path`` that hold a real change.

    ``result`` is a change result (every row with its ``action``; deleted rows
    keep their stored values; ``old_partition_col`` holds the value a row
    had before). One small aggregation gives, per partition, whether a row
    changed there and how many rows remain; only rows of touched partitions are staged.
    The outputs in ``also`` are written in the same run: all of them, or, until the
    next run finishes it, none that matters. Returns the ``rewritten`` and ``emptied`` values.
    """
    old_col = old_partition_col or partition_col
    act = F.col(action_col)
    changed = F.coalesce(act.isin("insert", "update", "delete"), F.lit(False))
    stored = F.col("_stored") if "_stored" in result.columns else F.lit(True)
    remains = act.isNull() | ((act != "delete") & ((act != "conflict") | stored))
    marks = result.select(
        F.explode(
            F.array(
                F.struct(part_value(col(old_col)).alias("part"), (changed & stored).alias("touch"), F.lit(0).alias("n")),
                F.struct(part_value(col(partition_col)).alias("part"), changed.alias("touch"), remains.cast("int").alias("n")),
            )
        ).alias("m")
    ).select("m.*")
    # One row per partition: a short list, safe to bring to the driver.
    parts = marks.groupBy("part").agg(F.max("touch").alias("touched"), F.sum("n").alias("rows")).where("touched").collect()
    rewritten = sorted(r["part"] for r in parts if r["rows"])
    emptied = sorted(r["part"] for r in parts if not r["rows"])
    outputs = []

    def stage(rows: DataFrame, where: str, by: str, **more) -> DataFrame:
        staged = f"{path.rstrip('/')}/_stage/{len(outputs)}"
        rows.write.mode("overwrite").parquet(staged)
        outputs.append({"path": where, "by": by, "staged": staged, "schema": rows.schema.jsonValue(), **more})
        return spark.read.schema(rows.schema).parquet(staged)

    touched = result.limit(0)
    if parts:
        touched = result.withColumn(PART, part_value(col(partition_col))).where(F.col(PART).isin(rewritten + emptied))
        touched = stage(_dealt(touched, _about(spark, path)[1]), path, PART, rewritten=rewritten, emptied=emptied).drop(PART)
    for output in also:
        stage(output.rows(touched), output.path, output.by)
    if outputs:
        _note(spark, path, outputs, False)
        _finish(spark, path, outputs)
        for output in outputs:
            files, where = _hadoop(spark, output["staged"])
            files.delete(where, True)
    return {"rewritten": [p[1:] if p != "n" else None for p in rewritten], "emptied": [p[1:] if p != "n" else None for p in emptied]}


def change_table(spark: SparkSession, path: str, partition_col: str, change: Callable[[DataFrame], DataFrame]) -> dict:
    """Apply ``change`` to the table at ``path`` and write what it really changed.

    ``change`` takes the stored rows and returns a change result, as ``merge``, ``update_set`` or
    ``delete_rows`` do. If it moves rows to other partitions, the result also holds their earlier
    value as ``_old_<partition_col>``. Returns what :func:`write_changed` does.
    """
    result = change(open_table(spark, path))
    before = f"_old_{partition_col}"
    return write_changed(spark, path, result, partition_col, old_partition_col=before if before in result.columns else None)


def _empty_partition(spark: SparkSession, path: str, part: str) -> None:
    """Overwrite one partition with no rows.

    A static-partition ``INSERT OVERWRITE`` of an empty result clears that
    partition and writes nothing back; no other partition is touched. The
    table is registered only for the statement, over the existing folder.
    """
    schema = _schema(spark, path)
    literal = "'" + part.replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote(f.name)}" for f in schema.fields)
    table = f"_tidesync_t_{uuid.uuid4().hex}"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) LOCATION '{location}'")
    try:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({PART} = {literal})")
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PART} = {literal}) SELECT {none} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


#: Hash buckets of a stream's table. A batch rewrites the buckets it changes, so a bucket should
#: stay within some GB. The count is kept with the table: for another one, write the table anew.
BUCKETS = 4
