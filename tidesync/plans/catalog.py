"""Catalog jobs: keeping ``product_catalog`` in step with the supplier's snapshots.

The supplier sends the full catalog as a file every few hours. Each file is
cleaned the same way (:mod:`tidesync.sources.feed`): NULL keys are rejected,
repeated lines count once, and a key with disagreeing lines is a conflict that
leaves its stored row alone. The cleaned newest file is then compared with the
stored catalog on ``product_id`` by one full outer join.

Compared columns are the eight supplier columns. ``created`` and ``modified``
are audit columns (written on insert, kept on update) and ``price_band`` is
derived from the price on every written row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tidesync.functions.compare import COLLATED, NULL_SAFE, STRICT, column_differences
from tidesync.functions.fingerprint import row_fingerprint
from tidesync.functions.names import col
from tidesync.functions.rules import price_band
from tidesync.operators.changes import change_feed, change_summary, merge, sync_snapshot, update_from, update_set
from tidesync.operators import diff
from tidesync.operators.classify import ACTION, DELETE, INSERT, NOOP, OLD, UPDATE, classify, new, old
from tidesync.operators.columns import fit_schema, widened_schema
from tidesync.sources.feed import accepted_rows, file_by_snapshot, quarantine
from tidesync.sources.sink import Output, change_table, open_table, widen_stored, write_changed
from tidesync.sources.tables import read_table
from tidesync.spec import TableSpec

CATALOG = "product_catalog"
FEED = "catalog_feed"
KEY = "product_id"
# The supplier's columns, in file order; these are the compared columns.
COMPARED = ["supplier_code", "sku", "name", "description", "category", "unit_price", "size", "color"]
CATALOG_COLUMNS = [KEY, *COMPARED, "price_band", "created", "modified"]

# What the hand-written update copies.
HAND_UPDATED = ["name", "unit_price"]

CATALOG_SPEC = TableSpec(
    keys=(KEY,),
    computed={"price_band": lambda: price_band(F.col("unit_price"))},
    preserved=("created", "modified"),
    ignored=("created", "modified"),
)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, FEED)


def snapshot_lines(feed: DataFrame, newest: bool = True, file: str | None = None) -> DataFrame:
    """The lines of one file: ``file`` if given, else the newest (or oldest)."""
    name = file if file is not None else file_by_snapshot(feed, newest=newest)
    return feed.where(F.col("feed_file") == F.lit(name))


def snapshot_source(lines: DataFrame, keep_conflicts: bool = True) -> DataFrame:
    """Cleaned rows of one file, shaped as a sync source.

    Inserts take ``created`` from the file's snapshot time and ``modified`` NULL;
    the spec ignores both in the change test and keeps them on update.
    """
    acc = accepted_rows(lines, KEY, COMPARED, group=(), keep_conflicts=keep_conflicts, carry=("snapshot_ts",))
    extra = [F.col("_conflict")] if keep_conflicts else []
    return acc.select(
        col(KEY),
        *[col(c) for c in COMPARED],
        F.col("snapshot_ts").alias("created"),
        F.lit(None).cast("timestamp_ntz").alias("modified"),
        *extra,
    )


def _feed_output(result: DataFrame) -> DataFrame:
    return result.select(col(KEY), F.col(ACTION), *[col(c) for c in CATALOG_COLUMNS[1:]])


def sync_result(
    catalog: DataFrame, lines: DataFrame, *, mode: str = NULL_SAFE, spec: TableSpec = CATALOG_SPEC, old_values: tuple[str, ...] = ()
) -> DataFrame:
    """Every stored or incoming product with its action and resulting row."""
    source = snapshot_source(lines)
    return sync_snapshot(catalog, source, spec, mode=mode, conflict_col="_conflict", old_values=old_values)


# --- queries ------------------------------------------------------------------


def catalog_feed_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of syncing the newest snapshot: inserts, updates and deletes,
    each with the row as written (deletes show the stored row)."""
    catalog, feed = load(spark, data_dir)
    return _feed_output(change_feed(sync_result(catalog, snapshot_lines(feed))))


def catalog_sync_ignore_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`catalog_feed_sync` but a description-only difference is a
    no-op; an update still copies the description."""
    catalog, feed = load(spark, data_dir)
    spec = TableSpec(
        keys=(KEY,),
        computed=CATALOG_SPEC.computed,
        preserved=("created", "modified"),
        ignored=("created", "modified", "description"),
    )
    return _feed_output(change_feed(sync_result(catalog, snapshot_lines(feed), spec=spec)))


def catalog_collated_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync where text differing only in case or trailing spaces is no change."""
    catalog, feed = load(spark, data_dir)
    return _feed_output(change_feed(sync_result(catalog, snapshot_lines(feed), mode=COLLATED)))


def change_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the newest snapshot sync classifies products, with no-ops and conflicts."""
    catalog, feed = load(spark, data_dir)
    return change_summary(sync_result(catalog, snapshot_lines(feed)))


def scoped_result(catalog: DataFrame, lines: DataFrame, old_values: Sequence[str] = ()) -> DataFrame:
    """The catalog synced with a snapshot that need not cover all suppliers: products of others stay."""
    source = snapshot_source(lines)
    covered = (
        source.where(~F.col("_conflict") & F.col("supplier_code").isNotNull())
        .select(F.col("supplier_code").alias("_covered"))
        .distinct()
    )
    result = sync_snapshot(catalog, source, CATALOG_SPEC, conflict_col="_conflict", old_values=old_values)
    # Spark broadcasts the supplier list if it is small, and splits a large supplier otherwise.
    scoped = result.join(covered, result["supplier_code"] == covered["_covered"], "left")
    act = F.when((F.col(ACTION) == DELETE) & F.col("_covered").isNull(), F.lit(None)).otherwise(F.col(ACTION))
    return scoped.withColumn(ACTION, act).drop("_covered")


def supplier_scoped_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync that deletes only products of suppliers the snapshot covers, so a
    partial file cannot wipe out other suppliers."""
    catalog, feed = load(spark, data_dir)
    return _feed_output(change_feed(scoped_result(catalog, snapshot_lines(feed))))


def sync_covered_suppliers(spark: SparkSession, path: str, feed: DataFrame, partition_col: str = "category") -> dict:
    """Bring the stored catalog in line with the newest file, for the suppliers that it covers."""
    lines = snapshot_lines(feed)
    return change_table(spark, path, partition_col, lambda stored: scoped_result(stored, lines, (partition_col,)))


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest snapshot: insert unknown products, update changed ones,
    delete nothing. Every product of the result has an action."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False)
    result = merge(catalog, source, CATALOG_SPEC)
    return _feed_output(result.withColumn(ACTION, F.coalesce(F.col(ACTION), F.lit(NOOP))))


def update_if_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored product after updating it from the newest snapshot only where
    a compared value differs; ``updated`` marks rewritten rows."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False).drop("created", "modified")
    result = merge(catalog, source, CATALOG_SPEC, insert=False)
    return result.select(*[col(c) for c in CATALOG_COLUMNS], (F.coalesce(F.col(ACTION), F.lit("")) == UPDATE).alias("updated"))


def insert_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog after appending the newest snapshot's unknown products;
    inserting a stored key fails the job."""
    from tidesync.operators.changes import insert_rows, next_state

    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False)
    fresh = source.join(catalog.select(KEY), KEY, "left_anti")
    return next_state(insert_rows(catalog, fresh, CATALOG_SPEC)).select(*[col(c) for c in CATALOG_COLUMNS])


def catalog_update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-written update of name and price under plain inequality: old and
    new values of every row it rewrites."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False)
    result = update_from(catalog.withColumns({f"_old_{c}": col(c) for c in HAND_UPDATED}), source, TableSpec(keys=(KEY,)), HAND_UPDATED)
    return result.where(F.col(ACTION) == UPDATE).select(
        col(KEY),
        F.col("_old_name").alias("old_name"),
        F.col("name").alias("new_name"),
        F.col("_old_unit_price").alias("old_unit_price"),
        F.col("unit_price").alias("new_unit_price"),
    )


def update_names_and_prices(spark: SparkSession, path: str, feed: DataFrame, partition_col: str = "category") -> dict:
    """The hand-written update on the stored catalog."""
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False)
    return change_table(spark, path, partition_col, lambda stored: update_from(stored, source, TableSpec(keys=(KEY,)), HAND_UPDATED))


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products paired with their accepted newest-snapshot row."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False).drop("created", "modified")
    return classify(catalog, source, CATALOG_SPEC, deletes=False, how="inner")


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog, feed = load(spark, data_dir)
    return catalog, snapshot_source(snapshot_lines(feed), keep_conflicts=False).drop("created", "modified")


def changed_rows(spark: SparkSession, data_dir: str, mode: str = NULL_SAFE) -> DataFrame:
    """Matched products whose row differs under ``mode``, with the names of the
    differing columns in column order."""
    catalog, source = _sources(spark, data_dir)
    return diff.changed_rows(catalog, source, CATALOG_SPEC, mode, COMPARED).select(col(KEY), "changed_columns")


def changed_rows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_rows(spark, data_dir, STRICT)


def changed_rows_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    return changed_rows(spark, data_dir, COLLATED)


def strict_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose only differences are to or from NULL, which a plain
    inequality misses."""
    catalog, source = _sources(spark, data_dir)
    return diff.null_only_changes(catalog, source, CATALOG_SPEC, COMPARED)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared column, how many matched products change it."""
    matched = _matched(spark, data_dir)
    catalog_schema = read_table(spark, data_dir, CATALOG).schema
    diffs = column_differences(catalog_schema, COMPARED, old, new, NULL_SAFE)
    counts = matched.agg(*[F.count_if(d).alias(c) for c, d in diffs.items()])
    pairs = ", ".join(f"'{c}', `{c}`" for c in COMPARED)
    return counts.select(F.expr(f"stack({len(COMPARED)}, {pairs}) as (column_name, products)"))


def guard_savings_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored category: rows a blind update rewrites, rows that really
    change, and the rewrites the no-op guard saves."""
    matched = _matched(spark, data_dir)
    return (
        matched.groupBy(old("category").alias("category"))
        .agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col(ACTION) == UPDATE).alias("changed"))
        .withColumn("skipped", F.col("matched") - F.col("changed"))
    )


def match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and incoming name, price and category side by side per matched product."""
    catalog, source = _sources(spark, data_dir)
    return diff.match_rows(catalog, source, CATALOG_SPEC).select(
        col(KEY),
        old("name").alias("stored_name"),
        new("name").alias("feed_name"),
        old("unit_price").alias("stored_unit_price"),
        new("unit_price").alias("feed_unit_price"),
        old("category").alias("stored_category"),
        new("category").alias("feed_category"),
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the newest snapshot whose product is not stored yet."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False)
    return source.join(catalog.select(KEY), KEY, "left_anti").select(col(KEY), *[col(c) for c in COMPARED])


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products that no line of the newest snapshot lists (conflicting
    lines still list their product)."""
    catalog, feed = load(spark, data_dir)
    listed = snapshot_lines(feed).where(F.col(KEY).isNotNull()).select(KEY)
    return catalog.join(listed, KEY, "left_anti").select(*[col(c) for c in CATALOG_COLUMNS])


def catalog_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category partition: rows before and after the newest sync, and whether
    the sync rewrites, empties or keeps it."""
    catalog, feed = load(spark, data_dir)
    return partition_status(catalog, snapshot_lines(feed))


def partition_status(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Partition report of syncing one file's ``lines`` into ``catalog``.

    Each classified product contributes its stored row to its old category and
    its resulting row to its new one, so one aggregation gives the counts before
    and after and whether a change touched the partition.
    """
    source = snapshot_source(lines)
    classified = classify(catalog, source, CATALOG_SPEC, conflict_col="_conflict")
    act = F.col(ACTION)
    touched = act.isin(INSERT, UPDATE, DELETE)
    before = F.when(F.col(OLD).isNotNull(), F.struct(old("category").alias("category"), F.lit(1).alias("b"), F.lit(0).alias("a"), touched.alias("t")))
    after_cat = F.when(act.isin(INSERT, UPDATE), new("category")).otherwise(old("category"))
    after = F.when(
        (F.col(OLD).isNotNull() | (act == INSERT)) & (act.isNull() | (act != DELETE)),
        F.struct(after_cat.alias("category"), F.lit(0).alias("b"), F.lit(1).alias("a"), touched.alias("t")),
    )
    parts = classified.select(F.explode(F.filter(F.array(before, after), lambda x: x.isNotNull())).alias("p")).select("p.*")
    agg = parts.groupBy("category").agg(
        F.sum("b").cast("bigint").alias("rows_before"), F.sum("a").cast("bigint").alias("rows_after"), F.max("t").alias("_touched")
    )
    status = (
        F.when((F.col("rows_before") > 0) & (F.col("rows_after") == 0), F.lit("emptied"))
        .when(F.col("_touched") & (F.col("rows_after") > 0), F.lit("rewritten"))
        .otherwise(F.lit("kept"))
    )
    return agg.select("category", status.alias("status"), "rows_before", "rows_after")


def fingerprint_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products changed by the newest snapshot, found by comparing 128-bit row
    fingerprints: only keys and fingerprints cross the shuffle, never the
    (possibly large) text columns."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False)
    stored = catalog.select(col(KEY), row_fingerprint(COMPARED).alias("_fp"))
    incoming = source.select(col(KEY), row_fingerprint(COMPARED).alias("_fp_new"))
    return stored.join(incoming, KEY).where(F.col("_fp") != F.col("_fp_new")).select(col(KEY))


def changed_share_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of matched products and the share of them that the newest snapshot changes.

    Counting the matches reads both sides anyway, so the share comes exact from the same pass."""
    catalog, feed = load(spark, data_dir)
    source = snapshot_source(snapshot_lines(feed), keep_conflicts=False).drop("created", "modified")
    pairs = classify(catalog, source, CATALOG_SPEC, deletes=False, how="inner")
    counts = pairs.agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col(ACTION) == UPDATE).alias("changed"))
    return counts.select("matched", (F.col("changed") / F.greatest("matched", F.lit(1))).cast("double").alias("changed_share"))


def catalog_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and required-column checks of the stored catalog."""
    from tidesync.operators.columns import check_constraints

    return check_constraints(read_table(spark, data_dir, CATALOG), KEY, ["created"])


def price_band_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored products whose band does not follow the price rule."""
    catalog = read_table(spark, data_dir, CATALOG)
    expected = price_band(F.col("unit_price"))
    return catalog.where(~F.col("price_band").eqNullSafe(expected)).select(
        col(KEY), "unit_price", F.col("price_band").alias("stored_band"), expected.alias("expected_band")
    )


def restate_price_bands(spark: SparkSession, path: str, partition_col: str = "category") -> dict:
    """Correct every stored price band that does not follow the price rule."""
    bands = {"price_band": price_band(F.col("unit_price"))}
    return change_table(spark, path, partition_col, lambda stored: update_set(stored, bands, TableSpec(keys=(KEY,))))


def catalog_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the catalog as CSV in the supplier's format and read it back with
    the declared types; the result equals the stored catalog exactly."""
    from tidesync.sources.csv import read_csv, write_csv
    from tidesync.sources.sink import scratch_path

    catalog = read_table(spark, data_dir, CATALOG)
    target = path or scratch_path(spark, "csv-export")
    write_csv(catalog, target)
    return read_csv(spark, target, catalog.schema)


def sync_newest_snapshot(
    spark: SparkSession,
    table_path: str,
    feed: DataFrame,
    out_dir: str,
    partition_col: str = "category",
) -> dict:
    """The scheduled sync, with its writes: apply the newest supplier file to the
    catalog table at ``table_path`` (written by ``write_table`` with ``partition_col``).

    * rejected lines of the file go to ``{out_dir}/quarantine/feed_file=<file>``
      with their reason;
    * only catalog partitions holding a real change are rewritten, emptied ones
      are cleared;
    * the change feed goes to ``{out_dir}/changes/feed_file=<file>``.

    All three are written as one: a run that was cut short is finished by the next
    one, also if that brings another file. A feed with no file, or a newest file
    without a usable line, is refused. Running it again with the same file changes
    nothing in the catalog and its change feed.
    """
    name = file_by_snapshot(feed)
    if name is None:
        raise ValueError("the feed holds no file to apply")
    lines = snapshot_lines(feed, file=name)
    # An empty snapshot would delete the whole catalog; refuse it instead.
    if lines.where(col(KEY).isNotNull()).limit(1).count() == 0:
        raise ValueError(f"file {name} holds no usable line; refusing to apply an empty snapshot")
    return {"feed_file": name, **apply_snapshot(spark, table_path, lines, name, out_dir, partition_col)}


def apply_snapshot(
    spark: SparkSession, table_path: str, lines: DataFrame, name: str, out_dir: str, partition_col: str = "category", also: Sequence[Output] = ()
) -> dict:
    """Make the catalog table match the snapshot in ``lines``; write its change feed and rejected
    lines under ``out_dir``, each as the partition ``feed_file=<name>``, in the same run."""

    def changes(touched: DataFrame) -> DataFrame:
        return change_feed(touched).drop(f"_old_{partition_col}").withColumn("feed_file", F.lit(name))

    current = open_table(spark, table_path).select(*[col(c) for c in CATALOG_COLUMNS])
    # Read twice: to find the changed partitions, and to write their rows.
    result = sync_result(current, lines, old_values=(partition_col,)).persist()
    out = out_dir.rstrip("/")
    outputs = [Output(f"{out}/quarantine", "feed_file", lambda _: quarantine(lines, KEY, COMPARED)), Output(f"{out}/changes", "feed_file", changes), *also]
    try:
        return write_changed(spark, table_path, result, partition_col, old_partition_col=f"_old_{partition_col}", also=outputs)
    finally:
        result.unpersist()


def new_format_result(catalog: DataFrame, lines: DataFrame, columns: Sequence[str], old_values: tuple[str, ...] = ()) -> DataFrame:
    """Sync with a file that has the supplier columns ``columns``, whatever the catalog has.

    The catalog gains columns that only the file has, NULL in stored rows, and takes the wider type where both have
    one. Columns that the file lacks are no change: they keep their values, and are NULL in new products.
    """
    accepted = accepted_rows(lines, KEY, columns, group=(), keep_conflicts=True, carry=("snapshot_ts",))
    audit = [F.col("snapshot_ts").alias("created"), F.lit(None).cast("timestamp_ntz").alias("modified")]
    source = accepted.select(col(KEY), *[col(c) for c in columns], *audit, "_conflict")
    schema = widened_schema(catalog, source.drop("_conflict"))
    incoming = fit_schema(source, StructType([*schema, StructField("_conflict", BooleanType())]))
    return sync_snapshot(fit_schema(catalog, schema, fill=True), incoming, CATALOG_SPEC, conflict_col="_conflict", old_values=old_values)


def sync_new_format(
    spark: SparkSession, table_path: str, lines: DataFrame, columns: Sequence[str], name: str, out_dir: str, partition_col: str = "category"
) -> dict:
    """Make the catalog table match such a file, and write the change feed under ``out_dir`` in the same run.

    The table's description changes first; that alone changes no value. A second run changes nothing."""
    current = open_table(spark, table_path)
    widen_stored(spark, table_path, widened_schema(current, lines.select(*[col(c) for c in columns])))
    result = new_format_result(open_table(spark, table_path), lines, columns, (partition_col,))

    def changes(touched: DataFrame) -> DataFrame:
        return change_feed(touched).drop(f"_old_{partition_col}").withColumn("feed_file", F.lit(name))

    also = [Output(f"{out_dir.rstrip('/')}/changes", "feed_file", changes)]
    return write_changed(spark, table_path, result, partition_col, old_partition_col=f"_old_{partition_col}", also=also)
