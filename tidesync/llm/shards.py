"""Uniform shuffle of a table into shards of exact sizes.

A cell is a hash bucket of the rows' key. How many rows of each cell go to each shard
is drawn up front from the multivariate hypergeometric distribution: the very counts
that a uniform shuffle of all rows would produce. Each cell then permutes its own rows
and deals them out by those counts, and each shard permutes what it received. No task
ever holds more than one cell, or one block of a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.sources.tables import read_table

LEAST_CELLS = 1024


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls are good, drawn without putting back.

    By inversion over the values within 12 standard deviations of the mode; what lies
    beyond has less weight than the rounding of a double. Any total size is fine.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = (draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1))) ** 0.5
    reach = int(12 * spread) + 40
    values = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    k = values[:-1]
    steps = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weights - weights.max()))
    at = np.searchsorted(sums, rng.random() * sums[-1], "right")
    return int(values[min(at, len(values) - 1)])


def communication_matrix(cells: Sequence[int], shards: Sequence[int], seed: int) -> list[list[int]]:
    """Rows that each cell sends to each shard; row and column sums are exactly the given sizes."""
    rng, room, out = np.random.default_rng(seed), list(shards), []
    left = sum(room)
    for size in cells:
        row, behind = [], left
        remaining = size
        for k, free in enumerate(room):
            behind -= free
            sent = draw_hypergeometric(rng, free, behind, remaining)
            row.append(sent)
            room[k] -= sent
            remaining -= sent
        left -= size
        out.append(row)
    return out


def shard_rows(
    rows: DataFrame, shards: int, key: Sequence[str], *, seed: int = 17, rows_per_cell: int = 1_000_000
) -> DataFrame:
    """``rows`` with ``shard`` (from 0; sizes differ by one row at most) and ``slot``
    (the row's place in its shard, without gaps from 0).

    ``key`` should tell rows apart: rows with one key share a cell. The same rows, key and
    seed give the same result however the input is partitioned; rows equal in the whole
    key may trade places. NULL keys are ordinary values, repeated rows each get their own
    slot, and an empty table gives an empty result. Columns named ``shard`` or ``slot``
    are replaced, all others stay. The driver sees one count for each cell.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    cells = max(LEAST_CELLS, rows.count() // rows_per_cell)
    keys = [col(k) for k in key]
    dealt = rows.select(
        *[col(c) for c in names],
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(cells)).cast("int").alias("_cell"),
    )
    counts = sorted((r["_cell"], r["count"]) for r in dealt.groupBy("_cell").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    bounds = rows.sparkSession.createDataFrame(
        [(cell, np.cumsum(sent).tolist()) for (cell, _), sent in zip(counts, matrix, strict=True)],
        "_cell int, _bounds array<bigint>",
    )
    local = Window.partitionBy("_cell").orderBy(F.xxhash64(F.lit(seed + 1), *keys), *keys)
    sent = (
        dealt.join(bounds, "_cell")
        .withColumn("_at", F.row_number().over(local))
        .withColumn("shard", F.size(F.filter("_bounds", lambda b: b < F.col("_at"))))
        .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + 2), *keys), F.lit(cells // shards + 1)).cast("int"))
        .drop("_cell", "_bounds", "_at")
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sent.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    again = Window.partitionBy("shard", "_block").orderBy(F.xxhash64(F.lit(seed + 3), *keys), *keys)
    return (
        sent.join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.row_number().over(again) - 1)
        .select(*[col(c) for c in names], "shard", "slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards with equal numbers of documents."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shard_rows(documents, 24, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
