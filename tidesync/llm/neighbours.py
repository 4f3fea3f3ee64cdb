"""Nearest vectors by inner product.

Vectors are filed in lists by their nearest centre, and a query looks into the lists nearest
to it. Within a list it reads the randomly rotated vectors a block of dimensions at a time.
After a rotation the distance over some dimensions tells how large the whole one may be, so
a test after each block drops the candidates that are very unlikely to be near enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.operators.columns import reliable_checkpoint
from tidesync.sources.tables import read_table

#: Vectors that the centres are fitted on, at most.
SAMPLE_ROWS = 50_000
#: Vectors of a list, and queries to it, that one task compares at a time, about.
BLOCK_ROWS = 4096
#: Dimensions read between two tests, and how sure a test must be, in standard deviations.
STEP, MARGIN = 16, 2.5


def _centres(points: np.ndarray, lists: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), lists, replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres, 1)[:, 0]
        counts = np.bincount(own, minlength=lists)
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(counts)
        begins = (np.cumsum(counts) - counts)[filled]
        centres[filled] = np.add.reduceat(points[order], begins, axis=0) / counts[filled, None]
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of every point."""
    out, norms = [], (centres**2).sum(1)
    for k in range(0, len(points), 2048):
        away = norms - 2 * points[k : k + 2048] @ centres.T
        out.append(np.argpartition(away, count - 1, axis=1)[:, :count] if count < len(centres) else np.tile(np.arange(len(centres)), (len(away), 1)))
    return np.concatenate([*out, np.zeros((0, count), np.int64)])


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With one more dimension that makes all as long as the longest, the nearest by distance is that of largest inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors.astype(np.float64) ** 2).sum(1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def scan(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """For each query the rows of ``vectors`` that may be among its ``count`` nearest. All are
    rotated alike; ``own`` is the row to pass over, or -1."""
    size = vectors.shape[1]
    blocks = [(k, np.ascontiguousarray(vectors[:, k : k + STEP])) for k in range(0, size, STEP)]
    first = min(len(vectors), 8 * count)
    for query, skip in zip(queries, own, strict=True):
        away = ((vectors[:first] - query) ** 2).sum(1)
        if skip < first and skip >= 0:
            away[skip] = np.inf
        if len(vectors) <= first or first <= count:
            yield np.flatnonzero(np.arange(len(vectors)) != skip)
            continue
        bound = np.partition(away, count - 1)[count - 1]
        left, part = np.arange(len(vectors)), np.zeros(len(vectors), np.float32)
        for at, block in blocks:
            part = part + ((block[left] if len(left) < len(vectors) else block) - query[at : at + STEP]).__pow__(2).sum(1)
            seen = min(size, at + STEP)
            # At the end the distance is known, and only rounding needs room.
            room = (1 + MARGIN / seen**0.5) ** 2 * seen / size if seen < size else 1 + 1e-4
            near = part <= bound * room + 1e-6
            left, part = left[near], part[near]
        yield left[left != skip]


def nearest_vectors(
    rows: DataFrame, key: str, vector: str, asks: Column, *, count: int = 20, probed: float = 0.7, seed: int = 3
) -> DataFrame:
    """The ``count`` rows of largest inner product for each row that ``asks`` selects:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in double precision).

    A row is no neighbour of itself; equal scores go by the smaller key. Vectors that are NULL,
    zero, or hold a NULL or a number that is not finite take no part, nor do those of another
    length than most. Of rows with one key the copies all count as candidates for other keys.
    The search reads the ``probed`` share of the lists, 24 at least, which suits vectors that spread over all directions; every row is filed.
    The driver sees a bounded sample and one count for each list.
    """
    spark = rows.sparkSession
    values = F.transform(col(vector), lambda x: x.cast("double"))
    fit = rows.select(col(key).cast("bigint").alias("id"), values.alias("v"), F.coalesce(asks, F.lit(False)).alias("asks")).where(
        F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    )
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    sizes = fit.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "size").limit(1).collect()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not sizes:
        return spark.createDataFrame([], schema)
    size, total, longest = sizes[0]
    fit = fit.where(F.size("v") == size)
    share = min(1.0, SAMPLE_ROWS / total)
    sample = fit.where(F.xxhash64("id", "v") <= min(2**63 - 1, int(-(2**63) + share * 2**64))).select("v").toPandas()["v"]
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.standard_normal((size + 1, size + 1)))[0].astype(np.float32)
    points = _lifted(np.stack(sample.to_numpy()), longest) @ turn
    lists = int(max(1, min(total**0.5 / 2, len(points) / 32)))
    centres = _centres(points, lists, rng)
    probes = min(lists, max(24, round(probed * lists)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 4096):
                piece = batch.slice(k, 4096)
                found = piece.column(1).flatten().to_numpy().reshape(-1, size)
                lifted = _lifted(found, longest) @ turn
                home = _nearest(lifted, centres, 1)[:, 0]
                queries = piece.column(2).to_numpy(zero_copy_only=False)
                # A query lies where its direction does: its extra dimension is 0.
                flat = np.column_stack([found, np.zeros(len(found))]).astype(np.float32) @ turn
                looks = iter(_nearest(flat[queries], centres, probes).tolist())
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array([x.tobytes() for x in found], pa.binary()), pa.array(home), pa.array([next(looks) if q else None for q in queries], pa.list_(pa.int64()))],
                    ["id", "v", "home", "probes"],
                )

    filed = reliable_checkpoint(fit.select("id", "v", "asks").mapInArrow(file, "id bigint, v binary, home bigint, probes array<bigint>"))
    asked = filed.where("probes is not null").select("id", "v", F.explode("probes").alias("home"))
    # A list and its queries are cut into blocks, and every block of one meets every block of the other.
    full, sought = (dict(df.groupBy("home").count().collect()) for df in (filed, asked))
    cuts = spark.createDataFrame([(k, -(-n // BLOCK_ROWS), -(-sought.get(k, 0) // BLOCK_ROWS)) for k, n in full.items()], "home bigint, parts int, sides int")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        cut = df.join(F.broadcast(cuts), "home")  # a row for each list
        mine = F.pmod(F.xxhash64("id", "v"), F.col(own)).cast("int").alias(own)
        return cut.where(F.col(other) > 0).select(*[F.col(c).alias(c) for c in ("home", "id", "v")], mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(vectors):
            asking, held = (np.frombuffer(b"".join(df["v"]), np.float64).reshape(-1, size) for df in (queries, vectors))
            ids = vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            at = np.minimum(np.searchsorted(ids, queries["id"], sorter=order), len(ids) - 1)
            own = np.where(ids[order[at]] == queries["id"].to_numpy(), order[at], -1)
            flat = np.column_stack([asking, np.zeros(len(asking))]).astype(np.float32) @ turn
            for k, near in enumerate(scan(flat, _lifted(held, longest) @ turn, own, count)):
                near = near[ids[near] != queries["id"].iat[k]]
                scores = (held[near] * asking[k]).sum(1)
                best = np.lexsort((ids[near], -scores))[:count]
                out.append((np.full(len(best), queries["id"].iat[k]), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    by = ["home", "parts", "sides"]
    found = (
        dealt(asked, "sides", "parts").groupBy(*by).cogroup(dealt(filed, "parts", "sides").groupBy(*by))
        .applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
