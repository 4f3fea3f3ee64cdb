"""Mix the sources of a corpus to target weights.

The mix is made of blocks with equal numbers of words. The Sainte-Laguë method hands the
blocks of each output shard to the sources by highest quotients, so every quota is a whole
number. A source's documents are then laid out in seeded order, again and again if it is to
be repeated, and the source fills its quotas from the front of that line.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.sources.tables import read_table


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, no share above ``most_repeats`` times its
    own size; what is cut off is shared by weight among the others until none is above."""
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit > most_repeats * sizes[k]]
        for k in full or open_:
            targets[k] = most_repeats * sizes[k] if full else weights[k] * unit
            left -= targets[k]
        open_ = [k for k in open_ if k not in set(full)] if full else []
    return targets


def apportion(weights: Sequence[float], seats: int) -> list[int]:
    """Sainte-Laguë: each next seat goes to the highest ``weight / (2 * seats so far + 1)``
    (ties: the earlier entry). Seats that a safe divisor grants at once are not dealt singly."""
    total = sum(weights)
    if total <= 0 or seats <= 0:
        return [0] * len(weights)
    sure = 2 * total / (2 * seats + len(weights))  # at this divisor at most `seats` are granted
    won = [int(w / sure + 0.5) if w > 0 else 0 for w in weights]
    while sum(won) > seats:  # rounding of very large numbers
        worst = min((k for k, n in enumerate(won) if n), key=lambda k: weights[k] / (2 * won[k] - 1))
        won[worst] -= 1
    queue = [(-w / (2 * n + 1), k) for k, (w, n) in enumerate(zip(weights, won, strict=True)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, k = queue[0]
        won[k] += 1
        heapq.heapreplace(queue, (-weights[k] / (2 * won[k] + 1), k))
    return won


def mix_sources(
    rows: DataFrame,
    source: str,
    size: Column,
    key: str,
    weights: Mapping[str | None, float] | None = None,
    *,
    cycle: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    block: int = 32,
    shards: int = 8,
    buckets: int = 1024,
    seed: int = 5,
) -> DataFrame:
    """``rows`` with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``taken`` is how much of the row the mix uses, repeats counted; ``copies`` lists for each
    repeat that takes some of it the output shard where that begins. Sources come in code point order, NULL
    last, and take their weights from ``weights`` or from ``cycle`` in turn. The mix is as
    large as the input, or smaller if every source has reached ``most_repeats``.

    A source takes its target to within one block. A row of size 0 or NULL takes nothing.
    The same rows and seed give the same mix; rows equal in key and size may trade places.
    An empty table gives an empty result. Like-named columns are replaced, others stay. The
    driver sees one size for each source. A task sorts one of the ``buckets`` of a source.
    """
    made = ("size", "source_size", "target", "taken", "copies")
    order = F.xxhash64(F.lit(seed), col(key))
    laid = rows.select(
        *[col(c) for c in rows.columns if c not in made or c in (source, key)],
        F.coalesce(size, F.lit(0)).cast("bigint").alias("_size"),
        col(source).alias("_source"),
        order.alias("_order"),
        F.pmod(F.xxhash64(F.lit(seed + 1), col(key)), F.lit(buckets)).cast("int").alias("_bucket"),
    )
    parts = laid.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_part"))
    parts = parts.withColumn("_ahead", F.sum("_part").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_part"))
    sums = parts.groupBy("_source").agg(F.sum("_part").alias("n")).collect()
    found = sorted(((r["_source"], r["n"]) for r in sums), key=lambda x: (x[0] is None, x[0] or ""))
    shares = [(weights or {}).get(name, cycle[k % len(cycle)]) for k, (name, _) in enumerate(found)]
    targets = target_sizes([n for _, n in found], shares, most_repeats)
    blocks = round(sum(targets) / block)
    # Adding seats never takes one away, so a shard's quota is what its blocks add to those before.
    upto = [apportion(targets, blocks * (k + 1) // shards) for k in range(shards)]
    plan = rows.sparkSession.createDataFrame(
        [
            (name, n, float(target), [min(quotas[k] * block, most_repeats * n) for quotas in upto])
            for k, ((name, n), target) in enumerate(zip(found, targets, strict=True))
        ],
        "_source string, _source_size bigint, _target double, _ends array<bigint>",
    )
    plan = parts.join(plan, parts["_source"].eqNullSafe(plan["_source"])).select(
        parts["_source"].alias("_s"), F.col("_bucket").alias("_b"), "_ahead", "_source_size", "_target", "_ends"
    )
    line = Window.partitionBy("_source", "_bucket").orderBy("_order", col(key), "_size").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.col("_ahead") + F.sum("_size").over(line) - F.col("_size")
    last = F.element_at("_ends", -1)
    repeats = F.transform(
        F.sequence(F.lit(0), F.lit(most_repeats - 1)),
        lambda k: F.struct(
            F.greatest(F.lit(0), F.least(F.col("_size"), last - k * F.col("_source_size") - F.col("_begin"))).alias("words"),
            F.size(F.filter("_ends", lambda e: e <= F.col("_begin") + k * F.col("_source_size"))).alias("shard"),
        ),
    )
    return (
        laid.join(plan, laid["_source"].eqNullSafe(plan["_s"]) & (laid["_bucket"] == plan["_b"]))
        .withColumn("_begin", begin)
        .withColumn("_used", F.filter(repeats, lambda r: r["words"] > 0))
        .select(
            *[col(c) for c in rows.columns if c not in made],
            F.col("_size").alias("size"),
            F.col("_source_size").alias("source_size"),
            F.col("_target").alias("target"),
            F.aggregate("_used", F.lit(0).cast("bigint"), lambda a, r: a + r["words"]).alias("taken"),
            F.transform("_used", lambda r: r["shard"]).alias("copies"),
        )
    )


def word_count(text: Column | str) -> Column:
    """Number of runs without ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the corpus by source weights takes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(documents, "source", F.col("words"), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
