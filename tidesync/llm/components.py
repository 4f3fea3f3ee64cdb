"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.operators.columns import reliable_checkpoint


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links``.

    Each round takes the smallest label among the neighbours and then the label's own label,
    so that chains shorten by more than half. Every round is checkpointed; the driver sees one count.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("near"))
    # Every node is its own neighbour too, and so brings its present label along.
    ends = F.array(F.struct("node", "near"), F.struct(F.col("near").alias("node"), F.col("node").alias("near")),
                   F.struct("node", F.col("node").alias("near")), F.struct(F.col("near").alias("node"), "near"))
    both = reliable_checkpoint(both.select(F.inline(ends)).distinct())
    labels = reliable_checkpoint(both.groupBy("node").agg(F.min("near").alias("component")))
    while True:
        own = F.when(F.col("near") == F.col("node"), F.col("component"))
        near = (
            both.join(labels.withColumnRenamed("node", "near"), "near")
            .groupBy("node").agg(F.max(own).alias("old"), F.min("component").alias("component"))
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = reliable_checkpoint(near.join(jump, "component").select("node", "old", F.least("component", "next").alias("component")))
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels
