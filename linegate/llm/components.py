"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegate.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node.

    ``edges`` has ``src`` and ``dst`` of one type; direction, repeats and loops don't matter.
    Each pass takes the smallest component among the neighbours and then the component of
    that component, so long chains shrink quickly. The state is checkpointed after each pass
    and only the number of changes reaches the driver.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").union(edges.select("dst", "src")).distinct().checkpoint()
    labels = (
        both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near"))
        .select("node", F.least("node", "near").alias("component")).checkpoint()
    )
    while True:
        near = (
            both.join(labels, both["dst"] == labels["node"])
            .groupBy("src").agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, labels["node"] == near["src"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = closer.join(jump, "component").select(
            "node", F.least("component", "next").alias("component"), "before"
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
