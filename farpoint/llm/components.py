"""Connected components of a graph of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    In each step every node takes the least label among its neighbours and then
    the label that this one has by now, so long chains shrink fast.  Labels are
    checkpointed after each step; ``links`` are computed once.  Returns ``node`` and ``component``.
    """
    shared_dir(links.sparkSession)
    # each node is its own neighbour too, so that one join finds its old and its new label
    near = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in ("a", "b") for y in ("a", "b")])
    both = links.select(F.inline(near)).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).checkpoint()
    while True:
        met = both.join(labels, both.b == labels.node).groupBy("a").agg(F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("old"), F.min("component").alias("near"))
        found = met.join(labels.toDF("near", "far"), "near").select(F.col("a").alias("node"), "old", F.col("far").alias("component")).checkpoint()
        labels = found.select("node", "component")
        if found.where("component <> old").isEmpty():
            return labels
