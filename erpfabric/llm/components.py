"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpfabric.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (``a``, ``b``) its ``component``: the smallest node it reaches.

    Every node starts with its smallest neighbour. In each pass a node and the node it
    points to both take the smallest label seen across a link, and then follow their new
    label once more, so that even a long chain closes in a few passes. Each pass is written
    to the shared folder, which keeps plans short and lets lost tasks restart from there.
    """
    edges = materialize(links.union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        across = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("least"))
            .join(labels.withColumnRenamed("node", "a"), "a")
        )
        offers = across.select(F.inline(F.array(*[F.struct(F.col(c).alias("node"), "least") for c in ("a", "component")])))
        hooked = (
            labels.join(offers.groupBy("node").agg(F.min("least").alias("least")), "node", "left")
            .select("node", F.col("component").alias("before"), F.least("component", "least").alias("component"))
        )
        hooked = materialize(hooked)
        target = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = materialize(
            hooked.join(target, "component", "left").select("node", "before", F.least("component", "next").alias("component"))
        )
        labels = after.select("node", "component")
        if after.where("before <> component").isEmpty():
            return labels
