"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settle


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; a component is its smallest node.

    Nodes take the smallest label around them, then that label's own label, until
    nothing changes; the rounds grow with the logarithm of a chain's length.  Only a
    checksum reaches the driver.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    own = links.select("a", F.col("a").alias("b")).unionByName(turned.select("a", F.col("a").alias("b")))
    around = settle(links.select("a", "b").unionByName(turned).unionByName(own).distinct())
    labels = settle(around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    before = None
    while True:
        seen = labels.agg(F.expr("bit_xor(xxhash64(node, component))")).first()[0]
        if seen == before:
            return labels
        before = seen
        spread = (
            around.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("component").alias("label"))
        )
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        labels = settle(
            spread.join(jump, "label").select(F.col("a").alias("node"), F.least("label", "further").alias("component"))
        )
