"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of the links ``(a, b)``; a component is named
    by its least node. Links with a null end are ignored.

    Each round gives a node the least label among its neighbours and then that label's
    own label, so a chain of n nodes takes about log n rounds. Every round is stored,
    and the driver only learns whether a label changed.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        parents = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stored(hooked.join(parents, "next").select("node", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("old")).alias("changed")))
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
