"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches, as ``node`` and ``root``.

    Every round takes the smallest label among a node's neighbours, then the
    label of that label, so that long chains need few rounds.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("low"))
        jump = labels.select(F.col("node").alias("via"), F.col("root").alias("next"))
        moved = stored(
            lower.join(jump, lower["low"] == jump["via"], "left").select(
                "node", F.least("low", "next").alias("new"), "root"
            )
        )
        labels = moved.select("node", F.col("new").alias("root"))
        if moved.where("new != root").isEmpty():
            return labels
