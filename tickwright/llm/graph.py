"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickwright.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the least node it reaches.

    Returns columns ``node`` and ``label``. Each round takes the least label
    among the neighbours, then follows the labels' own labels, so long chains
    shrink by half a round. Rounds end when no label changes; each is written
    out, so a lost executor costs one round at most.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(
        F.min(F.least("a", "b")).alias("label")))
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy("a")
                .agg(F.min("label").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        after = materialize(lower.join(jump, lower.label == jump.via, "left").select(
            "node", "old", F.least("label", "far").alias("label")))
        labels = after.select("node", "label")
        if after.where("label <> old").isEmpty():
            return labels
