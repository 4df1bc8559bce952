"""Groups of rows that keys link, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.keys import one_row_per_key
from staffline.operators.materialize import materialize


def connected_groups(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Connected components of a node-key graph: each node gets the smallest node id linked to it.

    Labels spread by alternating minimum aggregations (node to key, key to node); both are
    partially aggregated, so a key shared by a third of all nodes is still spread out.
    Each round also lets a node take its label's own label (pointer jumping), so long
    chains of links settle in far fewer rounds than their length.  Labels are always node
    ids of the same component, so the fixed point is the component's smallest id.
    Keys are first renamed to the smallest node that has them.  This links the same nodes, with one
    short value where there was a text, and leaves one link for all keys that a node shares with nobody.
    Lineage is cut every round; the loop ends when no label changes.
    """
    edges = materialize(edges.select(node, key).distinct())
    labels = materialize(edges.select(node).distinct().withColumn("label", F.col(node)))
    first = one_row_per_key(edges, [key], F.min(node).alias("_first"))
    edges = materialize(edges.join(first, key).select(node, F.col("_first").alias(key)).distinct())
    while True:
        key_label = one_row_per_key(edges.join(labels, node), [key], F.min("label").alias("klabel"))
        proposed = edges.join(key_label, key).groupBy(node).agg(F.min("klabel").alias("proposed"))
        spread = labels.join(proposed, node, "left").select(
            node, "label", F.least("label", F.coalesce("proposed", "label")).alias("next"))
        hop = labels.select(F.col(node).alias("next"), F.col("label").alias("next_label"))
        updated = materialize(
            spread.join(hop, "next", "left")
            .select(node, F.least("next", F.coalesce("next_label", "next")).alias("new"), "label")
            .select(node, F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_changed")))
        labels = updated.select(node, "label")
        if updated.filter("_changed").isEmpty():
            return labels
