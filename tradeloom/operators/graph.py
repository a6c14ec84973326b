"""Connected components of items linked through shared groups, by label propagation.

Items and groups form a bipartite graph (an item belongs to every group it appears in). Each round moves the
smallest label of a group's items to the group and back to every item of the group, then lets every item take the
label of its label (labels are items themselves), so long chains collapse quickly. Links are followed through any
number of steps without ever emitting the pairs inside a group. Both moves are aggregates with map-side
partial ``min``, so a group holding a third of all rows is reduced before its shuffle. Labels are written to the
shared checkpoint folder every round, which keeps the lineage short and lets a lost executor recompute one round
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.session import cut_lineage


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, groups):
    """(node, component) where component is the smallest node of its connected component.

    ``nodes`` has one row per node; ``memberships`` has (node, *groups) rows, repeats allowed. Nodes without a
    membership are components of their own.
    """
    groups = list(groups)
    links = memberships.select(node, *groups).distinct()
    links = cut_lineage(links)
    labels = cut_lineage(nodes.select(node, F.col(node).alias("label")).distinct())
    while True:
        group_min = links.join(labels, node).groupBy(*groups).agg(F.min("label").alias("_g"))
        node_min = links.join(group_min, groups).groupBy(node).agg(F.min("_g").alias("_cand"))
        moved = labels.join(node_min, node, "left").select(
            node, F.least(F.col("label"), F.coalesce("_cand", F.col("label"))).alias("label"),
            (F.col("_cand") < F.col("label")).alias("_changed"),
        )
        # Shortcut: a label is itself a node, so take the label of one's label too (halves chains every round).
        jump = labels.select(F.col(node).alias("_l"), F.col("label").alias("_ll"))
        updated = moved.join(jump, moved["label"] == jump["_l"], "left").select(
            node, F.least(F.col("label"), F.coalesce("_ll", F.col("label"))).alias("label"),
            (F.col("_changed") | F.coalesce(F.col("_ll") < F.col("label"), F.lit(False))).alias("_changed"),
        )
        updated = cut_lineage(updated)
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.select(node, "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
