"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from marketfeed.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` rows, labelling each node with the smallest node reachable from it.

    `edges` must contain `(node, neighbour)` rows in both directions and is read once per iteration.
    Each iteration merges every component into its lowest-labelled neighbour and applies one step of
    pointer jumping, so even a long chain converges in a few iterations.
    """
    labels = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("component")
    )
    while True:
        labels = materialize(labels, "components")
        neighbour_labels = labels.select(
            col("node").alias("neighbour"), col("component").alias("offer")
        )
        updates = (
            edges.join(neighbour_labels, "neighbour")
            .join(labels, "node")
            .where(col("offer") < col("component"))
        )
        if updates.isEmpty():
            return labels
        candidates = updates.select(
            explode(array("node", "component")).alias("node"), "offer"
        )
        parent_labels = labels.join(
            neighbour_labels, col("component") == col("neighbour")
        ).select("node", "offer")
        labels = (
            candidates.unionByName(parent_labels)
            .groupBy("node")
            .agg(F.min("offer").alias("component"))
        )
