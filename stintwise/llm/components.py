"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join, so no task collects a node's adjacency list.
The edge count never grows, and the number of steps is polylogarithmic even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from stintwise.llm.workspace import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest reachable id. Component roots are omitted.

    `edges_df` has two id columns. A star graph with its centre in the first column converges in one step.
    """
    edges_df = _small_star(workspace.table(edges_df.toDF("node", "other")), workspace)
    while True:
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        node_stats_df = workspace.table(
            symmetric_df.groupBy("node").agg(
                least("node", F.min("other")).alias("low"), count("*").alias("degree")
            )
        )
        if node_stats_df.filter("low < node AND degree > 1").isEmpty():
            return edges_df.toDF("doc_id", "component_id")
        # Large-star step: connect each node's larger neighbours to the minimum id in its neighbourhood.
        large_star_df = edges_df.join(
            node_stats_df.selectExpr("node AS other", "low"), "other"
        ).selectExpr("node", "low AS other")
        edges_df = _small_star(workspace.table(large_star_df), workspace)


def _small_star(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Reconnect each node and its neighbours in `other` to the minimum id among them."""
    min_ids_df = workspace.table(
        edges_df.groupBy("node").agg(least("node", F.min("other")).alias("low"))
    )
    small_star_df = (
        edges_df.join(min_ids_df, "node")
        .select("other", "low")
        .union(min_ids_df)
        .toDF("node", "other")
    )
    return workspace.table(small_star_df.filter("node != other").distinct())
