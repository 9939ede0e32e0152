"""Connected components via iterative joins, without collecting a node's neighbours into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least

from zoneflow.llm.workspace import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its smallest reachable node, ``component``.

    The smallest node of each component is omitted. In each iteration, every node reattaches its
    smaller neighbours to the smallest of them (its parent), then points to its grandparent (pointer
    jumping). Both steps preserve connectivity and path lengths halve, so the number of iterations
    is logarithmic in the component size.
    """
    node_columns = edges_df.columns
    edges_df = edges_df.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("component")
    )
    edges_df = edges_df.filter("node != component")
    while True:
        parents_df = workspace.store(
            edges_df.groupBy("node").agg(F.min("component").alias("lowest"))
        )
        reattached_df = (
            edges_df.join(parents_df, "node")
            .filter("component != lowest")
            .selectExpr("component AS node", "lowest AS component", "true AS moved")
        )
        shortcuts_df = parents_df.join(
            parents_df.toDF("lowest", "next"), "lowest", "left"
        ).selectExpr(
            "node", "coalesce(next, lowest) AS component", "next IS NOT NULL AS moved"
        )
        grouped_edges = reattached_df.union(shortcuts_df).groupBy("node", "component")
        edges_df, (changed_count,) = workspace.store_and_measure(
            grouped_edges.agg(bool_or("moved").alias("moved")), "count_if(moved)"
        )
        if not changed_count:
            return edges_df.drop("moved")
