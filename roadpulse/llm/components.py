"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.scratch import stored


def connected_components(pairs_df: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node and has no row of its own. The result is materialized
    and stays valid until ``exit_stack`` closes. Each step uses only min aggregations and joins, so
    adjacency lists are never collected. The minima are materialized first, which lets adaptive
    query execution split the skewed join partitions of high-degree nodes.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = exit_stack.enter_context(
        stored(edges_df.filter("node > root").distinct())
    )
    while not _is_star_forest(edges_df):
        # Large-star: point each node at the smallest neighbour of its current parent.
        with stored(
            _min_root_per_node(edges_df).withColumnRenamed("node", "root")
        ) as min_roots_df:
            joined_df = edges_df.join(min_roots_df, "root", "left")
            edges_df = joined_df.select(
                "node", F.coalesce("least", "root").alias("root")
            )
            edges_df = exit_stack.enter_context(stored(edges_df.distinct()))
        # Small-star: point each node and its smaller neighbours at the smallest of them.
        with stored(_min_root_per_node(edges_df)) as min_roots_df:
            joined_df = edges_df.join(min_roots_df, "node")
            edges_df = joined_df.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            )
            edges_df = exit_stack.enter_context(stored(edges_df.distinct()))
    return edges_df


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that points at a smaller node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, points)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS is_inner")
    )
    return node_flags_df.agg(F.count_if("is_inner")).first()[0] == 0
