"""Connected components of a large graph, using join-based hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.operators.joins import sort_merge_join, join_many_to_one
from tipsight.sources.storage import Workspace


def find_component_roots(input_edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` of its connected component.

    The root is the component's smallest node and has no row of its own. Each iteration moves the
    edge to a node's smallest parent up one level and reattaches its other parents to that parent,
    until every component is a star. The edge count never grows, and a chain converges in a number
    of iterations logarithmic in its length.
    """
    src, dst = map(F.col, input_edges_df.columns)
    oriented_df = input_edges_df.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "node", "parent"
    )
    edges_df = workspace.materialize(oriented_df.filter("node > parent").distinct())
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("root")
    while True:
        roots_df = workspace.materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("root"))
        )
        with_ancestor_df = join_many_to_one(
            edges_df, roots_df.toDF("parent", "ancestor"), "parent", "left"
        )
        new_src = F.when(parent == min_parent, node).otherwise(min_parent)
        new_dst = F.coalesce("ancestor", "parent")
        updated_df = sort_merge_join(with_ancestor_df, roots_df, "node").select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("parent"),
            ((parent != min_parent) | (new_dst != parent)).alias("has_moved"),
        )
        materialized_df = workspace.materialize(updated_df)
        if materialized_df.agg(F.count_if("has_moved")).first()[0] == 0:
            return roots_df
        edges_df = materialized_df.filter(node > parent).drop("has_moved")
