"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least

from hourcast.llm.frames import (
    aggregate_for_skew_join,
    materialize,
    with_group_aggregates,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column integer edge list with `component`, the smallest node reachable from it.

    The smallest node of each component is omitted from the output. Edges may be duplicated in either direction;
    self-loops and edges with a null endpoint are ignored. The number of iterations is roughly logarithmic in the
    component size, and each is materialized to shared storage. No task ever collects a node's adjacency list.
    """
    endpoints = greatest(*edge_list.columns).alias("high"), least(
        *edge_list.columns
    ).alias("low")
    edges = materialize(edge_list.select(*endpoints).filter("high > low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.distinct().toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = aggregate_for_skew_join(
        edges, ["high"], lowest=F.min("low")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbour_df, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, ["high"], lowest=F.min("low"))
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root (its own parent) or points to exactly one root."""
    parents_df = edges.select(explode(array("high", "low")).alias("node"), "low")
    return (
        parents_df.groupBy("node")
        .agg((F.min("low") < F.max("low")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
