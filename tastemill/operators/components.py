"""Connected components of the bipartite user-item rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import join_dimension, with_size_stats
from tastemill.sources.scratch import materialize


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return user, item and rating counts per connected component, identified by its minimum item_id.

    Each user node is first contracted into its anchor, the user's minimum item_id. This leaves an
    item-only graph, so the iterations never rescan the ratings.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.min("item_id").alias("anchor"), F.count("*").alias("count")
        )
    )
    ratings_with_anchor = join_dimension(
        ratings.select("user_id", "item_id"), users.drop("count"), "user_id"
    )
    edges = materialize(
        ratings_with_anchor.select(
            F.col("item_id").alias("high"), F.col("anchor").alias("low")
        ).distinct()
    )
    roots = connected_component_roots(edges.filter("high != low")).toDF(
        "item_id", "root"
    )

    anchor_counts = users.groupBy(F.col("anchor").alias("item_id")).agg(
        F.count("*").alias("users"), F.sum("count").alias("rows")
    )
    items = edges.select(F.col("high").alias("item_id")).distinct()
    return (
        items.join(anchor_counts, "item_id", "left")
        .join(roots, "item_id", "left")
        .groupBy(F.coalesce("root", "item_id").alias("component_id"))
        .agg(
            F.sum("users").alias("n_users"),
            F.count("*").alias("n_items"),
            F.sum("rows").alias("n_ratings"),
        )
    )


def connected_component_roots(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    Expects distinct (high, low) edges with high > low. Alternating large-star and small-star steps
    (Kiveris et al., 2014) preserve the components, never increase the edge count, and roughly halve
    every path length per iteration.
    """
    while not is_star_forest(edges):
        edges = materialize(_small_star(materialize(large_star(edges))))
    return edges.select("high", "low")


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    joined = join_dimension(
        edges,
        _smallest_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_dimension(edges, _smallest_neighbours(edges), "high")
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return with_size_stats(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    is_violation = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
