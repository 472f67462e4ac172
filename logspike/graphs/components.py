"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    when,
    zeroifnull,
)

from logspike.graphs.edges import with_reverse_edges
from logspike.operators.joins import skew_join_summary
from logspike.workspace import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node ID (``component``) and ``size``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). These never increase
    the edge count, and shorten paths geometrically until every component is a star rooted at its
    minimum node.
    """
    oriented_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    star_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    labelled_nodes = nodes.join(
        star_edges.toDF("node", "component"), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    leaf_counts = star_edges.groupBy(col("dst").alias("component")).agg(
        count("*").alias("size")
    )
    nodes_with_counts = skew_join_summary(
        labelled_nodes, leaf_counts, "component", "left"
    )
    return nodes_with_counts.withColumn("size", zeroifnull("size") + 1)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its lower-ID endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "least")
    new_dst = coalesce("least", "dst").alias("dst")
    return skew_join_summary(edges, min_neighbours, "dst", "left").select(
        "src", new_dst
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("least"))
    new_src = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
    return (
        skew_join_summary(edges, min_neighbours, "src")
        .select(new_src, "least")
        .toDF("src", "dst")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has exactly one neighbour."""
    not_converged = ((F.min("dst") < col("src")) & (count("*") > 1)).alias("unsettled")
    return (
        with_reverse_edges(edges)
        .groupBy("src")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )
