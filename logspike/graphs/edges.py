"""Transformations and aggregations on edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, posexplode, struct


def with_reverse_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge and its reverse, preserving ``extra_cols``."""
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reverse_edge)), *extra_cols)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, summing the weights of the two directions."""
    return (
        with_reverse_edges(edges, "weight")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Compute the weighted in-degree (``weight_in``) and out-degree (``weight_out``) per ``node``."""
    endpoints = edges.select(
        "weight", posexplode(array("src", "dst")).alias("is_target", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(col("weight") * col("is_target")).alias("weight_in"),
        F.sum(col("weight") * (1 - col("is_target"))).alias("weight_out"),
    )
