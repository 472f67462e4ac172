"""Multi-source shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from logspike.workspace import materialize

# Hops chained into one query plan before materializing the result and checking for new nodes.
_STEPS_PER_PLAN = 8


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties are broken by the lowest source ID. Each query plan advances a breadth-first search
    several hops from the previous plan's frontier.
    """
    edges = materialize(edges.select("src", "dst"))
    visited = materialize(
        sources.select(
            "node", lit(0).alias("hops"), col("node").alias("source")
        ).distinct()
    )
    # Zero-cost self-loops carry each node's label forward, so a step reads its input only once.
    self_loops = edges.select("dst").distinct().select("dst", "dst", lit(0))
    weighted_edges = materialize(edges.withColumn("cost", lit(1)).union(self_loops))

    def select_shortest_paths(paths: DataFrame) -> DataFrame:
        shortest_paths = paths.groupBy("node").agg(
            F.min(struct("hops", "source")).alias("best")
        )
        return shortest_paths.select("node", "best.*")

    for depth in count(0, _STEPS_PER_PLAN):
        paths = visited.filter(col("hops") == depth)
        if paths.isEmpty():
            return visited
        for _ in range(_STEPS_PER_PLAN):
            extended_paths = weighted_edges.join(
                paths.withColumnRenamed("node", "src"), "src"
            )
            hops = col("hops") + col("cost")
            paths = select_shortest_paths(
                extended_paths.select("dst", hops, "source").toDF(*visited.columns)
            )
        visited = materialize(select_shortest_paths(visited.union(paths)))
