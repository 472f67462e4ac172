"""Community detection by modularity optimization."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64, zeroifnull

from logspike.graphs.components import connected_components
from logspike.graphs.edges import to_undirected
from logspike.operators.joins import skew_join_summary
from logspike.workspace import materialize

# Parallel moves can cancel each other out, so a single stalled iteration does not stop the search.
_MAX_STALLED_ITERATIONS = 2


def find_communities(edges: DataFrame, tolerance: float = 0.03) -> DataFrame:
    """Detect communities with a parallel Louvain algorithm (Blondel et al., 2008).

    Returns each ``node`` with its ``degree`` and its community's minimum node ID (``component``)
    and ``size``.

    Nodes move between communities until modularity stops improving. Each community is then
    collapsed into a single node and the process repeats. A gain is significant if it exceeds
    ``tolerance`` times the cumulative gain. This relative threshold also works for dense graphs,
    where initial gains are tiny. Finally, communities are split into connected components, which
    never decreases modularity.
    """
    undirected_edges = materialize(to_undirected(edges))
    nodes = materialize(
        undirected_edges.groupBy("src").sum("weight").toDF("node", "degree")
    )
    total_degree = nodes.agg(F.sum("degree")).first()[0]

    membership = nodes.select("node", col("node").alias("community"))
    total_gain = 0.0
    merged_edges = undirected_edges
    merged_nodes = nodes
    while total_degree:
        labels, gain = _move_nodes(
            merged_edges, merged_nodes, total_degree, total_gain, tolerance
        )
        label_mapping = labels.select("node", "community").toDF("community", "joined")
        membership = (
            membership.join(label_mapping, "community")
            .select("node", "joined")
            .toDF(*membership.columns)
        )
        if gain <= tolerance * total_gain:
            break
        total_gain += gain
        cross_edges = _with_communities(merged_edges, labels).filter(
            col("from") != col("to")
        )
        merged_edges = materialize(
            cross_edges.groupBy("from", "to")
            .sum("weight")
            .toDF(*undirected_edges.columns)
        )
        merged_nodes = materialize(
            labels.groupBy("community").sum("degree").toDF(*nodes.columns)
        )
    internal_edges = _with_communities(undirected_edges, membership).filter(
        col("from") == col("to")
    )
    return connected_components(
        nodes,
        (
            internal_edges
            if _has_positive_modularity(undirected_edges, membership, total_degree)
            else undirected_edges
        ),
    )


def _move_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    total_degree: int,
    prior_gain: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singletons and return the best labels and modularity gain."""
    labels = nodes.withColumn("community", col("node"))
    best_labels = labels
    best_gain = 0.0
    initial_modularity = None
    stall_count = 0
    for iteration in count():
        scored_moves = materialize(_score_moves(edges, labels, total_degree))
        # Move only a pseudorandom subset per iteration, or neighbours would swap labels indefinitely.
        node_hash = xxhash64("node", lit(iteration))
        modularity, estimated_gain, min_hash = scored_moves.agg(
            F.sum("modularity"),
            F.sum("promise"),
            F.min(when(col("promise") > 0, node_hash)),
        ).first()
        initial_modularity = (
            modularity if initial_modularity is None else initial_modularity
        )
        min_gain = tolerance * (prior_gain + best_gain)
        stall_count = (
            stall_count + 1
            if iteration and modularity - initial_modularity - best_gain <= min_gain
            else 0
        )
        if modularity - initial_modularity > best_gain:
            best_labels = scored_moves
            best_gain = modularity - initial_modularity
        if (
            estimated_gain <= (min_gain if iteration else 0)
            or stall_count == _MAX_STALLED_ITERATIONS
        ):
            return best_labels, best_gain
        should_move = (pmod(node_hash, lit(3)) > stall_count) | (node_hash == min_hash)
        community = when(should_move, col("favourite")).otherwise(col("community"))
        labels = scored_moves.select("node", "degree", community.alias("community"))


def _score_moves(edges: DataFrame, labels: DataFrame, total_degree: int) -> DataFrame:
    """Add each node's ``modularity`` contribution and best community (``favourite``) to ``labels``.

    ``promise`` is the modularity gain from moving only that node to its best community.
    """
    volumes = labels.groupBy("community").sum("degree").toDF("option", "volume")
    neighbour_labels = labels.select(
        col("node").alias("dst"), col("community").alias("option")
    )
    candidate_weights = (
        edges.join(neighbour_labels, "dst")
        .select(col("src").alias("node"), "option", "weight")
        .union(labels.select("node", "community", lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("pull"))
    )
    is_current = col("option") == col("community")

    def compute_modularity_term(volume: Column) -> Column:
        return (col("pull") - col("degree") * (volume / total_degree)) / total_degree

    move_score = compute_modularity_term(
        col("volume") - when(is_current, col("degree")).otherwise(0)
    )
    return (
        skew_join_summary(candidate_weights, volumes, "option")
        .join(labels, "node")
        .groupBy("node", "degree", "community")
        .agg(
            F.max(struct(move_score, is_current, "option")).option.alias("favourite"),
            (2 * (F.max(move_score) - F.max(when(is_current, move_score)))).alias(
                "promise"
            ),
            F.sum(when(is_current, compute_modularity_term(col("volume")))).alias(
                "modularity"
            ),
        )
    )


def _with_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each edge's source and destination communities as ``from`` and ``to``."""
    membership = labels.select("node", "community")
    return edges.join(membership.toDF("src", "from"), "src").join(
        membership.toDF("dst", "to"), "dst"
    )


def _has_positive_modularity(
    edges: DataFrame, membership: DataFrame, total_degree: int | None
) -> bool:
    """Return whether modularity is positive. If not, connected components score at least as well."""
    internal_weight = zeroifnull(F.sum(when(col("from") == col("to"), col("weight"))))
    contribution = (
        internal_weight / lit(total_degree) - (F.sum("weight") / lit(total_degree)) ** 2
    ).alias("part")
    contributions = (
        _with_communities(edges, membership).groupBy("from").agg(contribution)
    )
    return bool(contributions.agg(F.sum("part") > 0).first()[0])
