"""Weighted PageRank using power iteration with extrapolation.

Dangling nodes teleport uniformly, which scales all scores by the same factor. Their score is
therefore dropped during iteration, and the result is normalized to sum to 1 at the end.

Power iteration converges slowly on rank sinks (small groups of nodes that link only to each other).
Every few iterations, it restarts from the combination of iterates with the smallest residual
(reduced rank extrapolation).

Every join has a sort-merge hint. Otherwise, Spark would broadcast scores that fall just under the
broadcast threshold, sending all of them through the driver on every iteration.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from logspike.graphs.edges import weighted_degrees
from logspike.operators.joins import skew_join_summary
from logspike.workspace import materialize

# The score history holds each node's score before and after each of these iterations, newest first.
_STEPS_PER_EXTRAPOLATION = 8
_SCORE_HISTORY_COLUMNS = [f"score_{lag}" for lag in range(_STEPS_PER_EXTRAPOLATION + 1)]
_SCORE_DELTA_EXPRS = [
    f"({after} - {before})" for after, before in pairwise(_SCORE_HISTORY_COLUMNS)
]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``node``, ``weight_in``, ``weight_out`` and a PageRank ``score`` that sums to 1.

    Stops when the maximum relative score change in an iteration is at most ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(weighted_degrees(edges))
    transitions = materialize(_build_transition_edges(edges, nodes))
    scores = nodes.select("node", lit(1.0).alias("score"))
    max_relative_delta = float("inf")
    while max_relative_delta > tolerance:
        scores, total_score, max_relative_delta = _extrapolate(
            materialize(_walk(transitions, scores, damping))
        )
    scored_nodes = nodes.hint("shuffle_merge").join(scores, "node")
    return scored_nodes.withColumn("score", col("score") / lit(total_score))


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute edge transition probabilities (``share``) and add a zero-weight self-loop per node."""
    probability = (col("weight") / col("weight_out")).alias("share")
    source_nodes = nodes.withColumnRenamed("node", "src").hint("shuffle_merge")
    transitions = edges.join(source_nodes, "src").select("src", "dst", probability)
    return transitions.union(nodes.select("node", "node", lit(0.0)))


def _walk(transitions: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """Run a fixed number of power iterations from ``scores`` and return the score history.

    Only the latest score is propagated along the edges. The iterates are pivoted into columns at
    the end, with Spark reusing their shuffle exchanges.
    """
    score = 1 - damping + damping * F.sum(col("share") * col("score"))
    # Spark would infer this filter for all but the last step; differing plans prevent exchange reuse.
    transitions = transitions.filter(isnotnull("dst"))
    iterates = [scores]
    for _ in range(_STEPS_PER_EXTRAPOLATION):
        contributions = skew_join_summary(
            transitions.hint("shuffle_merge"), iterates[0].toDF("src", "score"), "src"
        )
        iterates.insert(
            0, contributions.groupBy("dst").agg(score).toDF("node", "score")
        )
    tagged_iterates = (
        df.withColumn("age", lit(name))
        for df, name in zip(iterates, _SCORE_HISTORY_COLUMNS)
    )
    pivot_cols = (
        F.max(when(col("age") == name, col("score"))).alias(name)
        for name in _SCORE_HISTORY_COLUMNS
    )
    return reduce(DataFrame.union, tagged_iterates).groupBy("node").agg(*pivot_cols)


def _extrapolate(score_history: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the lowest-residual scores, their sum, and their maximum relative change.

    The latest iterate is also a candidate, so extrapolation never slows convergence.
    """
    candidate_weights = [_solve_extrapolation_weights(score_history), [1.0]]

    def compute_metrics(weights: Sequence[float]) -> Column:
        score = _weighted_sum(_SCORE_HISTORY_COLUMNS, weights)
        delta = F.abs(_weighted_sum(_SCORE_DELTA_EXPRS, weights))
        max_relative_delta_expr = zeroifnull(F.max(try_divide(delta, F.abs(score))))
        return array(zeroifnull(F.sum(delta)), F.sum(score), max_relative_delta_expr)

    metrics = score_history.agg(*map(compute_metrics, candidate_weights)).first()
    (_, total_score, max_relative_delta), weights = min(zip(metrics, candidate_weights))
    return (
        score_history.select(
            "node", _weighted_sum(_SCORE_HISTORY_COLUMNS, weights).alias("score")
        ),
        total_score,
        max_relative_delta,
    )


def _solve_extrapolation_weights(score_history: DataFrame) -> list[float]:
    """Solve for weights that sum to 1 and minimize the L2 norm of the combined score deltas."""
    dot_product_exprs = (
        f"zeroifnull(sum({a} * {b}))" for a, b in product(_SCORE_DELTA_EXPRS, repeat=2)
    )
    gram_matrix = np.reshape(
        score_history.selectExpr(*dot_product_exprs).first(),
        (_STEPS_PER_EXTRAPOLATION, _STEPS_PER_EXTRAPOLATION),
    )
    # A small ridge term keeps the matrix nonsingular when the deltas are collinear or zero.
    regularized_gram = gram_matrix / (gram_matrix.trace() or 1) + 1e-15 * np.eye(
        _STEPS_PER_EXTRAPOLATION
    )
    weights = np.linalg.solve(regularized_gram, np.ones(_STEPS_PER_EXTRAPOLATION))
    return (weights / weights.sum()).tolist()


def _weighted_sum(terms: Sequence[str], weights: Sequence[float]) -> Column:
    return expr(
        " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
    )
