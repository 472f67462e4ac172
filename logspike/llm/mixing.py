"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count through that document, divided by the source's target.
Sorting by finish time interleaves the queues so that every segment of the mix has the target
proportions. The mix ends when the word budget is reached.

Only ids and sizes are queued. No single task has to hold an entire source, so any number of
sources and any degree of skew are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from logspike.llm.columns import join_null_safe, unused_column_names, word_count
from logspike.llm.totals import range_partition, with_prefix_sums
from logspike.operators.joins import broadcast_if_small
from logspike.workspace import materialize

_DOCUMENT_KEYS = ["doc_id", "source"]


@dataclass(frozen=True)
class Mix:
    """A weighted mix of documents.

    ``documents`` holds each document's ``doc_id``, ``source`` and ``size``, plus its source's
    ``source_size`` and ``target``. ``draws`` holds one row per sampled occurrence of a document:
    zero-based ``position`` in the mix, ``doc_id``, ``source``, ``size``, ``epoch`` and ``finish``.
    """

    documents: DataFrame
    draws: DataFrame

    def tally(self) -> DataFrame:
        """Return ``documents`` with their total sampled words (``taken``) and ``positions``."""
        draw_stats = self.draws.groupBy(*_DOCUMENT_KEYS).agg(
            F.sum("size").alias("taken"),
            sort_array(collect_list("position")).alias("positions"),
        )
        return join_null_safe(
            self.documents, draw_stats, _DOCUMENT_KEYS, "left"
        ).withColumns(
            {"taken": zeroifnull("taken"), "positions": coalesce("positions", array())}
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` unchanged, once per draw and in mix order."""
        [position_col] = unused_column_names(docs, "position")
        draws = self.draws.select(*_DOCUMENT_KEYS, col("position").alias(position_col))
        return (
            join_null_safe(docs, draws, _DOCUMENT_KEYS)
            .orderBy(position_col)
            .drop(position_col)
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Count words in ``text`` as ``size`` per ``doc_id`` and ``source``, ignoring other columns.

    Text is never truncated, and null or empty text has size 0. Rows with the same id and source
    are summed into one document. Null ids and sources are valid grouping keys.
    """
    return materialize(
        docs.groupBy(*_DOCUMENT_KEYS).agg(F.sum(word_count("text")).alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    order = [asc_nulls_last("source")]
    sources = range_partition(sizes.select("source").distinct(), order)
    ranked = with_prefix_sums(sources, order, {"rank": lit(1)})
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source", weights[col("rank") % len(weight_cycle)].alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` times the total words in :func:`document_sizes`, split by ``weights``.

    Each document is sampled at most ``max_epochs`` times, and a source's shortfall is redistributed
    by weight. Documents are never split; the mix ends at the document boundary nearest the budget.

    Documents without words and sources with a missing, null or non-positive weight are never
    sampled. Weights of duplicate sources are summed. Ties in finish time are broken by source,
    so the mix is deterministic for the same rows and ``seed``. Empty ``sizes`` input produces
    an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("need budget_share >= 0 and max_epochs >= 1")
    targets = _source_targets(sizes, weights, budget_share, max_epochs)
    source_count, budget = targets.agg(count("*"), zeroifnull(F.sum("target"))).first()
    documents = join_null_safe(
        sizes, broadcast_if_small(targets, source_count), ["source"]
    )

    order = ["finish", "source", "served"]
    queue = range_partition(_with_finish_times(documents, max_epochs, seed), order)
    interleaved = with_prefix_sums(
        queue, order, {"position": lit(1), "spent": col("size")}
    )
    # Round the budget so that floating-point summation order does not affect the cutoff.
    draws = interleaved.filter(
        col("spent") + col("size") / 2 <= float(f"{budget:.12g}")
    )
    return Mix(
        documents.select(*_DOCUMENT_KEYS, "size", "source_size", "target"),
        draws.select("position", *_DOCUMENT_KEYS, "size", "epoch", "finish"),
    )


def _source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at ``max_epochs``."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_documents")
    )
    # Sum as decimals so that the result is independent of row order.
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("decimal(38, 18)")).alias("weight")
    )
    sources = join_null_safe(totals, source_weights, ["source"], "left")
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0))))

    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            budget_share * total_words - (capped_words or 0)
        ) / float(uncapped_weight)
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn(
        "target", least(cap.cast("double"), weight * words_per_weight)
    )


def _with_finish_times(documents: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute finish times per document and epoch, shuffling by hash across and within blocks.

    A source of n documents has about sqrt(n) blocks, so each prefix sum covers about sqrt(n) rows.
    """
    block_count = ceil(sqrt("source_documents"))
    shuffled = (
        documents.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
        .withColumn("block", col("epoch") * block_count + pmod("lot", block_count))
    )
    queued = with_prefix_sums(
        shuffled, ["lot", "doc_id"], {"served": col("size")}, ["source"]
    )
    finish_time = (col("served") + col("size")) / col("target")
    return queued.select(
        *_DOCUMENT_KEYS, "size", "epoch", "served", finish_time.alias("finish")
    )
