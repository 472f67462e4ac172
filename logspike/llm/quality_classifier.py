"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Examples are randomly partitioned into shards of bounded size. Each shard is trained in its own
task, and Spark averages the shards' weights (Mann et al., 2009). Scoring is one sparse dot product
per document, with no shuffle.
"""

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod

from logspike.llm.columns import (
    unused_column_names,
    sanitize_text,
    with_column_evaluated_once,
)
from logspike.llm.examples import sample_labelled_examples

# A run of punctuation or symbols is a separate token, so "free!!" and "now!!" share a feature.
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
# Sentinel hash for a token that repeats either of the previous two tokens.
_ECHO = 1
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-grams of up to ``longest`` words, hashed into ``2**bits`` features."""

    longest: int = 2
    bits: int = 20

    def __post_init__(self) -> None:
        # The weights are broadcast, so limit their size to 64 MB.
        if self.longest < 1 or not 1 <= self.bits <= 24:
            raise ValueError("need longest >= 1 and 1 <= bits <= 24")

    def __call__(self, text: str) -> SparseVector:
        """Return the text's feature indices and values (L2-normalised square roots of counts)."""
        tokens = map(str.encode, _TOKEN_PATTERN.findall(text))
        hashes = np.fromiter(map(zlib.crc32, tokens), np.uint64)
        is_repeat = np.zeros(len(hashes), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= hashes[lag:] == hashes[:-lag]
        hashes[is_repeat] = _ECHO

        ngrams = [hashes * _HASH_MULTIPLIER]
        for length in range(1, self.longest):
            ngrams.append((ngrams[-1][:-1] + hashes[length:]) * _HASH_MULTIPLIER)
        feature_ids = (np.concatenate(ngrams) >> np.uint64(64 - self.bits)).astype(
            np.int32
        )
        indices, counts = np.unique(feature_ids, return_counts=True)
        return indices, np.sqrt(counts / max(len(feature_ids), 1), dtype=np.float32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with learning rates (``alpha``, ``beta``), L1/L2 penalties and epoch count."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 6

    def train(
        self, examples: Sequence[tuple[SparseVector, int]], num_features: int
    ) -> np.ndarray:
        """Fit the model and return ``num_features`` weights followed by the intercept."""
        z = np.zeros(num_features + 1)
        grad_sq_sum = np.zeros(num_features + 1)
        for _ in range(self.passes):
            for (indices, values), label in examples:
                indices = np.append(indices, num_features)
                values = np.append(values, 1.0)
                prev_sq_sum = grad_sq_sum[indices]
                weights = self._leader(z[indices], prev_sq_sum)
                gradient = (_sigmoid(weights @ values) - label) * values
                grad_sq_sum[indices] = new_sq_sum = prev_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / self.alpha
                z[indices] += gradient - sigma * weights
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative linearised loss."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model, with ``weights`` for the hashed ``ngrams`` followed by the intercept."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability that each ``text`` has label 1 as ``output_col``.

        Null or empty text has no features and is scored by the intercept alone. Text is never
        truncated. Identical texts and duplicate rows get the same score, and empty input gives
        empty output. Columns other than ``output_col`` are preserved.
        """
        ngrams = self.ngrams
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            weights = weights_bc.value
            vectors = (ngrams(text.as_py()) for text in texts)
            margins = (
                weights[indices] @ values + weights[-1] for indices, values in vectors
            )
            return pa.array(map(_sigmoid, margins), pa.float64())

        return with_column_evaluated_once(
            docs, output_col, predict_probability(sanitize_text("text"))
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        [score_col] = unused_column_names(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) >= threshold)
            .drop(score_col)
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 50_000,
    examples_per_shard: int = 2_000,
    ngrams: HashedNgrams = HashedNgrams(),
    learner: Ftrl = Ftrl(),
) -> QualityClassifier:
    """Train on up to ``max_examples`` of ``docs`` to predict the 0/1 ``label_col`` of ``labels``.

    See :func:`sample_labelled_examples` for null and duplicate handling. The model is independent
    of row order and partitioning. With no training examples, it scores every text 0.5.
    """
    examples_df = sample_labelled_examples(docs, labels, label_col, max_examples)
    num_shards = max(1, math.ceil(examples_df.count() / examples_per_shard))
    num_features = 1 << ngrams.bits

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by("lot")
        vectors = (ngrams(text.as_py()) for text in sorted_shard["text"])
        weights = learner.train(
            list(zip(vectors, sorted_shard["label"].to_pylist())), num_features
        )
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    # Sum as decimals so the result does not depend on aggregation order.
    weight_sum = F.sum(col("weight").cast("decimal(18, 12)")).cast("double")
    avg_weights = (
        examples_df.withColumn("shard", pmod("lot", num_shards).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((weight_sum / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(num_features + 1, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityClassifier(ngrams, weights)


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
