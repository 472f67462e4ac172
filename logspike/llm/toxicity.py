"""Score toxicity with k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

A few insults make a long text toxic but barely affect its similarity over the full vocabulary,
which is dominated by language and topic. Vectors are therefore restricted to discriminative terms,
selected from the labels by a likelihood-ratio test (Dunning, 1993), as is common for k-NN text
classification (Yang and Pedersen, 1997). Document frequencies are computed over the whole corpus.

The labelled examples' vectors are stored in a size-bounded block-max index, which is broadcast.
Each document is then scored in the task that reads it, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from logspike.llm.block_max import BlockMaxIndex, build_index, find_nearest_rows
from logspike.llm.columns import (
    unused_column_names,
    with_column_evaluated_once,
    extract_words,
)
from logspike.llm.examples import sample_labelled_examples
from logspike.operators.joins import broadcast_if_small
from logspike.workspace import materialize

# A run of letters or digits. Longer runs are split into several terms to bound the vocabulary size.
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]{1,64}"
_FOLDS = 5
_PREDICTION_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, label: int, similarity: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for term selection, the number of ``neighbours`` and model size limits.

    A term is selected if it is at least ``min_lift`` times as frequent in toxic examples as in
    others and its test statistic is at least ``min_keyness`` (10.83 corresponds to p = 0.001).
    Setting both to 0 selects every term. ``doubt`` is a smoothing weight: the number of extra
    non-toxic votes for a text with a single occurrence of a single selected term.

    The model is fitted on a random sample of the labelled documents, capped at ``max_examples``
    texts and ``max_postings`` vector entries in total. Up to ``calibration_examples`` of these are
    used to calibrate the scores.
    """

    neighbours: int = 15
    doubt: float = 8.0
    min_lift: float = 8.0
    min_keyness: float = 10.83
    max_terms: int = 50_000
    max_examples: int = 100_000
    max_postings: int = 2_000_000
    calibration_examples: int = 10_000


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index of examples, with their ``doc_ids`` and ``labels`` and each term's ``idf``."""

    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    settings: ToxicitySettings

    def poll(
        self, term_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a text's toxic vote share, its neighbours' rows and their cosine similarities.

        Votes are weighted by squared similarity. One full non-toxic vote is always added so that a
        few distant neighbours cannot decide the result. Cosine similarity cannot distinguish one
        isolated term from many insults, so the non-toxic votes also include ``doubt`` divided by
        the square of the text's total sublinear term frequency.
        """
        weights = _tf_idf(counts, self.idf[term_ids])
        nonzero = weights > 0
        if not nonzero.any():
            return 0.0, np.empty(0, np.int64), np.empty(0)
        unit_vector = weights[nonzero] / np.linalg.norm(weights)
        rows, cosines = find_nearest_rows(
            self.index, term_ids[nonzero], unit_vector, self.settings.neighbours
        )
        votes = cosines**2
        smoothing = 1 + self.settings.doubt / _sublinear_tf(counts[nonzero]).sum() ** 2
        return (
            float(votes @ self.labels[rows] / (votes.sum() + smoothing)),
            rows,
            cosines,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary, k-NN index and linear calibration from vote share to log odds."""

    terms: list[str]
    voters: NeighbourIndex
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1 for each ``text``, with columns that explain it.

        ``terms`` lists the text's discriminative terms. ``neighbours`` lists the nearest examples,
        most similar first, each with ``doc_id``, ``label`` and ``similarity``. Ties are broken
        deterministically.

        A text with no discriminative terms, including null or empty text, has no neighbours and is
        scored with a toxic vote share of zero. Long text is never truncated. Identical texts and
        duplicate rows get identical results, and empty input produces empty output. Input columns
        are preserved unless they share a name with one of the three output columns.
        """
        schema = StructType.fromDDL(_PREDICTION_SCHEMA)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(self)
        )

        @arrow_udf(schema)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = cloudpickle.loads(broadcast_model.value)
            vocabulary = pa.array(model.terms, pa.string())
            for term_lists in batches:
                predictions = [
                    model.judge(*vector)
                    for vector in _term_counts(term_lists, vocabulary)
                ]
                yield pa.array(predictions, to_arrow_type(schema))

        [prediction_col] = unused_column_names(docs, "verdict")
        scored = with_column_evaluated_once(
            docs, prediction_col, predict(_extract_terms())
        )
        fields = {name: col(prediction_col)[name] for name in schema.names}
        return scored.withColumns(fields).drop(prediction_col)

    def judge(
        self, term_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[float, list[str], list[tuple]]:
        """Return the score, terms and neighbours of a text, given its ``term_ids`` and ``counts``."""
        vote_share, rows, cosines = self.voters.poll(term_ids, counts)
        neighbour_columns = (
            self.voters.doc_ids[rows],
            self.voters.labels[rows],
            cosines,
        )
        return (
            float(_sigmoid(self.slope * vote_share + self.intercept)),
            [self.terms[term_id] for term_id in term_ids],
            list(zip(*(column.tolist() for column in neighbour_columns))),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model on the corpus ``docs`` to predict the 0/1 column ``label_col`` of ``labels``.

    Scores are calibrated with five-fold cross-validation: each example is scored against the other
    four folds, using terms selected without it. See :func:`sample_labelled_examples` for how nulls
    and duplicates are handled. With no examples, the model classifies nothing as toxic.
    """
    examples = sample_labelled_examples(docs, labels, label_col, settings.max_examples)
    examples = examples.withColumn("fold", pmod("lot", _FOLDS))
    terms = broadcast_if_small(
        materialize(_select_discriminative_terms(examples, settings)),
        settings.max_terms,
    )
    vocabulary = _with_idf(terms, docs).toArrow().sort_by("term")
    sample = _bounded_sample(examples, terms, settings.max_postings)
    matrix = _TermMatrix.of(sample, vocabulary["term"])

    def build_fold_index(held_out_fold: int) -> NeighbourIndex:
        term_mask = pc.list_element(vocabulary["telling"], held_out_fold).to_numpy()
        idf = vocabulary["idf"].to_numpy() * term_mask
        return matrix.voters(matrix.folds != held_out_fold, idf, settings)

    calibration_rows = np.arange(min(len(sample), settings.calibration_examples))
    vote_shares = np.zeros(len(calibration_rows))
    for fold in range(_FOLDS):
        fold_index = build_fold_index(fold)
        for row in calibration_rows[matrix.folds[calibration_rows] == fold]:
            vote_shares[row], _, _ = fold_index.poll(*matrix.row(row))
    slope, intercept = _fit_platt_scaling(vote_shares, matrix.labels[calibration_rows])
    return ToxicityModel(
        vocabulary["term"].to_pylist(), build_fold_index(_FOLDS), slope, intercept
    )


@dataclass(frozen=True)
class _TermMatrix:
    """A sparse document-term count matrix in COO format, sorted by row, with example metadata."""

    doc_ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table, vocabulary: pa.ChunkedArray) -> "_TermMatrix":
        entries = sample["entries"].combine_chunks()
        flat = entries.flatten()
        return cls(
            *(sample[name].to_numpy() for name in ("doc_id", "label", "fold")),
            pc.list_parent_indices(entries).to_numpy(),
            pc.index_in(flat.field("term"), vocabulary).to_numpy(),
            flat.field("count").to_numpy(),
        )

    def row(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = np.searchsorted(self.rows, [row, row + 1])
        return self.terms[start:end], self.counts[start:end]

    def voters(
        self, row_mask: np.ndarray, idf: np.ndarray, settings: ToxicitySettings
    ) -> NeighbourIndex:
        entry_mask = row_mask[self.rows] & (idf[self.terms] > 0)
        rows = self.rows[entry_mask]
        term_ids = self.terms[entry_mask]
        weights = _tf_idf(self.counts[entry_mask], idf[term_ids])
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]

        # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
        by_weight = np.lexsort((term_ids, -weights, rows))
        doc_rows, top_entries = np.unique(rows[by_weight], return_index=True)
        doc_rows = doc_rows[
            np.lexsort((self.doc_ids[doc_rows], term_ids[by_weight][top_entries]))
        ]
        positions = np.zeros(len(row_mask), np.int64)
        positions[doc_rows] = np.arange(len(doc_rows))
        index = build_index(positions[rows], term_ids, weights, len(idf))
        return NeighbourIndex(
            idf, index, self.doc_ids[doc_rows], self.labels[doc_rows], settings
        )


def _extract_terms() -> Column:
    return extract_words(lower("text"), _TERM_PATTERN)


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return each selected ``term`` with an array of selection flags, ``telling``.

    The array has one flag per held-out fold, followed by one for the full set of examples.
    """
    is_toxic = col("label") == 1
    fold = col("fold")

    def count_docs(in_class: Column) -> Column:
        return array(
            *(count_if(in_class & (fold != held_out)) for held_out in range(_FOLDS + 1))
        )

    counts = materialize(
        examples.withColumn("term", explode(array_distinct(_extract_terms())))
        .groupBy("term")
        .agg(count_docs(is_toxic).alias("toxic"), count_docs(~is_toxic).alias("clean"))
    )
    count_pairs = [
        (col("toxic")[held_out], col("clean")[held_out])
        for held_out in range(_FOLDS + 1)
    ]
    toxic_shares = counts.agg(
        *(try_divide(F.sum(a), F.sum(a + b)) for a, b in count_pairs)
    ).first()
    keyness = array(
        *(
            _keyness(*pair, share, settings)
            for pair, share in zip(count_pairs, toxic_shares)
        )
    )
    return (
        with_column_evaluated_once(counts, "keyness", keyness)
        .where(array_max("keyness").isNotNull())
        .orderBy(desc(array_max("keyness")), "term")
        .limit(settings.max_terms)
        .select("term", transform("keyness", isnotnull).alias("telling"))
    )


def _keyness(
    n_toxic: Column,
    n_clean: Column,
    toxic_share: float | None,
    settings: ToxicitySettings,
) -> Column:
    """Return a term's G-test statistic from its document counts, or null if it does not qualify."""
    if toxic_share in (None, 0.0, 1.0):
        return lit(None).cast("double")

    def g_test_term(count: Column, share: float) -> Column:
        return when(
            count > 0, count * log(count / (n_toxic + n_clean) / share)
        ).otherwise(0.0)

    statistic = F.abs(
        2 * (g_test_term(n_toxic, toxic_share) + g_test_term(n_clean, 1 - toxic_share))
    )
    meets_min_lift = n_toxic / toxic_share >= settings.min_lift * n_clean / (
        1 - toxic_share
    )
    return when(meets_min_lift & (statistic >= settings.min_keyness), statistic)


def _with_idf(terms: DataFrame, docs: DataFrame) -> DataFrame:
    doc_terms = docs.select(
        explode(array_distinct(_extract_terms())).alias("term")
    ).join(terms, "term")
    idf = log((docs.count() + 1) / (F.count("*") + 1)) + 1
    return doc_terms.groupBy("term", "telling").agg(idf.alias("idf"))


def _bounded_sample(
    examples: DataFrame, terms: DataFrame, max_postings: int
) -> pa.Table:
    """Collect examples and their term counts in ``lot`` order, up to ``max_postings`` entries."""
    entries = (
        examples.select("lot", explode(_extract_terms()).alias("term"))
        .join(terms, "term")
        .groupBy("lot", "term")
        .count()
        .groupBy("lot")
        .agg(sort_array(collect_list(struct("term", "count"))).alias("entries"))
    )
    vectors = materialize(examples.drop("text").join(entries, "lot", "left"))
    sizes = vectors.select("lot", zeroifnull(array_size("entries")).alias("size"))
    sizes = sizes.toArrow().sort_by("lot")
    overflow_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_postings
    ]
    sample = (
        vectors.where(col("lot") < int(overflow_keys[0]))
        if len(overflow_keys)
        else vectors
    )
    return sample.toArrow().sort_by("lot")


def _term_counts(
    term_lists: pa.Array, vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the term IDs and counts for each list of terms, skipping out-of-vocabulary terms."""
    term_ids = pc.index_in(term_lists.values, vocabulary).fill_null(-1).to_numpy()
    for start, end in pairwise(term_lists.offsets.to_pylist()):
        doc_term_ids = term_ids[start:end]
        yield np.unique(doc_term_ids[doc_term_ids >= 0], return_counts=True)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _sublinear_tf(counts) * idf


def _fit_platt_scaling(
    vote_shares: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on vote shares (Platt, 1999) using bound optimisation.

    A weak prior, which maps a 50% vote share to even odds, regularises the fit on small samples.
    """
    prior = np.array([8.0, -4.0])
    prior_precision = 0.05
    inputs = np.column_stack([vote_shares, np.ones(len(vote_shares))])
    step = np.linalg.inv(inputs.T @ inputs / 4 + prior_precision * np.eye(2))
    coef, delta = prior, np.inf
    while np.abs(delta).max() > 1e-7:
        delta = step @ (
            inputs.T @ (labels - _sigmoid(inputs @ coef))
            - prior_precision * (coef - prior)
        )
        coef = coef + delta
    return float(coef[0]), float(coef[1])


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
