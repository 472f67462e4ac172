"""Tests for the FTRL learner against the published algorithm, and the classifier on held-out labels."""

import math
from collections import defaultdict

import numpy as np
import pytest

from logspike.llm import queries
from logspike.llm.examples import sample_labelled_examples
from logspike.llm.quality_classifier import Ftrl, HashedNgrams, train_quality_classifier
from tests.builders import make_df, sample_folder
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, records

LABELS_SCHEMA = "doc_id long, quality int"
# Every third text is corrupted on purpose.
TEXTS = [
    generate_text(n) if n % 3 else generate_text(n).replace(" ", "$$ ")
    for n in range(90)
]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TEXTS)
    labels_df = make_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    return train_quality_classifier(docs, labels_df, examples_per_shard=20)


def test_ftrl_updates_match_per_coordinate_algorithm():
    learner = Ftrl(passes=2)
    ngrams = HashedNgrams(bits=6)
    examples = [(ngrams(TEXTS[doc_id]), label) for doc_id, label in LABEL_ROWS[:20]]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[i]) <= learner.l1
            else (math.copysign(learner.l1, z[i]) - z[i]) / denominator
        )

    for (features, values), label in examples * 2:
        x = dict(zip(features.tolist(), values.tolist())) | {64: 1.0}
        w = {i: compute_weight(i) for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / learner.alpha * w[i]
            )
            n[i] += g * g
    assert learner.train(examples, 64) == pytest.approx(
        [compute_weight(i) for i in range(65)]
    )


def test_features_have_unit_norm_and_depend_on_word_order():
    (forward, values), (backward, _) = map(
        HashedNgrams(), ("one two three", "three two one")
    )
    assert len(forward) == 5 and len(set(forward) & set(backward)) == 3
    assert np.linalg.norm(values) == pytest.approx(1)


def test_filters_unseen_corrupted_texts_even_with_long_clean_prefix(spark, model):
    partly_corrupted_text = generate_text(99, 5_000) + generate_text(
        98, 30_000
    ).replace(" ", "$$ ")
    filtered_df = model.keep_good(
        documents(spark, [*TEXTS[60:], partly_corrupted_text])
    )
    assert sorted(collect_sorted_rows(filtered_df, "doc_id")) == [
        (n,) for n in range(30) if n % 3
    ]


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    docs = documents(spark, TEXTS).repartition(5)
    labels_df = make_df(spark, LABEL_ROWS[::-1] * 2, LABELS_SCHEMA)
    retrained_model = train_quality_classifier(
        docs.union(docs), labels_df, examples_per_shard=20
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_edge_case_scores_match_sigmoid_of_sparse_dot_product(spark, model):
    docs = make_edge_case_documents(spark, "score", "_score")
    rows = records(model.score(docs))
    assert len(rows) == len(corpus.EDGE_CASE_ROWS)
    for row in rows:
        features, values = model.ngrams(row["text"] or "")
        margin = model.weights[features] @ values + model.weights[-1]
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-margin)))
    assert set(collect_sorted_rows(model.keep_good(docs), "score", "_score")) == {
        ("mine", "mine")
    }
    assert model.score(docs.limit(0)).isEmpty()


def test_sampled_examples_are_distinct_valid_and_within_limit(spark):
    invalid_labels = [(9, None), (10, 0), (10, 1), (None, 1), (11, 7)]
    label_rows = [(1, 1), (1, 1), (2, 0), (3, 0), (-7, 0), *invalid_labels]
    docs = make_edge_case_documents(spark, "label", "lot", "quality")
    examples_df = sample_labelled_examples(
        docs, make_df(spark, label_rows, LABELS_SCHEMA), "quality", 99
    )
    assert sorted(collect_sorted_rows(examples_df, "doc_id", "label")) == [
        (-7, 0),
        (1, 1),
        (3, 0),
    ]
    limited_df = sample_labelled_examples(
        documents(spark, TEXTS), make_df(spark, LABEL_ROWS, LABELS_SCHEMA), "quality", 7
    )
    assert limited_df.count() == 7


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, ["Some text.", None])
    untrained_model = train_quality_classifier(docs, make_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(untrained_model.score(docs), "score") == [(0.5,)] * 2


def test_per_class_recall_on_held_out_sample(spark):
    folder = sample_folder()
    held_out_df = queries.quality_scores(spark, folder).filter("held_out")
    labels_df = queries.read_table(spark, folder, "labels")
    pairs = collect_sorted_rows(
        held_out_df.join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in pairs
                    if true_label == label
                ]
            )
            >= 0.9
        )
