"""Tests for the block-max index and toxicity model against brute-force search and held-out labels."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logspike.llm import queries
from logspike.llm.block_max import build_index, find_nearest_rows
from logspike.llm.toxicity import ToxicitySettings, train_toxicity_model
from tests.builders import make_df, sample_folder
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# These insults are made up for the test.
INSULTS = ["blorg", "snarf", "grizzle", "dweezil"]
TEXTS = [
    generate_text(n, 40)
    + ("" if n % 4 else " " + " ".join(Random(n).choices(INSULTS, k=3)).upper())
    for n in range(300)
]
LABEL_ROWS = [(n, int(n % 4 == 0)) for n in range(200)]


def build_index_from_matrix(matrix: np.ndarray, block_size: int):
    rows, terms = np.nonzero(matrix)
    return build_index(rows, terms, matrix[rows, terms], matrix.shape[1], block_size)


def train(spark, **options):
    docs = documents(spark, TEXTS)
    labels_df = make_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    return train_toxicity_model(docs, labels_df, settings=ToxicitySettings(**options))


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


@settings(deadline=None)
@given(st.integers(0, 999), st.integers(0, 300), st.integers(1, 9), st.integers(1, 20))
def test_index_top_k_matches_brute_force_with_ties(seed, num_rows, block_size, k):
    rng = np.random.default_rng(seed)
    matrix, query = (
        rng.choice([0, 0, 0, 0.25, 0.5, 2], shape) for shape in ((num_rows, 8), 8)
    )
    dot_products = matrix @ query
    terms = np.flatnonzero(query)
    expected_rows = [
        row
        for row in np.argsort(-dot_products, kind="stable")[:k]
        if dot_products[row] > 0
    ]
    nearest_rows, scores = find_nearest_rows(
        build_index_from_matrix(matrix, block_size), terms, query[terms], k
    )
    assert (list(nearest_rows), list(scores)) == (
        expected_rows,
        list(dot_products[expected_rows]),
    )


def test_skips_blocks_with_low_upper_bounds():
    index = build_index_from_matrix(np.linspace(1, 0.1, 1000)[:, None], block_size=10)
    index.weights[100:] = 99
    nearest_rows, _ = find_nearest_rows(index, np.array([0]), np.array([1.0]), 3)
    assert list(nearest_rows) == [0, 1, 2]


def test_neighbours_match_exact_tf_idf_cosine_over_all_terms(spark):
    term_counts = [Counter(re.findall(r"\w+", text.lower())) for text in TEXTS]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    idf = np.log((len(TEXTS) + 1) / (np.array(list(doc_freqs.values())) + 1)) + 1
    sublinear_tf = [
        [counts[term] and 1 + math.log(counts[term]) for term in doc_freqs]
        for counts in term_counts
    ]
    vectors = sublinear_tf * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors[: len(LABEL_ROWS)].T

    all_terms_model = train(spark, min_lift=0, min_keyness=0, neighbours=5)
    for doc_id, row in collect_by_doc_id(
        all_terms_model.score(documents(spark, TEXTS))
    ).items():
        nearest = np.argsort(-similarities[doc_id])[:5]
        actual = [tuple(neighbour.values()) for neighbour in row["neighbours"]]
        assert actual == [
            (*LABEL_ROWS[n], pytest.approx(similarities[doc_id, n])) for n in nearest
        ]


def test_flags_unseen_toxic_texts_with_evidence_even_with_long_clean_prefix(
    spark, model
):
    unseen_texts = [*TEXTS[200:], generate_text(999, 50_000) + " Blorg, snarf!"]
    for doc_id, row in collect_by_doc_id(
        model.score(documents(spark, unseen_texts))
    ).items():
        assert row["score"] == pytest.approx(int(doc_id % 4 == 0), abs=0.1)
        if doc_id % 4 == 0:
            assert (
                set(row["terms"]) & set(INSULTS) and row["neighbours"][0]["label"] == 1
            )


def test_single_rare_insult_scores_lower_than_multiple_rare_insults(spark):
    # Use enough synthetic insults that two toxic texts rarely share more than one.
    rare_insults = [f"{insult}{i}" for insult in INSULTS for i in range(15)]
    insult_counts = [3 if n % 8 == 0 else int(n % 32 == 1) for n in range(2000)]
    rng = Random("insults")
    texts = [
        " ".join([generate_text(n, 20), *rng.sample(rare_insults, k)])
        for n, k in enumerate(insult_counts)
    ]
    docs = documents(spark, texts)
    labels_df = make_df(
        spark, [(n, int(insult_counts[n] == 3)) for n in range(1400)], LABELS_SCHEMA
    )
    held_out_df = (
        train_toxicity_model(docs, labels_df).score(docs).filter("doc_id >= 1400")
    )
    scores = collect_sorted_rows(held_out_df, "doc_id", "score")
    single_insult_scores, multi_insult_scores = (
        np.array([score for n, score in scores if insult_counts[n] == k])
        for k in (1, 3)
    )
    assert (multi_insult_scores[:, None] > single_insult_scores).mean() >= 0.9
    assert (
        np.median(single_insult_scores) < 0.5
        and (multi_insult_scores >= 0.5).mean() >= 0.9
    )


def test_scores_edge_case_rows_as_non_toxic_and_preserves_columns(spark, model):
    docs = make_edge_case_documents(spark, "score", "terms", "_verdict", "label")
    rows = records(model.score(docs))
    assert len(rows) == len(corpus.EDGE_CASE_ROWS)
    assert all(
        0 < row["score"] < 0.5 and row["_verdict"] == row["label"] == "mine"
        for row in rows
    )
    assert all(
        row["neighbours"] == row["terms"] == [] for row in rows if not row["text"]
    )
    assert model.score(docs.limit(0)).isEmpty()


def test_index_respects_max_postings(spark, model):
    bounded_model = train(spark, max_postings=40)
    assert 0 < len(bounded_model.voters.index.rows) <= 40 < len(model.voters.index.rows)


@pytest.mark.parametrize("marks", [[], [(1, 0), (3, None), (None, 1), (8, 0), (-7, 0)]])
def test_scores_are_uniformly_low_without_toxic_examples(spark, marks):
    docs = make_edge_case_documents(spark, "term", "fold", "toxic")
    scored_df = train_toxicity_model(docs, make_df(spark, marks, LABELS_SCHEMA)).score(
        docs
    )
    [(score,)] = set(collect_sorted_rows(scored_df, "score"))
    assert 0 < score < 0.1


def test_held_out_sample_scores_are_accurate_and_calibrated(spark):
    folder = sample_folder("sf0.1")
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labels_df = queries.read_table(spark, folder, "labels")
    toxic, scores = np.array(
        collect_sorted_rows(held_out_df.join(labels_df, "doc_id"), "toxic", "score")
    ).T
    assert (
        toxic[scores >= 0.5].mean() >= 0.95
        and (scores[toxic == 1] >= 0.5).mean() >= 0.87
    )
    assert scores.mean() == pytest.approx(toxic.mean(), abs=0.02)
