"""Tests for source mixing against hand-computed targets and weighted fair queuing invariants."""

from collections import Counter
from random import Random

import pytest

from logspike.llm import queries
from logspike.llm.mixing import assign_cyclic_weights, mix_sources
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_documents, records, split_words

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS = [
    ("hot", 1.0),
    ("small", 4.0),
    ("mid", 1.0),
    ("mid", 0.5),
    (None, 0.5),
    ("off", -1.0),
]
SOURCES = (
    ["hot"] * 700
    + ["small"] * 20
    + ["mid"] * 150
    + [None] * 200
    + ["off", "unlisted"] * 5
)
ROWS = [
    (doc_id, source, Random(doc_id).randrange(40))
    for doc_id, source in enumerate(SOURCES)
]


def run_mix_sources(spark, rows, seed=0):
    weights_df = make_df(spark, WEIGHTS, "source string, weight double")
    return mix_sources(
        make_df(spark, rows, SIZES_SCHEMA), weights_df, 1.0, max_epochs=2, seed=seed
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark, ROWS)


@pytest.fixture(scope="module")
def targets() -> dict:
    sizes = Counter()
    for _, source, size in ROWS:
        sizes[source] += size
    # "small" is capped immediately; "mid" is capped only after the excess is redistributed.
    capped = {source: 2 * sizes[source] for source in ("small", "mid")}
    remaining = sizes.total() - sum(capped.values())
    return capped | {
        "hot": remaining * 2 / 3,
        None: remaining / 3,
        "off": 0,
        "unlisted": 0,
    }


def test_sampled_size_per_source_approximates_capped_target(mix, targets):
    rows = records(mix.tally())
    sampled_sizes = Counter()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["size"] * len(row["positions"]) <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, abs=40)
    assert sampled_sizes.total() == pytest.approx(sum(targets.values()), abs=20)


def test_draws_are_ordered_by_virtual_finish_time(mix, targets):
    draws = records(mix.draws.orderBy("position"))
    cumulative_sizes = Counter()
    finish_times = []
    for draw in draws:
        cumulative_sizes[draw["source"]] += draw["size"]
        finish_times.append(cumulative_sizes[draw["source"]] / targets[draw["source"]])
    assert [draw["position"] for draw in draws] == list(range(len(draws)))
    assert [draw["finish"] for draw in draws] == pytest.approx(finish_times)
    assert finish_times == pytest.approx(sorted(finish_times))

    drawn_ids = [draw["doc_id"] for draw in draws if draw["source"] == "mid"]
    non_empty_ids = sorted(
        doc_id for doc_id, source, size in ROWS if source == "mid" and size
    )
    first_epoch = drawn_ids[: len(non_empty_ids)]
    assert sorted(first_epoch) == non_empty_ids != first_epoch
    assert drawn_ids[len(non_empty_ids) :][:20] != first_epoch[:20]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, configure, mix):
    baseline = collect_sorted_rows(mix.draws, "position", "doc_id")
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_sorted_rows(
            run_mix_sources(spark, ROWS[::-1]).draws, "position", "doc_id"
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            run_mix_sources(spark, ROWS, seed=1).draws, "position", "doc_id"
        )
        != baseline
    )


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    sizes_df = make_df(
        spark, [(0, source, 1) for source in reversed(sources)], SIZES_SCHEMA
    )
    assert dict(
        collect_sorted_rows(assign_cyclic_weights(sizes_df, (3, 1, 2)))
    ) == dict(zip(sources, [3, 1, 2] * 3))


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(
        spark, "size", "position", "_position", "_source", "block", "epoch"
    )
    edge_case_mix = queries.build_standard_mix(docs)
    sizes = Counter()
    row_counts = Counter()
    for doc_id, text, _, source, _ in corpus.EDGE_CASE_ROWS:
        sizes[doc_id, source] += len(split_words(text))
        row_counts[doc_id, source] += 1
    tally = collect_sorted_rows(edge_case_mix.tally(), "doc_id", "source", "size")
    assert {(doc_id, source): size for doc_id, source, size in tally} == dict(sizes)

    draws = [
        (row["doc_id"], row["source"])
        for row in records(edge_case_mix.draws.orderBy("position"))
    ]
    mixed_rows = records(edge_case_mix.apply(docs))
    assert list(mixed_rows[0]) == docs.columns and all(sizes[key] for key in draws)
    expected = [key for key in draws for _ in range(row_counts[key])]
    assert [(row["doc_id"], row["source"]) for row in mixed_rows] == expected


def test_empty_input_produces_empty_mix(spark):
    assert (
        queries.build_standard_mix(make_edge_case_documents(spark).limit(0))
        .tally()
        .isEmpty()
    )
