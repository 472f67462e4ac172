"""Tests for the quality rules against metrics computed in plain Python."""

from collections import Counter
from random import Random

import duckdb
import pytest

from logspike.llm import queries, statements
from logspike.llm.columns import WORD_PATTERN
from logspike.llm.quality_rules import (
    RULES,
    QualityRules,
    clean_documents,
    evaluate_documents,
)
from tests.builders import sample_folder
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    split_words,
)

# Synthetic lines, each mapped to the rule it violates (None if it passes).
LINES = {
    "Home | News | About us": "navigation",
    "Shop » Shoes » Boots.": "navigation",
    "  READ MORE... ": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading that never ends": "punctuation",
    "So. Then follows a long tail which has no end at all": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### prizes.": "punctuation",
    "Wow!": None,
    'She said, "It costs $5 or more."': None,
    "We know that a > b and that b > c, which tells us rather little about the three values, "
    * 2
    + "sadly.": None,
    "これは文です。": None,
    "A whole sentence stands before one stray word. 42": None,
    " \t": None,
}


def expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_for_random_repetitive_texts(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "A ", "é#\t", "\n", "a b\n", " \n", "c\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    for row in records(evaluate_documents(documents(spark, texts))):
        assert row.items() >= expected_metrics(row["text"]).items()


def test_evaluation_handles_edge_case_rows_and_preserves_columns(spark):
    rows = records(
        evaluate_documents(
            make_edge_case_documents(spark, "_tokens", "KEPT", "line", "start")
        )
    )
    assert len(rows) == len(corpus.EDGE_CASE_ROWS)
    for row in rows:
        assert row.items() >= expected_metrics(row["text"]).items()
        assert row["kept"] == (not row["base_failed"])
        assert (
            row["_tokens"]
            == row["line"]
            == row["start"]
            == row["dotted.name"]
            == "mine"
        )


def test_lines_are_flagged_by_expected_rule(spark):
    for row in records(evaluate_documents(documents(spark, LINES))):
        violated_rules = [rule for rule in RULES if row[f"n_{rule}_lines"]] or [None]
        assert violated_rules == [LINES[row["text"]]], row["text"]
        assert row["clean_text"] == ("" if violated_rules[0] else row["text"])


def test_drops_document_only_when_cleaning_removes_too_much_text(spark):
    menus = [f"Part {i} | Page {i} | Item {i}" for i in range(12)]
    docs = documents(
        spark,
        [f"{menus[0]}\n{generate_text(1)}", "\n".join([generate_text(2), *menus])],
    )
    rows_by_id = collect_by_doc_id(evaluate_documents(docs))
    assert [(row["base_failed"], row["kept"]) for row in rows_by_id.values()] == [
        (0, 1),
        (0, 0),
    ]
    assert collect_sorted_rows(clean_documents(docs), "doc_id", "text") == [
        (0, generate_text(1))
    ]
    lenient_rules = QualityRules(
        max_lost_share=0.9, navigation_labels=(), boilerplate_phrases=()
    )
    assert clean_documents(docs, lenient_rules).count() == 2


def test_cleaning_preserves_columns_with_colliding_names(spark):
    docs = make_edge_case_documents(spark, "kept", "clean_text", "original")
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert (
        collect_sorted_rows(cleaned_df, "kept", "clean_text", "original")
        == [("mine",) * 3] * 7
    )
    assert clean_documents(docs.limit(0)).isEmpty()


def test_plan_tokenizes_once_and_has_no_shuffle_or_python_udf(spark):
    plan = corpus.get_executed_plan(
        clean_documents(queries.read_table(spark, sample_folder()))
    )
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_sample_verdicts_match_duckdb_reference_query(spark):
    verdicts_df = queries.quality_verdicts(spark, sample_folder())
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.QUALITY_VERDICTS_SQL)
        assert verdicts_df.columns == expected.columns
        assert_rows(verdicts_df, expected.fetchall())


def test_rules_agree_with_sample_labels(spark):
    folder = sample_folder()
    labels_df = queries.read_table(spark, folder, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, folder)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    pairs = collect_sorted_rows(verdicts_df, "kept", "quality")
    assert sum(kept == label for kept, label in pairs) == pytest.approx(
        len(pairs), rel=0.01
    )
