"""Tests for Order MinHash against a reference implementation, and its sensitivity to edits."""

from collections import Counter
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from logspike.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    as_hex,
    signature_similarity,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    split_words,
)


def chain_hashes(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest


def expected_min_kmer_hashes(text: str | None, scheme: OrderMinHash) -> list[list[int]]:
    """Return the hashes of each permutation's lowest-ranked k-mers, in text order."""
    tokens = [word.encode() for word in split_words(text)]
    occurrences, entries = Counter(), []
    for position in range(max(len(tokens) - scheme.k, 0) + 1):
        kmer = chain_hashes(*tokens[position : position + scheme.k]).to_bytes(
            8, "little"
        )
        occurrences[kmer] += 1
        key = (
            chain_hashes(
                scheme.seed.to_bytes(4, "little"),
                kmer,
                occurrences[kmer].to_bytes(4, "little"),
            )
            | 1
        )
        entries.append((position, key, int.from_bytes(kmer, "little", signed=True)))
    tuples = []
    for permutation in range(scheme.values):
        rotation = permutation * (2**63 // scheme.values * 2) - 2**63
        ranked = sorted(entries, key=lambda entry: (entry[1] - rotation) % 2**64)
        min_entries = (ranked[: scheme.tuple_size] * scheme.tuple_size)[
            : scheme.tuple_size
        ]
        tuples.append([kmer for _, _, kmer in sorted(min_entries)])
    return tuples


def similarity_to_first(spark, scheme, texts) -> list[float]:
    signatures_df = scheme.sign(documents(spark, texts))
    first_signature = lit(collect_by_doc_id(signatures_df)[0]["signature"])
    rows_by_id = collect_by_doc_id(
        signatures_df.withColumn(
            "near", signature_similarity("signature", first_signature)
        )
    )
    return [rows_by_id[doc_id]["near"] for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "scheme", [OrderMinHash(values=8), OrderMinHash(3, 3, 5, seed=9)]
)
def test_signatures_match_reference_for_edge_case_and_repetitive_texts(spark, scheme):
    docs = make_edge_case_documents(spark, "signature", "_ring", "kmer", "place")
    repetitive_docs = documents(spark, ["a b a b a b a c " * 9]).withColumn(
        "_ring", lit("mine")
    )
    rows = records(
        scheme.sign(docs.unionByName(repetitive_docs, allowMissingColumns=True))
    )
    assert [row["_ring"] for row in rows] == ["mine"] * (len(corpus.EDGE_CASE_ROWS) + 1)

    tuples = [(expected_min_kmer_hashes(row["text"], scheme),) for row in rows]
    signature_col = transform("tuples", lambda kmers, i: F.hash(i, kmers)).alias(
        "values"
    )
    expected = records(
        make_df(spark, tuples, "tuples array<array<long>>").select(signature_col)
    )
    assert [row["signature"] for row in rows] == [row["values"] for row in expected]
    assert scheme.sign(docs.limit(0)).isEmpty()


def test_similarity_decreases_with_edit_count(spark):
    words = split_words(generate_text(1, 1000))
    texts = []
    for num_edits in (0, 10, 80, 300, 1000):
        edited_positions = set(Random(2).sample(range(1000), num_edits))
        texts.append(
            " ".join(
                f"new{i}" if i in edited_positions else words[i] for i in range(1000)
            )
        )
    similarities = similarity_to_first(spark, OrderMinHash(values=256), texts)
    assert (
        1
        == similarities[0]
        > similarities[1]
        > similarities[2]
        > similarities[3]
        > similarities[4]
        == 0
    )


def test_similarity_depends_on_kmer_order_and_frequency(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    texts = [
        f"{text_a} {text_b}",
        f"{text_b} {text_a}",
        f"{text_a} {text_b} {text_b} {text_b}",
    ]
    ordered = similarity_to_first(spark, OrderMinHash(values=256), texts)
    unordered = similarity_to_first(
        spark, OrderMinHash(tuple_size=1, values=256), texts
    )
    assert ordered[1:] == pytest.approx([0.5, 0.25], abs=0.12)
    assert unordered[1:] == pytest.approx([1, 0.5], abs=0.12)


def test_supports_character_kmers(spark):
    text = "".join(split_words(generate_text(1, 300)))
    _, similarity = similarity_to_first(
        spark, OrderMinHash(k=8, unit=CHARACTER_PATTERN), [text, text[:-9]]
    )
    assert similarity > 0.9


def test_signatures_are_formatted_as_fixed_width_hex(spark):
    hex_df = spark.range(1).select(as_hex(lit([-1, 10])))
    assert collect_sorted_rows(hex_df) == [("ffffffff0000000a",)]


def test_signature_plan_has_no_shuffle_or_python_udf(spark):
    plan = corpus.get_executed_plan(
        OrderMinHash().sign(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert "Exchange" not in plan and "Python" not in plan
