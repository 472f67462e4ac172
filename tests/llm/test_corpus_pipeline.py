"""End-to-end pipeline tests on a synthetic corpus with known test cases."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from logspike.llm import queries
from tests.builders import make_arrow_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, records


def run_pipeline(spark, folder, docs, labels) -> list[dict]:
    schemas = {
        "documents": f"{DOCUMENTS_SCHEMA}, score string",
        "labels": "doc_id long, quality int",
    }
    for (name, schema), rows in zip(schemas.items(), (docs, labels)):
        pq.write_table(
            make_arrow_table(rows, StructType.fromDDL(schema)),
            folder / f"{name}.parquet",
        )
    return records(corpus_pipeline.run(spark, str(folder)))


def test_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200) for n in range(30)} | {
        None: generate_text(30, 20_000)
    }
    # The spam, boilerplate and duplicates are synthetic data for this test.
    spam_texts = {
        100 + n: generate_text(100 + n).replace(" ", " spam ") for n in range(20)
    }
    texts = clean_texts | spam_texts | {200: None, 201: "", 202: generate_text(202, 20)}
    texts |= {3: f"{clean_texts[3]}\nAll rights reserved.", 300: clean_texts[3]}
    texts[301] = clean_texts[4].replace("a", "A")
    docs = [(doc_id, text, None, None, None, "mine") for doc_id, text in texts.items()]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id in texts
        if doc_id is not None and doc_id < 200
    ]

    rows = run_pipeline(spark, tmp_path, docs + docs[:2], labels)
    tokenizer = SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path(queries.PIECE_MODEL))
    )
    sample_counts = Counter(row["doc_id"] for row in rows)
    assert sample_counts.keys() == clean_texts.keys() and set(
        sample_counts.values()
    ) == {1, 2}
    for row in rows:
        assert tokenizer.decode(row["ids"]) == clean_texts[row["doc_id"]]
        assert (row["n_chars"], row["score"]) == (
            len(clean_texts[row["doc_id"]]),
            "mine",
        )
        assert row["lossless"] and row["n_tokens"] == len(row["ids"]) == len(
            row["starts"]
        )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []
