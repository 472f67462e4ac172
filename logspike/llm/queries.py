"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

``documents.parquet`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``labels.parquet`` has 0/1 ``quality`` and ``toxic`` labels for a subset of the documents.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, concat_ws, sha2, size

from logspike.llm import mixing, quality_rules, sharding, simhash
from logspike.llm.examples import is_held_out
from logspike.llm.pieces import encode_pieces
from logspike.llm.quality_classifier import QualityClassifier, train_quality_classifier
from logspike.llm.toxicity import train_toxicity_model
from logspike.llm.training_order import write_training_order
from logspike.sources.files import read_with_schema_of
from logspike.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# (number of folds, held-out fold) for each classifier. Documents are assigned to folds by id.
_QUALITY_HOLD_OUT = (3, 1)
_TOXICITY_HOLD_OUT = (5, 0)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of the named tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the quality classifier on the two thirds of the labels that are not held out."""
    return train_quality_classifier(
        docs, labels.filter(~is_held_out(*_QUALITY_HOLD_OUT))
    )


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, capped at two epochs, with source weights 3, 1, 2."""
    sizes = mixing.document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, (3, 1, 2))
    return mixing.mix_sources(sizes, weights, budget_share=1.5, max_epochs=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its cleaned text, and whether it passes the quality rules."""
    evaluated_df = quality_rules.evaluate_documents(read_table(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    removed_line_cols = (f"n_{rule}_lines" for rule in quality_rules.RULES)
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        *removed_line_cols,
        "lost_share",
        "clean_text",
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards under ``output_dir`` and read them back."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir), sharding.shard_names(64)
    )
    output_dir = output_dir or new_scratch_path(spark, "shards")
    sharding.write_shards(sharded_df, output_dir)
    return read_with_schema_of(sharded_df, output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the standard mix."""
    summary_df = build_standard_mix(read_table(spark, data_dir)).tally()
    return summary_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    docs = read_table(spark, data_dir)
    scored_df = train_quality_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return scored_df.select(*_prediction_columns(*_QUALITY_HOLD_OUT))


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards to ``output_dir`` in training order and return each document's location."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    ranks_path = get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return write_training_order(
        read_table(spark, data_dir), output_dir, ranks_path, key="epoch-0"
    ).documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability with the supporting terms and examples."""
    docs = read_table(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(*_TOXICITY_HOLD_OUT)
    )
    scored_df = train_toxicity_model(docs, train_labels).score(docs)
    return scored_df.select(
        *_prediction_columns(*_TOXICITY_HOLD_OUT), "terms", "neighbours"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.SimHash().groups(read_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", simhash.as_hex("fingerprint"))


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return hashes of each document's SentencePiece ids and decoding, plus token and byte counts."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    encoded_df = encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (array_max("ends") - array_min("starts")).cast("long").alias("spanned_bytes"),
    )


def _prediction_columns(num_folds: int, held_out_fold: int) -> list[Column | str]:
    prediction = (col("score") >= 0.5).cast("int").alias("predicted")
    return [
        "doc_id",
        is_held_out(num_folds, held_out_fold).alias("held_out"),
        "score",
        prediction,
    ]
