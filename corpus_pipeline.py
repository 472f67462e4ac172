"""Convert raw documents to token IDs: filter, clean, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from logspike.llm import queries
from logspike.llm.pieces import encode_pieces
from logspike.llm.quality_rules import clean_documents
from logspike.llm.simhash import SimHash
from logspike.session import build_session
from logspike.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. If there are no usable labels, all documents are kept.
    """
    return queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, drop documents that fail the rules, and recompute ``n_chars``.

    Null and empty texts fail the minimum length check.
    """
    return clean_documents(docs).withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest ID."""
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per sample in mix order.

    Null is treated as a separate source. Documents with no words are never sampled.
    """
    return queries.build_standard_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token IDs and byte spans, and flag whether the round trip is lossless.

    Null or empty text encodes to just the end-of-sequence ID.
    """
    encoded_df = encode_pieces(
        docs, queries.get_tokenizer_path(queries.PIECE_MODEL), round_trip=True
    )
    is_lossless = col("decoded") == coalesce("text", lit(""))
    result_df = encoded_df.withColumns(
        {"n_tokens": size("ids").cast("long"), "lossless": is_lossless}
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
