"""Pack documents into shuffled, fixed-length token sequences and store them in training order.

The documents' tokens are concatenated into one stream, which is split into sequences. A keyed
Feistel permutation assigns each sequence a slot, so shuffling needs no global sort or lookup table.
Each range of slots is one partition, which a single task streams into a shard (see
:mod:`logspike.llm.token_shards`).
"""

import base64
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    shiftright,
    size,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logspike.llm import token_shards
from logspike.llm.columns import sanitize_text
from logspike.llm.feistel import permute
from logspike.llm.token_shards import Layout, write_file_atomically, shard_name
from logspike.llm.totals import block_offsets
from logspike.operators.ordered import preceding_rows_window
from logspike.sources.files import create_empty_df, resolve_hadoop_path
from logspike.workspace import materialize, write_scratch

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched at most 100,000 characters at a
# time, because a run of a million overflows the regex engine's stack.
BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"

# The token stream is split into 2 ** _BLOCK_BITS blocks, whose offsets are broadcast.
_BLOCK_BITS = 14
_SHARDS_SCHEMA = "shard int, file string, first_slot long, n_sequences long, n_bytes long, sha256 string"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TrainingOrder:
    """Metadata for the output of :func:`write_training_order`.

    ``shards`` lists each file with its ``first_slot``, size and ``sha256``.
    ``documents`` lists each ``doc_id`` with its ``n_tokens``, the ``slots`` of the sequences it
    spans, and its starting ``offset`` in the first of those sequences.
    """

    layout: Layout
    shards: DataFrame
    documents: DataFrame


def write_training_order(
    docs: DataFrame,
    output_dir: str,
    ranks_path: str | Path,
    *,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 3,
    pattern: str = BYTE_BPE_PATTERN,
) -> TrainingOrder:
    """Tokenize each ``text`` using a tiktoken rank file and write shards to a new ``output_dir``.

    Each document is followed by an EOS token, whose ID is the vocabulary's highest ID plus one.
    Shards are written in ``waves`` batches, so executor disks only need to hold one batch of tokens
    at a time. The output bytes depend on the input rows and ``key``, but not on ``waves``,
    partitioning or row order.

    Null or empty text produces only an EOS token, and long text spans as many sequences as needed.
    Duplicate rows are all written, and a null ``doc_id`` is treated like any other ID. Empty input
    produces a manifest with no shards. Other columns are not read.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    eos_id = max(ranks.values()) + 1
    dtype = np.dtype("<u2" if eos_id < 1 << 16 else "<u4")
    output_dir = _qualify_path(spark, output_dir)
    token_shards.create_folder(output_dir)

    with _eager_shuffle_cleanup(spark):
        encoded = _with_token_offsets(
            _encode(docs, ranks, pattern, np.array(eos_id, dtype))
        )
        total_tokens = encoded.agg(zeroifnull(F.sum("n_tokens"))).first()[0]
        layout = Layout(
            total_tokens, sequence_length, sequences_per_shard, dtype.str, eos_id, key
        )
        docs_with_slots = _with_slots(encoded, layout)
        bounds = sorted({layout.shards * wave // waves for wave in range(waves + 1)})
        shard_dfs = [
            _write_shards(docs_with_slots, layout, output_dir, range(*pair))
            for pair in pairwise(bounds)
        ]
    token_shards.write_layout(output_dir, layout)

    shards = reduce(
        DataFrame.union,
        shard_dfs,
        create_empty_df(spark, StructType.fromDDL(_SHARDS_SCHEMA)),
    )
    return TrainingOrder(
        layout, shards, docs_with_slots.select("doc_id", "n_tokens", "slots", "offset")
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``.

    A path without a scheme resolves to Spark's default file system, not an executor's local disk.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str, eos: np.ndarray
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``n_tokens`` and ``ids`` in their on-disk format."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for texts in batches:
            token_ids = (
                encoding.encode_to_numpy(text.as_py()).astype(eos.dtype)
                for text in texts
            )
            yield pa.array(
                (ids.tobytes() + eos.tobytes() for ids in token_ids), pa.binary()
            )

    encoded = docs.select("doc_id", encode(sanitize_text("text")).alias("ids"))
    return encoded.withColumn("n_tokens", (F.length("ids") / eos.itemsize).cast("long"))


def _with_token_offsets(encoded: DataFrame) -> DataFrame:
    """Add ``start``, each document's global token offset when documents are ordered by hash."""
    spark = encoded.sparkSession
    local_offset = F.sum("n_tokens").over(
        preceding_rows_window(["block"], ["lot", "doc_id"])
    )
    block_df = (
        encoded.withColumn("lot", xxhash64("doc_id", "ids"))
        .withColumn("block", shiftright("lot", 64 - _BLOCK_BITS))
        .select(
            "doc_id",
            "ids",
            "n_tokens",
            "block",
            zeroifnull(local_offset).alias("start"),
        )
    )
    scratch_path = write_scratch(spark, block_df.write.option("compression", "zstd"))
    staged = spark.read.schema(block_df.schema).parquet(scratch_path)
    offsets = materialize(block_offsets(staged, {"before": col("n_tokens")}))
    joined = staged.join(broadcast(offsets), "block")
    return joined.withColumn("start", col("before") + col("start"))


def _with_slots(encoded: DataFrame, layout: Layout) -> DataFrame:
    """Add the ``slots`` of each document's sequences and its ``offset`` in the first sequence."""

    @arrow_udf("array<long>")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        permuted = permute(sequence_ids.values.to_numpy(), layout.sequences, layout.key)
        return pa.ListArray.from_arrays(sequence_ids.offsets, permuted)

    length = layout.sequence_length
    sequence_ids = expr(
        f"sequence(start div {length}, (start + n_tokens - 1) div {length})"
    )
    return encoded.withColumns(
        {"slots": assign_slots(sequence_ids), "offset": col("start") % length}
    )


def _write_shards(
    docs_with_slots: DataFrame, layout: Layout, output_dir: str, shard_ids: range
) -> DataFrame:
    """Repartition document fragments by shard, write the given shards and return their metadata."""
    shard_size = layout.sequences_per_shard
    bytes_per_token = np.dtype(layout.dtype).itemsize
    padding = np.full(
        -layout.tokens % layout.sequence_length, layout.end_id, layout.dtype
    )

    byte_offset = col("number") * layout.stride - col("offset") * bytes_per_token
    fragment = substring(
        "ids",
        (greatest(byte_offset, lit(0)) + 1).cast("int"),
        (least(byte_offset, lit(0)) + layout.stride).cast("int"),
    )
    is_last_fragment = (col("start") + col("n_tokens") == layout.tokens) & (
        col("number") == size("slots") - 1
    )
    padded = when(is_last_fragment, concat(fragment, lit(padding.tobytes()))).otherwise(
        fragment
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["ids"])
        )
        for shard, fragments in groupby(rows, itemgetter(0)):
            filename = shard_name(shard)
            chunks = (ids.as_py() for _, ids in fragments)
            n_bytes, digest = write_file_atomically(output_dir, filename, chunks)
            entry = (
                np.int32(shard),
                filename,
                shard * shard_size,
                n_bytes // layout.stride,
                n_bytes,
                digest,
            )
            yield pa.record_batch([[value] for value in entry], names=schema.names)

    schema = StructType.fromDDL(_SHARDS_SCHEMA)
    return materialize(
        docs_with_slots.select("*", posexplode_outer("slots").alias("number", "slot"))
        .withColumn("shard", expr(f"int(slot div {shard_size})"))
        .filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        .select("shard", "slot", "start", padded.alias("ids"))
        .repartitionById(len(shard_ids), col("shard") - shard_ids[0])
        .sortWithinPartitions("slot", "start")
        .mapInArrow(write_partition, schema)
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each job's shuffle files as soon as the job ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
