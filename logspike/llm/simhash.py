"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Exact duplicates share a fingerprint and only distinct fingerprints are searched, so heavily
duplicated text adds no search cost. :mod:`logspike.llm.pigeonring` finds the near-duplicate edges.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnull,
    lower,
    lpad,
    struct,
    to_json,
    xxhash64,
)

from logspike.graphs.components import connected_components
from logspike.llm.columns import sanitize_text
from logspike.llm.pigeonring import find_near_duplicate_edges
from logspike.operators.joins import skew_join_summary
from logspike.operators.ordered import top_n_per_group
from logspike.workspace import materialize

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint_of(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    tokens = text.lower().split()
    shingle_size = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join,
        zip(*(islice(tokens, offset, None) for offset in range(shingle_size))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(seed))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


@dataclass(frozen=True)
class SimHash:
    """Group documents whose word-shingle fingerprints differ in at most ``max_distance`` bits.

    ``max_bucket`` limits how many fingerprints a task compares at once and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_bucket: int = 512

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the minimum id in the row's connected component, and is null only if all
        its ids are null. Null text is treated as empty and matched like any other text. Text is
        never truncated. Duplicate rows are preserved, and empty input gives empty output.
        Only the ``doc_id`` and ``text`` columns are read.
        """
        component_id = col("first.doc_id").alias("component_id")
        return self._with_first(docs).select("row.doc_id", "fingerprint", component_id)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum ``doc_id`` from each of the :meth:`groups`, unchanged.

        Ties between rows with the same id are broken by a content hash.
        """
        canonical_keys_df = (
            self._with_first(docs).filter(col("row") == col("first")).select("row")
        )
        # Cast to the exact type of the stored key so the join reuses the deduplication shuffle.
        join_key = _row_key().cast(canonical_keys_df.schema["row"].dataType)
        keyed_df = docs.select(
            struct("*").alias("original"), explode(array(join_key)).alias("row")
        )
        content_hash = xxhash64(to_json(col("original").dropFields("text")))
        deduplicated_df = top_n_per_group(keyed_df, ["row"], [content_hash], 1)
        return deduplicated_df.join(canonical_keys_df.distinct(), "row").select(
            "original.*"
        )

    def _with_first(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` key with its ``fingerprint`` and its group's minimum key, ``first``."""
        compute_fingerprint = partial(
            fingerprint_of, shingle_words=self.shingle_words, seed=self.seed
        )

        @arrow_udf("long")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                (compute_fingerprint(text.as_py()) for text in texts), pa.int64()
            )

        fingerprint = fingerprint_udf(sanitize_text("text").cast("binary")).alias(
            "fingerprint"
        )
        fingerprints_df = materialize(docs.select(_row_key().alias("row"), fingerprint))
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(F.min("row").alias("row"))
        )
        edges_df = find_near_duplicate_edges(
            distinct_df, self.max_distance, self.max_bucket
        )
        nodes_df = connected_components(
            distinct_df.withColumnRenamed("fingerprint", "node"), edges_df
        )
        nodes_df = materialize(
            nodes_df.select(col("node").alias("fingerprint"), "row", "component")
        )
        canonical_keys_df = nodes_df.groupBy("component").agg(
            F.min("row").alias("first")
        )
        lookup_df = skew_join_summary(nodes_df, canonical_keys_df, "component").select(
            "fingerprint", "first"
        )
        return fingerprints_df.join(lookup_df, "fingerprint")


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, with a hash to distinguish texts sharing an id."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text")
    )
