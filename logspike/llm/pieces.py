"""SentencePiece encoding and decoding, with byte offsets for each token.

Token ids and decoded text match the sentencepiece library. The model is broadcast, and documents
are encoded within their input partitions in batches of about 1 MB.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from logspike.llm.columns import sanitize_text
from logspike.llm.piece_model import PieceModel

_BATCH_BYTES = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    *,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text``, adding token ``ids`` and their UTF-8 byte offsets ``starts`` and ``ends``.

    Spans are contiguous. Tokens with no source text, such as BOS and EOS, have empty spans. If one
    character produces several tokens, its span is assigned to the last one.
    ``round_trip`` also adds ``decoded`` in the same pass, matching :func:`decode_pieces`.

    Null text is treated as empty and yields only the requested BOS and EOS ids. Text is never
    truncated. Duplicate rows get identical results, and empty input gives empty output. Other
    columns are preserved, including nulls, unless their names collide with an output column.
    """
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    bos_ids = [processor.bos_id()] * add_start
    eos_ids = [processor.eos_id()] * add_end
    if -1 in bos_ids + eos_ids:
        raise ValueError("the model lacks the start or end id that was asked for")
    model_bc = docs.sparkSession.sparkContext.broadcast(model_proto)
    added_schema = StructType.fromDDL(
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * round_trip
    )

    def encode_with_offsets(
        model: PieceModel, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = model.encode(text)
        offsets = _concat_int32([0] * add_start, offsets, [offsets[-1]] * add_end)
        ends = _concat_int32([0] * add_start, offsets[1 + add_start :])
        return _concat_int32(bos_ids, ids, eos_ids), offsets[:-1], ends

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_bc.value)
        decoder = SentencePieceProcessor(model_proto=model_bc.value)
        for batch in batches:
            for chunk in _split_batch(batch, "source"):
                ids, starts, ends = zip(
                    *(
                        encode_with_offsets(model, text.as_py())
                        for text in chunk["source"]
                    )
                )
                columns = [
                    pa.array(values, pa.list_(pa.int32()))
                    for values in (ids, starts, ends)
                ]
                if round_trip:
                    columns.append(
                        pa.array(
                            [_decode(decoder, token_ids.tolist()) for token_ids in ids]
                        )
                    )
                yield pa.record_batch(
                    [chunk["others"], *columns], ["others", *added_schema.names]
                )

    input_df = docs.drop(*added_schema.names).select(
        struct("*").alias("others"),
        sanitize_text("text").cast("binary").alias("source"),
    )
    encoded_df = input_df.mapInArrow(
        encode_batches, StructType([input_df.schema["others"], *added_schema])
    )
    return encoded_df.select("others.*", *added_schema.names)


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, replacing any existing column of that name.

    An empty array decodes to an empty string. A null array, null id or unknown id gives null.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model_bc.value)
        vocab_ids = set(range(decoder.vocab_size()))

        def decode_if_valid(ids: list[int | None] | None) -> str | None:
            return (
                _decode(decoder, ids)
                if ids is not None and vocab_ids.issuperset(ids)
                else None
            )

        for batch in batches:
            yield pa.array((decode_if_valid(ids.as_py()) for ids in batch), pa.string())

    return df.withColumn("decoded", decode_batches("ids"))


def _decode(decoder: SentencePieceProcessor, ids: list[int]) -> str:
    return decoder.decode(ids) if ids else ""


def _concat_int32(*parts: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate(parts, dtype=np.int32, casting="unsafe")


def _split_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices with about 1 MB in ``column``, since ids and offsets take far more memory."""
    chunk_ids = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _BATCH_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
