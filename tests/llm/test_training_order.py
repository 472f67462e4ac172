"""Tests for the Feistel permutation and the document round trip through token shards."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logspike.llm import queries
from logspike.llm.feistel import permute
from logspike.llm.token_shards import write_file_atomically, read_layout, read_sequences
from logspike.llm.training_order import write_training_order
from tests.llm import corpus
from tests.llm.corpus import documents, make_edge_case_documents, records

SHARD_OPTIONS = {"sequence_length": 50, "sequences_per_shard": 700}


def write(docs_df, output_dir, **options):
    tokenizer_path = queries.get_tokenizer_path(queries.BYTE_RANKS)
    return write_training_order(
        docs_df,
        str(output_dir),
        tokenizer_path,
        **{"key": "a", **SHARD_OPTIONS, **options},
    )


def read_folder_contents(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "é 100%"
    return output_dir, write(
        make_edge_case_documents(spark, "ids", "slots", "start", "block"), output_dir
    )


@given(size=st.integers(0, 3000), key=st.text())
def test_permutation_is_invertible_for_any_key_and_size(size, key):
    slots = permute(np.arange(size), size, key)
    assert sorted(slots) == list(range(size))
    assert list(permute(slots, size, key, inverse=True)) == list(range(size))


def test_permutation_decorrelates_adjacent_indexes_without_lookup_table():
    indexes, size = np.arange(20_000), 10**15
    positions_a, positions_b = (permute(indexes, size, key) / size for key in "ab")
    assert 0 <= positions_a.min() < 0.001 and 0.999 < positions_a.max() < 1
    correlations = np.corrcoef(
        [indexes, positions_a, np.roll(positions_a, 1), positions_b]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, "a")


def test_edge_case_documents_round_trip_through_shards(written):
    output_dir, order = written
    vocab_entries = map(
        bytes.split,
        queries.get_tokenizer_path(queries.BYTE_RANKS).read_bytes().splitlines(),
    )
    tokens_by_id = {int(rank): base64.b64decode(token) for token, rank in vocab_entries}
    sequences = np.array(list(read_sequences(str(output_dir))))
    decoded_docs = []
    for row in (rows := records(order.documents)):
        *token_ids, end_id = (
            sequences[row["slots"]].ravel()[row["offset"] :][: row["n_tokens"]].tolist()
        )
        assert end_id == order.layout.end_id
        decoded_docs.append(
            (row["doc_id"], b"".join(map(tokens_by_id.get, token_ids)).decode())
        )
    assert Counter(decoded_docs) == Counter(
        (row[0], row[1] or "") for row in corpus.EDGE_CASE_ROWS
    )

    token_stream = sequences[
        permute(np.arange(len(sequences)), len(sequences), "a")
    ].ravel()
    tokenized_docs = np.split(
        token_stream, np.flatnonzero(token_stream == order.layout.end_id) + 1
    )[: len(rows)]
    assert sorted(map(len, tokenized_docs)) == sorted(row["n_tokens"] for row in rows)
    assert set(token_stream[order.layout.tokens - 1 :]) == {order.layout.end_id}


def test_shards_have_fixed_size_and_match_manifest(written):
    output_dir, order = written
    *full_shards, last_shard = shards = records(order.shards.orderBy("shard"))
    assert read_layout(str(output_dir)) == order.layout and len(full_shards) > 2
    assert {shard["n_bytes"] for shard in full_shards} == {700 * 50 * 2}
    assert (
        last_shard["first_slot"] + last_shard["n_sequences"] == order.layout.sequences
    )
    for shard in shards:
        assert (
            hashlib.sha256((output_dir / shard["file"]).read_bytes()).hexdigest()
            == shard["sha256"]
        )


@pytest.mark.parametrize("slot", [1, 699, 700, 1500, 10**9])
def test_read_sequences_resumes_from_any_slot(written, slot):
    output_dir = str(written[0])
    all_sequences = [sequence.tolist() for sequence in read_sequences(output_dir)]
    assert [
        sequence.tolist() for sequence in read_sequences(output_dir, slot)
    ] == all_sequences[slot:]


def test_output_is_byte_identical_across_partition_and_wave_counts(
    spark, written, tmp_path
):
    write(make_edge_case_documents(spark).repartition(3), tmp_path, waves=1)
    assert read_folder_contents(tmp_path) == read_folder_contents(written[0])


def test_tokenizes_very_long_whitespace_run(spark, tmp_path):
    docs_df = documents(spark, [" " * 1_200_000 + "end"])
    assert write(docs_df, tmp_path, sequence_length=4096).layout.tokens == 1_200_001


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    order = write(make_edge_case_documents(spark).limit(0), tmp_path)
    assert order.shards.isEmpty() and order.documents.isEmpty()
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write(make_edge_case_documents(spark), tmp_path)


def test_failed_write_does_not_expose_partial_shard(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("the executor is gone")

    with pytest.raises(OSError):
        write_file_atomically(str(tmp_path), "shard.bin", yield_chunk_then_fail())
    assert not (tmp_path / "shard.bin").exists()
    write_file_atomically(str(tmp_path), "shard.bin", [b"half", b" and half"])
    assert (tmp_path / "shard.bin").read_bytes() == b"half and half"
