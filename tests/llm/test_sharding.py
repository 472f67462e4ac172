"""Tests for lookup table balance and stability, and for shard assignment."""

from collections import Counter

import pytest
import xxhash
from pyspark.errors import AnalysisException

from logspike.llm import queries
from logspike.llm.sharding import assign_shards, build_lookup_table, shard_names
from tests.builders import sample_folder
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_documents, records


@pytest.mark.parametrize("shards, slots", [(1, 2), (7, 7), (5, 101), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(shard_names(shards), slots))
    assert len(slot_counts) == shards and slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_lookup_table_ignores_name_order_and_duplicates():
    assert build_lookup_table(["b", "a", "c", "a"], 101) == build_lookup_table(
        ["a", "b", "c"], 101
    )


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(20))
    after = build_lookup_table(shard_names(21))
    extra_moves = sum(
        old != new != shard_names(21)[-1] for old, new in zip(before, after)
    )
    assert extra_moves < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (1, 1), (3, 100), (8, 7), (3, 2_000_003)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(shards), slots)


def test_edge_case_rows_are_assigned_to_shards_by_key_hash(spark):
    names = shard_names(5)
    docs = make_edge_case_documents(spark, "shard", "Slot", "_place", "pos", "col")
    lookup_table = build_lookup_table(names, 101)
    rows = records(assign_shards(docs, names, slots=101))
    assert len(rows) == len(corpus.EDGE_CASE_ROWS)
    for row in rows:
        assert row["shard"] == lookup_table[row["slot"]]
        assert row["_place"] == row["pos"] == row["col"] == "mine"
        if row["doc_id"] is not None:
            digest = xxhash.xxh64_digest(
                row["doc_id"].to_bytes(8, "little", signed=True), 42
            )
            assert row["slot"] == int.from_bytes(digest, signed=True) % 101
    assert len({row["shard"] for row in rows if row["doc_id"] is None}) == 1
    assert assign_shards(docs.limit(0), names).isEmpty()


def test_shard_assignment_uses_broadcast_join(spark):
    plan = corpus.get_executed_plan(assign_shards(spark.range(9), ["a", "b"], key="id"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan and "RDD" not in plan


def test_written_shards_contain_all_documents_and_are_not_overwritten(spark, tmp_path):
    folder = sample_folder()
    output_path = tmp_path / "shards"
    docs = queries.read_table(spark, folder)
    sharded_df = queries.sharded_documents(spark, folder, str(output_path))
    assert collect_sorted_rows(sharded_df, *docs.columns) == collect_sorted_rows(docs)
    assert len(list(output_path.glob("shard=*"))) == 64
    with pytest.raises(AnalysisException, match="already exists"):
        queries.sharded_documents(spark, folder, str(output_path))
