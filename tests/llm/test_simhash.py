"""Tests for SimHash and pigeonring filtering against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from logspike.llm.pigeonring import Probe, find_near_duplicate_edges
from logspike.llm.simhash import SimHash, as_hex
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    records,
    split_words,
)

NEAR_DUPLICATES = [
    (n, generate_text(n % 3, 300) + f" Edit{n}" + " again" * (n % 5), "", "", 0)
    for n in range(100, 160)
]


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_clusters(fingerprints, max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    return reference_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def passes(probe: Probe, differences: np.ndarray) -> np.ndarray:
    constraints = [(probe.key_bits, 0), *probe.chains]
    satisfied = [
        np.bitwise_count(differences & np.uint64(mask)) <= max_bits
        for mask, max_bits in constraints
    ]
    return np.all(satisfied, axis=0)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_probes_have_no_false_negatives_at_any_depth(distance):
    parent = Probe()
    while (
        len(free_bits := [1 << b for b in range(64) if not parent.key_bits >> b & 1])
        > distance
    ):
        differences = [
            sum(bits)
            for n in range(1, distance + 1)
            for bits in combinations(free_bits, n)
        ]
        probes = parent.refinements(distance)
        assert np.any(
            [passes(probe, np.array(differences, np.uint64)) for probe in probes],
            axis=0,
        ).all()
        assert all(
            probe.key_bits.bit_count() > parent.key_bits.bit_count() for probe in probes
        )
        parent = probes[-1]


def test_chains_prune_most_random_bucket_collisions():
    probes = Probe().refinements(3)
    assert [probe.key_bits.bit_count() for probe in probes] == [32] * 24
    differences = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    assert (
        passes(probes[0], differences & ~np.uint64(probes[0].key_bits)).mean() < 0.001
    )


@pytest.mark.parametrize(
    "distance, max_bucket", [(3, 512), (3, 8), (1, 4), (5, 64), (0, 1)]
)
def test_edges_match_brute_force_clusters_despite_bucket_skew(
    spark, distance, max_bucket
):
    rng, fingerprints = Random(distance), set()
    for num_bits, num_members in ((10, 400), (30, 150), (64, 150)):
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), num_bits)
        bit_flips = (
            rng.sample(variable_bits, rng.randrange(7)) for _ in range(num_members)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, distance, max_bucket).distinct()
    )
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_hamming_clusters(
        fingerprints, distance
    )


def test_groups_match_reference_for_edge_case_rows_and_near_duplicates(spark):
    rows = (
        corpus.EDGE_CASE_ROWS
        + NEAR_DUPLICATES
        + [(200 + n, generate_text(7), "", "", 0) for n in range(40)]
    )
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    clusters = reference_hamming_clusters({value for _, value in fingerprints}, 3)
    expected = []
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in clusters[value] and other_id is not None
        ]
        expected.append((doc_id, f"{value:016x}", min(member_ids, default=None)))
    groups_df = SimHash().groups(make_df(spark, rows, DOCUMENTS_SCHEMA))
    actual = collect_sorted_rows(
        groups_df.withColumn("fingerprint", as_hex("fingerprint"))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(map(len, clusters.values())) > 3


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_edge_case_documents(
        spark, "row", "first", "fingerprint", "position", "original"
    )
    deduplicated = records(SimHash().deduplicate(docs))
    expected_ids = [1, 3, 3, None, -7, 10, 11, 2**63 - 1, 12]
    assert sorted((row["doc_id"] for row in deduplicated), key=repr) == sorted(
        expected_ids, key=repr
    )
    assert all(list(row.values())[5:] == ["mine"] * 6 for row in deduplicated)


def test_deduplicate_shuffles_text_column_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = corpus.get_executed_plan(
        SimHash().deduplicate(make_edge_case_documents(spark))
    )
    plan_above_scan, _, scan = plan.partition("Scan")
    assert "text#" in scan.splitlines()[0] and plan_above_scan.count("Exchange") == 1


def test_deduplicate_handles_empty_input(spark):
    assert SimHash().deduplicate(make_edge_case_documents(spark).limit(0)).isEmpty()
