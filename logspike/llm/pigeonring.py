"""Hamming distance search over 64-bit fingerprints using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, 2018). This is used in two ways:

- Candidate generation: a chain starts with segments that must match exactly, followed by segments
  of which at most one may differ. Each choice of start and excluded segment is a *probe*, and the
  remaining prefix segments form the bucket key. A distance of 3 gives 24 probes with 32-bit keys.
- Filtering: within a bucket, longer chains prune candidates before the full distance is computed.

Buckets too large for one task are split rather than truncated, by applying the same principle to
the bits that vary among their members. Each split halves the number of varying bits.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    size,
    sort_array,
)

from logspike.operators.joins import broadcast_if_small
from logspike.workspace import materialize

_BITS = 64
_BUCKET_KEYS = ["probe", "key"]


@dataclass(frozen=True)
class Probe:
    """A bucket key bitmask, with ``chains`` of (bitmask, distance threshold) for pruning."""

    key_bits: int = 0
    chains: tuple[tuple[int, int], ...] = ()

    def refinements(self, max_distance: int) -> list["Probe"]:
        """Return probes with longer keys that cover every near pair in this probe's buckets."""
        free_bits = [1 << bit for bit in range(_BITS) if not self.key_bits >> bit & 1]
        num_segments = min(2 * max_distance + 2, len(free_bits))
        boundaries = (
            len(free_bits) * i // num_segments for i in range(num_segments + 1)
        )
        ring = [sum(free_bits[start:end]) for start, end in pairwise(boundaries)]
        thresholds = [
            length * max_distance // num_segments for length in range(1, num_segments)
        ]
        probes = []
        for start in range(num_segments):
            segments = ring[start:] + ring[:start]
            prefix_mask = sum(
                mask for mask, threshold in zip(segments, thresholds) if threshold <= 1
            )
            wildcard_masks = [
                mask for mask, threshold in zip(segments, thresholds) if threshold == 1
            ]
            longest_chains = dict(zip(thresholds, accumulate(segments)))
            chains = tuple(
                (mask, threshold)
                for threshold, mask in longest_chains.items()
                if threshold
            )
            probes += [
                Probe(self.key_bits + prefix_mask - mask, chains)
                for mask in wildcard_masks or [0]
            ]
        return probes


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return edges (``src``, ``dst``) between ``fingerprint`` values (distinct, non-null longs).

    Each edge has a Hamming distance of at most ``max_distance``, and any two fingerprints within
    that distance are connected by a path. ``max_bucket`` only limits what a task compares at once.
    """
    if max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError("need max_distance >= 0 and max_bucket >= 2**max_distance")
    edges_df = (
        fingerprints.select("fingerprint", "fingerprint").toDF("src", "dst").limit(0)
    )
    members_df = fingerprints.select("fingerprint", lit(0).alias("parent"))
    parents = [Probe()]
    while parents and max_distance:
        keyed_df, probes = _rekey(members_df, parents, max_distance)
        keyed_df, members_df, parents = _split_by_bucket_size(keyed_df, max_bucket)
        edges_df = edges_df.union(_build_bucket_edges(keyed_df, probes, max_distance))
    return edges_df


def _split_by_bucket_size(
    keyed_df: DataFrame, max_bucket: int
) -> tuple[DataFrame, DataFrame, list[Probe]]:
    """Return small-bucket rows, oversized-bucket rows with a ``parent`` index, and parent probes.

    Each parent's key mask holds the bits that are constant within each of its oversized buckets.
    """
    common_bits = bitwise_not(bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")))
    buckets_df = keyed_df.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("size"), common_bits.alias("agreed")
    )
    oversized_df = materialize(buckets_df.filter(col("size") > max_bucket))
    # Safe to collect: at most one row per probe, and the parameters bound the number of probes.
    probe_stats = (
        oversized_df.groupBy("probe").agg(F.count("*"), bit_and("agreed")).collect()
    )
    if not probe_stats:
        return keyed_df, keyed_df.limit(0), []
    oversized_df = broadcast_if_small(
        oversized_df, sum(count for _, count, _ in probe_stats)
    )
    masks = sorted({mask for _, _, mask in probe_stats})
    parent_ids_json = json.dumps(
        {probe_id: masks.index(mask) for probe_id, _, mask in probe_stats}
    )
    parent_id = from_json(lit(parent_ids_json), "map<string, int>")[
        col("probe").cast("string")
    ]
    members_df = keyed_df.join(oversized_df, _BUCKET_KEYS, "semi").select(
        "fingerprint", parent_id.alias("parent")
    )
    parents = [Probe(mask % 2**_BITS) for mask in masks]
    return (
        keyed_df.join(oversized_df, _BUCKET_KEYS, "anti"),
        materialize(members_df.distinct()),
        parents,
    )


def _rekey(
    members_df: DataFrame, parents: Sequence[Probe], max_distance: int
) -> tuple[DataFrame, list[Probe]]:
    """Key each fingerprint by every refinement of its parent probe; return the rows and probes."""
    probes: list[Probe] = []
    children_by_parent: list[list[dict]] = [[] for _ in parents]
    for children, parent in zip(children_by_parent, parents):
        for probe in parent.refinements(max_distance):
            signed_mask = np.uint64(probe.key_bits).view(np.int64).item()
            children.append({"probe": len(probes), "bits": signed_mask})
            probes.append(probe)
    probe_lookup = from_json(
        lit(json.dumps(children_by_parent)),
        "array<array<struct<probe: int, bits: long>>>",
    )
    exploded_df = members_df.select("fingerprint", inline(probe_lookup[col("parent")]))
    bucket_key = col("fingerprint").bitwiseAND(col("bits"))
    return exploded_df.select("fingerprint", "probe", bucket_key.alias("key")), probes


def _build_bucket_edges(
    keyed_df: DataFrame, probes: Sequence[Probe], max_distance: int
) -> DataFrame:
    """Build a spanning forest of each bucket's near pairs, emitting fewer edges than members."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [np.empty((0, 2), np.int64)]
            for probe_id, bucket in zip(batch["probe"].to_pylist(), batch["members"]):
                members = bucket.values.to_numpy()
                pairs = _find_near_pairs(
                    members.view(np.uint64), probes[probe_id], max_distance
                )
                forests.append(members[_spanning_forest(pairs, len(members))])
            yield pa.record_batch(list(np.concatenate(forests).T), names=["src", "dst"])

    buckets_df = keyed_df.groupBy(*_BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.filter(size("members") > 1)
    sorted_df = candidates_df.select("probe", sort_array("members").alias("members"))
    return sorted_df.mapInArrow(generate_edges, "src long, dst long")


def _find_near_pairs(
    members: np.ndarray, probe: Probe, max_distance: int
) -> np.ndarray:
    """Return index pairs that pass every chain threshold and the full Hamming distance check."""
    pairs = np.argwhere(np.tri(len(members), k=-1, dtype=bool))
    diff_bits = members[pairs[:, 0]] ^ members[pairs[:, 1]]
    for mask, threshold in (*probe.chains, (2**_BITS - 1, max_distance)):
        within_threshold = np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
        pairs = pairs[within_threshold]
        diff_bits = diff_bits[within_threshold]
    return pairs


def _spanning_forest(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    is_tree_edge = np.zeros(len(pairs), bool)
    for index, pair in enumerate(pairs.tolist()):
        src_root, dst_root = map(find_root, pair)
        parents[src_root], is_tree_edge[index] = dst_root, src_root != dst_root
    return pairs[is_tree_edge]
