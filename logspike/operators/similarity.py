"""An exact Jaccard similarity join that avoids an all-pairs blowup on frequent items.

A self-join on item is quadratic in the item's frequency, and a site-wide window or a bot is shared
by all companies. Candidates therefore come from two strategies, which together miss no pair.

1. *Lookups.* Sets are matched on their infrequent items. A pair is a candidate if that overlap,
   plus all the frequent items it might share, meets the threshold. When the number of sets grows
   but the number of items does not, as with windows, co-occurrences far outnumber input rows. They
   are then counted within tasks instead of being shuffled, and the same tasks verify the pairs
   they find (see :mod:`logspike.operators.tiles`).
2. *Signatures.* Any other pair must qualify on frequent items alone. With these sorted by
   ascending frequency, the pair's first two shared items form a signature, and their positions
   bound its overlap (Xiao et al., 2008). Sets with the same signature, size and bound form an
   equivalence class. Classes are compared, and only those that pass are expanded into pairs.

A set so large that signatures would cost more than lookups uses lookups for its frequent items too
(Deng, Tao and Li, 2018). Every join on a potentially skewed key is salted. Candidates are verified
against their full sets, so every item counts.

No exact filter can prune sets whose random overlap is just below the threshold. When many frequent
items each occur in a large random fraction of the sets, many candidates fail verification.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from logspike.operators.joins import skew_join_summary
from logspike.operators.tiles import choose_band_count, find_tiled_pairs
from logspike.workspace import materialize

# An item is frequent if it occurs in more than SMALL_CROWD sets. Once the mean item frequency
# exceeds _FREQUENT_ITEM_THRESHOLD, the cutoff scales with it, so typical items are never frequent.
SMALL_CROWD = 64
_FREQUENT_ITEM_THRESHOLD = 8

_BLOCK_ROWS = 512
_CLASS_SALT_BUCKETS = 64
_PAIR_COLUMNS = ["owner_a", "owner_b", "size_a", "size_b"]


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_groups: int, min_size: int = 1
) -> DataFrame:
    """Return every pair of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has one row per ``owner`` and ``item``. Each item belongs to one ``group``, which
    may be the item itself. A pair must share items from at least ``min_groups`` groups, and both
    sets must have at least ``min_size`` items.

    Returns ``owner_a`` < ``owner_b``, ``size_a``, ``size_b``, ``shared_items``,
    ``shared_groups`` and ``similarity``.
    """
    entries = get_shared_item_entries(members, min_size)
    overlap = col("shared_items")
    return (
        _compute_overlaps(entries, threshold, min_groups)
        .filter(
            (col("shared_groups") >= min_groups)
            & _meets_jaccard_threshold(overlap, threshold)
        )
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
    )


def get_shared_item_entries(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Return the rows whose item occurs in multiple sets, with item and set statistics.

    ``crowd`` is the item's frequency and ``is_crowded`` flags frequent items. Each row also has its
    set's ``size``, frequent item count (``crowded``) and whether it uses signatures (``signs``).
    """
    members = materialize(members)
    item_counts = members.groupBy("item").agg(count("*").alias("crowd"))
    mean_frequency = item_counts.agg(zeroifnull(avg("crowd"))).first()[0]
    is_frequent = col("crowd") > SMALL_CROWD * max(
        1, mean_frequency / _FREQUENT_ITEM_THRESHOLD
    )
    entries = skew_join_summary(members, item_counts, "item").withColumn(
        "is_crowded", is_frequent
    )
    num_frequent = count_if(is_frequent)
    lookup_cost = F.sum(when(is_frequent, col("crowd")))
    set_stats = entries.groupBy("owner").agg(
        count("*").alias("size"),
        num_frequent.alias("crowded"),
        (num_frequent**2 / 2 <= zeroifnull(lookup_cost)).alias("signs"),
    )
    eligible_sets = set_stats.filter(col("size") >= min_size)
    return materialize(
        skew_join_summary(entries.filter(col("crowd") > 1), eligible_sets, "owner")
    )


def generate_candidate_pairs(
    entries: DataFrame, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Return the owners and sizes of candidate pairs, given :func:`get_shared_item_entries`."""
    by_signature = _find_candidates_by_signature(entries, threshold, min_groups)
    return (
        _find_candidates_by_lookup(entries, threshold, min_groups)
        .union(by_signature)
        .distinct()
    )


def _compute_overlaps(
    entries: DataFrame, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Return one row per candidate pair, with its ``shared_items`` and ``shared_groups``."""
    if num_bands := _choose_tile_band_count(entries):
        by_signature = _count_shared_items(
            _find_candidates_by_signature(entries, threshold, min_groups).distinct(),
            entries,
        )
        # Avoid duplicates: tiling already emits the pairs that share an infrequent item.
        frequent_only = by_signature.filter("all_crowded").drop("all_crowded")
        return _find_pairs_by_tiling(
            entries, num_bands, threshold, min_groups
        ).unionByName(frequent_only)
    return _count_shared_items(
        generate_candidate_pairs(entries, threshold, min_groups), entries
    ).drop("all_crowded")


def _is_probe_item() -> Column:
    """Return whether a set uses this item to probe for other sets that contain it."""
    return ~col("is_crowded") | ~col("signs")


def _meets_jaccard_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Return whether sets of ``size_a`` and ``size_b`` meet the threshold with this overlap."""
    union_size = col("size_a") + col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _salt_bucket(hash_col: str, count_col: str) -> Column:
    """Hash ``hash_col`` into a salt bucket (``block``) for a key with ``count_col`` rows."""
    return pmod(xxhash64(hash_col), ceil(col(count_col) / _BLOCK_ROWS)).alias("block")


def _explode_salt_buckets(count_col: str) -> Column:
    """Replicate a row across all salt buckets (``block``) of a key with ``count_col`` rows."""
    return explode(sequence(lit(0), ceil(col(count_col) / _BLOCK_ROWS) - 1)).alias(
        "block"
    )


def _find_candidates_by_lookup(
    entries: DataFrame, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Find candidate pairs that share an infrequent item or include a set without signatures."""
    if num_bands := _choose_tile_band_count(entries):
        return _find_pairs_by_tiling(entries, num_bands, threshold, min_groups).select(
            _PAIR_COLUMNS
        )
    return _joined_pairs(entries, threshold, min_groups)


def _choose_tile_band_count(entries: DataFrame) -> int | None:
    """Return the band count if tiling would shuffle fewer rows than a join, otherwise None."""
    join_size = zeroifnull(F.sum(when(_is_probe_item(), (col("crowd") - 1) / 2)))
    num_entries, num_matches = entries.agg(count("*"), join_size).first()
    num_bands = choose_band_count(num_entries)
    return num_bands if num_matches > num_entries * num_bands else None


def _find_pairs_by_tiling(
    entries: DataFrame, num_bands: int, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Run the lookups in tiles, which also computes each pair's exact overlap."""
    num_unprobed = when(col("signs"), col("crowded")).otherwise(0)
    flagged = entries.withColumns(
        {"searches": _is_probe_item(), "unseen": num_unprobed}
    )
    return find_tiled_pairs(flagged, num_bands, threshold, min_groups)


def _joined_pairs(
    entries: DataFrame, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Run the lookups as a salted self-join, which shuffles up to one row per co-occurrence."""
    probes = entries.filter(_is_probe_item()).select(
        "*", _explode_salt_buckets("crowd")
    )
    salted = entries.select("*", _salt_bucket("owner", "crowd")).hint("shuffle_merge")
    in_order = col("a.owner") < col("b.owner")
    dedup_condition = in_order | (col("b.is_crowded") & col("b.signs"))
    pair_cols = [
        when(in_order, col(f"{side}.{name}"))
        .otherwise(col(f"{other}.{name}"))
        .alias(f"{name}_{side}")
        for name in ("owner", "size")
        for side, other in ("ab", "ba")
    ]
    num_unprobed = when(
        col("a.signs") & col("b.signs"), least("a.crowded", "b.crowded")
    )
    return (
        probes.alias("a")
        .join(salted.alias("b"), ["item", "block"])
        .filter(dedup_condition)
        .select(*pair_cols, "a.group", zeroifnull(num_unprobed).alias("unseen"))
        .filter(_meets_jaccard_threshold(least("size_a", "size_b"), threshold))
        .groupBy(*_PAIR_COLUMNS, "unseen")
        .agg(
            count("*").alias("items"), (F.min("group") < F.max("group")).alias("spread")
        )
        .filter(_meets_jaccard_threshold(col("items") + col("unseen"), threshold))
        .filter(
            when(col("spread"), col("items")).otherwise(1) + col("unseen") >= min_groups
        )
        .select(_PAIR_COLUMNS)
    )


def _build_signatures(
    entries: DataFrame, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Hash the pairs of frequent items that could be a set's first matches with a similar set.

    The two items come from different groups, and ``reach`` is an upper bound on the overlap of sets
    that first match on them. A set uses signatures only if they are cheaper than lookups, so it has
    fewer than ``sqrt(2 * n)`` frequent items for ``n`` input rows.
    """
    descending = [desc("crowd"), desc("item")]
    set_window = Window.partitionBy("owner").orderBy(*descending)
    group_window = Window.partitionBy("owner", "group").orderBy(*descending)

    def meets_min_overlap(overlap_col: str) -> Column:
        return (
            col(overlap_col) * threshold.denominator
            >= col("size") * threshold.numerator
        )

    ranked = (
        entries.filter(col("is_crowded") & col("signs") & meets_min_overlap("crowded"))
        .withColumn("left_in_group", row_number().over(group_window))
        .withColumn("items_left", row_number().over(set_window))
        .withColumn("groups_left", count_if(col("left_in_group") == 1).over(set_window))
        .filter(col("groups_left") >= min_groups - 1)
    )
    prefixes = ranked.filter(
        meets_min_overlap("items_left") & (col("groups_left") >= min_groups)
    )
    b_follows_a = col("b.items_left") < col("a.items_left")
    max_overlap = least("a.items_left", col("a.left_in_group") + col("b.items_left"))

    def repartition_salted(df: DataFrame, salt: Column, alias: str) -> DataFrame:
        return df.select("*", salt).repartition("owner", "block").alias(alias)

    return (
        repartition_salted(prefixes, _salt_bucket("item", "crowded"), "a")
        .join(
            repartition_salted(ranked, _explode_salt_buckets("crowded"), "b"),
            ["owner", "block"],
        )
        .filter(b_follows_a & (col("a.group") != col("b.group")))
        .select(
            xxhash64("a.item", "b.item").alias("signature"),
            "owner",
            "a.size",
            max_overlap.alias("reach"),
            pmod(xxhash64("owner"), _CLASS_SALT_BUCKETS).alias("block"),
        )
        .filter(meets_min_overlap("reach"))
    )


def _find_candidates_by_signature(
    entries: DataFrame, threshold: Fraction, min_groups: int
) -> DataFrame:
    """Find candidate pairs that might qualify on frequent items alone."""
    if min_groups < 2:
        raise ValueError("the search relies on pairs sharing at least two groups")
    signatures = materialize(_build_signatures(entries, threshold, min_groups))

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in df.columns[1:]}
        )

    classes = signatures.groupBy("signature", "size", "reach").agg(
        collect_set("block").alias("blocks"),
        F.min("owner").alias("least"),
        F.max("owner").alias("greatest"),
    )
    pairs = (
        add_suffix(classes, "a")
        .join(add_suffix(classes, "b"), "signature")
        .filter(col("least_a") < col("greatest_b"))
        .filter(_meets_jaccard_threshold(least("reach_a", "reach_b"), threshold))
    )
    for side in "ab":
        join_keys = ["signature", f"size_{side}", f"reach_{side}", f"block_{side}"]
        exploded = pairs.withColumn(f"block_{side}", explode(f"blocks_{side}"))
        pairs = exploded.join(
            add_suffix(signatures, side).hint("shuffle_merge"), join_keys
        )
    return pairs.filter(col("owner_a") < col("owner_b")).select(_PAIR_COLUMNS)


def _count_shared_items(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each pair's shared items and groups by probing the larger set with the smaller.

    ``all_crowded`` is true if the pair shares only frequent items.
    """
    a_is_smaller = col("size_a") <= col("size_b")
    smaller = when(a_is_smaller, col("owner_a")).otherwise(col("owner_b"))
    larger = when(a_is_smaller, col("owner_b")).otherwise(col("owner_a"))
    items = entries.select(
        "owner", "item", "group", "is_crowded", _salt_bucket("item", "size")
    )
    return (
        candidates.withColumns({"owner": smaller, "size": least("size_a", "size_b")})
        .select("*", _explode_salt_buckets("size"))
        .join(items, ["owner", "block"])
        .withColumn("owner", larger)
        .join(entries, ["owner", "item"], "left_semi")
        .groupBy(_PAIR_COLUMNS)
        .agg(
            count("*").alias("shared_items"),
            count_distinct("group").alias("shared_groups"),
            every("is_crowded").alias("all_crowded"),
        )
    )
