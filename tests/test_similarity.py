"""Tests comparing the set similarity join with a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations, count
from random import Random

import pytest

from logspike.operators import similarity, tiles
from logspike.operators.similarity import (
    generate_candidate_pairs,
    get_shared_item_entries,
    find_similar_sets,
)
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows


def make_sets_with_frequent_items(seed: int) -> dict[int, set[int]]:
    """Generate clusters of similar sets, most of which also contain a few high-frequency items."""
    rng = Random(seed)
    frequent_items = range(0, 24, 4)
    clusters = [rng.sample(range(400), rng.choice([2, 4, 12, 40])) for _ in range(25)]
    return {
        owner: {
            item
            for item in (*rng.choice(clusters), *frequent_items)
            if rng.random() < 0.6
        }
        | set(rng.sample(range(400), rng.choice([0, 1, 10])))
        for owner in range(-5, 195)
    }


def make_sets_with_site_wide_windows(
    num_companies: int, shared_windows: list[int]
) -> dict[int, set[int]]:
    """Generate each company's alert windows: a few five-window streaks plus ``shared_windows``."""
    rng = Random(num_companies)
    starts = (
        rng.sample(range(90 * 288), rng.choice([6, 8, 12]))
        for _ in range(num_companies)
    )
    streaks = (
        {start + offset for start in company_starts for offset in range(5)}
        for company_starts in starts
    )
    return {
        owner: windows | set(shared_windows) for owner, windows in enumerate(streaks)
    }


def make_sets_with_shared_bots(num_companies: int) -> dict[int, set[int]]:
    rng = Random(num_companies)
    client_samples = (
        rng.sample(range(4 * num_companies), rng.choice([6, 8, 9])) for _ in count()
    )
    return {
        owner: {-1, -2, -3, -4, *next(client_samples)} for owner in range(num_companies)
    }


def make_members_df(spark, sets: dict[int, set[int]], group_width: int):
    rows = [
        (owner, item, item // group_width)
        for owner, items in sets.items()
        for item in items
    ]
    return make_df(spark, rows, "owner long, item long, group long")


def expected_similar_pairs(
    sets, threshold, group_width, min_groups, min_size=1
) -> list[tuple]:
    expected = []
    for (a, left), (b, right) in combinations(sets.items(), 2):
        overlap = len(intersection := left & right)
        union_size = len(left) + len(right) - overlap
        if overlap * threshold.denominator >= union_size * threshold.numerator:
            num_groups = len({item // group_width for item in intersection})
            if num_groups >= min_groups and min(len(left), len(right)) >= min_size:
                expected.append(
                    (
                        a,
                        b,
                        len(left),
                        len(right),
                        overlap,
                        num_groups,
                        overlap / union_size,
                    )
                )
    return expected


@pytest.mark.parametrize(
    "threshold, group_width, min_groups, min_size",
    [(Fraction(3, 10), 1, 3, 5), (Fraction(1, 20), 4, 3, 1), (Fraction(1, 2), 8, 2, 1)],
)
def test_finds_all_similar_pairs(spark, threshold, group_width, min_groups, min_size):
    sets = make_sets_with_frequent_items(seed=group_width)
    expected = expected_similar_pairs(
        sets, threshold, group_width, min_groups, min_size
    )
    assert expected
    members_df = make_members_df(spark, sets, group_width)
    assert_rows(
        find_similar_sets(members_df, threshold, min_groups, min_size), expected
    )


def test_finds_all_pairs_when_most_items_are_frequent_and_join_keys_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "SMALL_CROWD", 3)
    monkeypatch.setattr(similarity, "_BLOCK_ROWS", 8)
    large_sets = {
        owner: set(Random(owner).sample(range(400), 150)) for owner in range(-9, -5)
    }
    sets = dict(
        sorted(
            (
                make_sets_with_frequent_items(seed=5)
                | large_sets
                | {500: large_sets[-9]}
            ).items()
        )
    )
    result_df = find_similar_sets(
        make_members_df(spark, sets, 4), Fraction(1, 10), min_groups=3
    )
    assert_rows(result_df, expected_similar_pairs(sets, Fraction(1, 10), 4, 3))


@pytest.mark.parametrize(
    "sets, threshold, group_width",
    [
        (
            make_sets_with_site_wide_windows(1000, [5, 9000, 20_000]),
            Fraction(1, 20),
            288,
        ),
        (
            make_sets_with_site_wide_windows(1000, [*range(5, 9), *range(9000, 9004)]),
            Fraction(1, 20),
            288,
        ),
        (make_sets_with_shared_bots(1000), Fraction(3, 10), 1),
    ],
    ids=["three site-wide windows", "eight on too few days", "four robots"],
)
def test_items_shared_by_all_sets_do_not_inflate_candidate_count(
    spark, sets, threshold, group_width
):
    members_df = make_members_df(spark, sets, group_width)
    expected = expected_similar_pairs(sets, threshold, group_width, min_groups=3)
    candidates = collect_sorted_rows(
        generate_candidate_pairs(
            get_shared_item_entries(members_df), threshold, min_groups=3
        )
    )
    assert set(candidates) >= {pair[:4] for pair in expected}
    assert len(candidates) <= members_df.count() + len(expected) < len(sets) ** 2 / 10


@pytest.mark.parametrize("crowded_above", [3, 64])
def test_finds_all_pairs_when_cooccurrences_are_counted_in_tiles(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(similarity, "SMALL_CROWD", crowded_above)
    monkeypatch.setattr(tiles, "_MIN_BANDS", 2)
    monkeypatch.setattr(tiles, "_BATCH_MEETINGS", 50)
    monkeypatch.delattr(similarity, "_joined_pairs")
    large_sets = {
        owner: set(Random(-owner).sample(range(400), 150)) for owner in range(-25, -5)
    }
    sets = dict(
        sorted(
            (
                make_sets_with_frequent_items(seed=5)
                | large_sets
                | {500: large_sets[-9]}
            ).items()
        )
    )
    select_exprs = ("owner", "string(item) AS item", "string(group) AS group")
    members_df = make_members_df(spark, sets, 4).selectExpr(*select_exprs)
    result_df = find_similar_sets(members_df, Fraction(1, 10), min_groups=3)
    assert_rows(result_df, expected_similar_pairs(sets, Fraction(1, 10), 4, 3))


def test_candidates_have_no_false_positives_with_many_sets_and_few_items(spark):
    rng = Random(1)
    sets = {owner: set(rng.sample(range(100), 8)) for owner in range(1000)}
    expected = [
        pair[:4]
        for pair in expected_similar_pairs(sets, Fraction(1, 20), 10, min_groups=3)
    ]
    entries = get_shared_item_entries(make_members_df(spark, sets, 10))
    assert_rows(
        generate_candidate_pairs(entries, Fraction(1, 20), min_groups=3), expected
    )


def test_tiles_and_signatures_return_each_pair_once_with_full_overlap_count(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "SMALL_CROWD", 12)
    monkeypatch.setattr(tiles, "_MIN_BANDS", 2)
    monkeypatch.setattr(tiles, "_BATCH_MEETINGS", 50)
    monkeypatch.delattr(similarity, "_joined_pairs")
    rng, sets = Random(3), {}
    for owner in range(200):
        cluster_items = {
            10 * group + 1 + owner % 8 for group in rng.sample(range(5), 3)
        }
        sets[owner] = cluster_items | set(rng.sample(range(0, 40, 10), owner % 5))
    result_df = find_similar_sets(
        make_members_df(spark, sets, 10), Fraction(1, 4), min_groups=3
    )
    assert_rows(result_df, expected_similar_pairs(sets, Fraction(1, 4), 10, 3))


def test_null_group_is_excluded_from_shared_group_count(spark, monkeypatch):
    monkeypatch.delattr(similarity, "_joined_pairs")
    rows = [(owner, item, item or None) for owner in range(30) for item in range(4)]
    members_df = make_df(spark, rows, "owner long, item long, group long")
    expected = [(a, b, 4, 4, 4, 3, 1.0) for a, b in combinations(range(30), 2)]
    assert_rows(find_similar_sets(members_df, Fraction(1, 2), min_groups=3), expected)
