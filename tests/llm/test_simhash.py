"""Tests for SimHash fingerprints, anchor points and connected components against brute-force results."""

from collections import Counter
from itertools import combinations
from math import comb
from random import Random

import pytest
from xxhash import xxh64_intdigest

from starmart.llm.covering import (
    HOT_ANCHOR_THRESHOLD,
    find_nearby_anchors,
    find_hamming_pairs,
)
from starmart.llm.queries import near_copies, read_table
from starmart.llm.simhash import find_near_duplicates
from starmart.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_ascii_lower_bytes,
    generate_text,
)
from tests.support import collect_multiset, collect_tuples


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_expected_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = to_ascii_lower_bytes(text).split()
    shingles = [
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hash_bits = "".join(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    return sum(
        (2 * hash_bits[63 - bit :: 64].count("1") > len(shingles)) << bit
        for bit in range(64)
    )


def compute_expected_components(
    rows, shingle_size: int = 3, max_distance: int = 2
) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_expected_fingerprint(text, shingle_size))
        for doc_id, text in rows
    ]
    components = {bits: {bits} for _, bits in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, bits) for doc_id, bits in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in docs_with_id
                    if other_bits in components[bits]
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    ]


def make_fingerprints_df(spark, fingerprints):
    return create_literal_df(
        spark, [(signed(bits),) for bits in fingerprints], "fingerprint bigint"
    )


@pytest.mark.parametrize(
    ("distance", "crowd"),
    [(0, HOT_ANCHOR_THRESHOLD), (2, HOT_ANCHOR_THRESHOLD), (1, 0), (2, 8), (3, 8)],
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, no_broadcast, distance, crowd
):
    rng = Random(distance)
    centers = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(1500)
    )
    fingerprints = {rng.choice(centers) ^ mask for mask in flip_masks}
    close_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    expected = Counter(tuple(sorted(map(signed, pair))) for pair in close_pairs)
    assert (
        collect_multiset(
            find_hamming_pairs(
                make_fingerprints_df(spark, fingerprints), distance, crowd
            )
        )
        == expected
    )


def test_finds_all_pairs_with_hot_anchors(spark):
    varying_bits = [*range(4), *range(30, 34), *range(60, 64)]
    fingerprints = [
        sum(1 << bit for bit in set_bits)
        for count in range(13)
        for set_bits in combinations(varying_bits, count)
    ]
    fingerprints_df = make_fingerprints_df(spark, fingerprints)
    hot_threshold = 512
    assert (
        max(
            collect_multiset(
                find_nearby_anchors(fingerprints_df, 0).select("anchor")
            ).values()
        )
        > hot_threshold
    )
    pairs_df = find_hamming_pairs(fingerprints_df, 2, hot_threshold)
    distance_counts_df = (
        pairs_df.selectExpr("bit_count(resident ^ fingerprint) AS bits")
        .groupBy("bits")
        .count()
    )
    assert dict(collect_tuples(distance_counts_df)) == {
        bits: len(fingerprints) * comb(12, bits) // 2 for bits in (1, 2)
    }


def test_probed_anchors_include_assigned_anchor_of_every_neighbor(spark):
    center = Random(1).getrandbits(64)
    neighbors = {center ^ (1 << i | 1 << j) for i in range(64) for j in range(64)}
    assigned_anchors = collect_tuples(
        find_nearby_anchors(make_fingerprints_df(spark, neighbors), 0)
    )
    probed_anchors = [
        anchor
        for _, anchor in collect_tuples(
            find_nearby_anchors(make_fingerprints_df(spark, [center]), 2)
        )
    ]
    assert len(assigned_anchors) == len(neighbors) == 2080
    assert {anchor for _, anchor in assigned_anchors} <= set(probed_anchors)
    assert len(set(probed_anchors)) == len(probed_anchors) < 150


def test_rejects_unsupported_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        find_nearby_anchors(make_fingerprints_df(spark, [1]), 5)


@pytest.mark.parametrize("width", [3, 5])
def test_components_match_brute_force(spark, width):
    words = generate_text(1, 600).split()
    edited_rows = [
        (i, " ".join([*words[: i * 3], "edit", *words[i * 3 + 2 :]])) for i in range(60)
    ]
    duplicate_rows = [(100 + i, generate_text(i % 20, 50)) for i in range(200)]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        *duplicate_rows,
        (500, LONG_TEXT),
        (501, "two Words"),
    ]
    expected = Counter(
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in compute_expected_components(rows, width)
    )
    assert len({bits for _, bits, component_id in expected if component_id == 0}) > 3
    assert (
        collect_multiset(
            find_near_duplicates(make_documents_df(spark, rows), shingle_words=width)
        )
        == expected
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample):
    expected = compute_expected_components(
        collect_tuples(read_table(spark, sample, "documents").select("doc_id", "text"))
    )
    assert collect_multiset(near_copies(spark, sample)) == Counter(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )
