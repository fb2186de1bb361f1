"""Tests for SimHash fingerprints, the grid similarity join and connected components."""

import random
from string import ascii_lowercase, ascii_uppercase

import pytest
import xxhash
from pyspark.sql import functions as F

from firmfold.llm import simhash
from tests.llm.corpus import make_documents, prose, split_words
from tests.support import frame, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_components_match_brute_force(spark):
    near_duplicates = [
        prose(seed % 5, 500) + f" and {seed}" * (seed // 5) for seed in range(40)
    ]
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "a\xa0b c",
        "a b\tc d",
        "a b c d e",
        prose(9, 70_000),
        *near_duplicates,
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(make_documents(spark, texts)),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], expected[doc_id], expected[doc_id] == doc_id)
        for doc_id in fingerprints
    ]
    assert len(set(expected.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("max_distance", "part_points"), [(4, 512), (4, 7), (1, 512), (7, 50)]
)
def test_edges_preserve_connectivity_at_max_distance_and_in_skewed_cells(
    spark, max_distance, part_points
):
    rng, points = random.Random(max_distance), set()
    for _ in range(100):
        point = rng.getrandbits(64)
        for _ in range(6):
            point ^= sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
            )
            points.add(to_signed_int64(point))
    points |= {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(40, 64), 5)))
        for _ in range(300)
    }
    fingerprints_df = frame(spark, "fingerprint bigint", [(point,) for point in points])
    edges = collect_sorted_rows(
        simhash.find_similarity_edges(fingerprints_df, max_distance, part_points)
    )
    expected_edges = [
        (a, b) for a in points for b in points if hamming_distance(a, b) <= max_distance
    ]
    assert reference_components(points, edges) == reference_components(
        points, expected_edges
    )


def test_embedding_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    rng = random.Random(0)
    pairs = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(rng.getrandbits(64)))
        for _ in range(200)
    ]
    distance_col = F.bit_count(
        simhash.segment_counts(F.col("a")).bitwiseXOR(
            simhash.segment_counts(F.col("b"))
        )
    )
    for a, b, manhattan in (
        frame(spark, "a bigint, b bigint", pairs)
        .select("a", "b", distance_col)
        .collect()
    ):
        counts = [
            ((a >> shift & 3).bit_count(), (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        ]
        assert (
            manhattan
            == sum(abs(left - right) for left, right in counts)
            <= hamming_distance(a, b)
        )


@pytest.mark.parametrize("n_points", [0, 10**7, 10**11])
def test_at_least_one_grid_mask_excludes_any_four_differing_bits(n_points):
    rng = random.Random(0)
    masks = simhash.build_grid_masks(4, n_points)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (None, prose(1)),
        (4, prose(1).upper()),
        (None, prose(2)),
        (None, prose(3)),
    ]
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(make_documents(spark, rows)), "doc_id"
    ) == [(None,), (None,), (3,)]
