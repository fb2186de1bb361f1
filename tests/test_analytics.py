"""Tests for provider trust, clustering, name similarity and approximate aggregates against brute-force references."""

import itertools
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from firmfold.functions.text import MISSING_VALUE_TOKENS, WHITE_SPACE
from firmfold.operators.clusters import connected_components
from firmfold.operators.similar_names import find_similar_pairs
from firmfold.operators.trust import compute_provider_trust
from firmfold.queries import consolidation
from firmfold.sources.tables import read_candidates
from tests.support import get_data_dir, frame, collect_sorted_rows, read_table_rows


@pytest.fixture(params=["given", "awkward"])
def tables(request, awkward_tables):
    return get_data_dir("sf0.01") if request.param == "given" else awkward_tables


def get_populated_candidates(data_dir):
    """Yield (company, attribute, provider, value) for each candidate with a value, in arrival order; unknown attributes are None."""
    sr_no_by_id = {
        spec["sr_no"]: int(spec["sr_no"])
        for spec in read_table_rows(data_dir, "attribute_specs")
    }
    for row in sorted(
        read_table_rows(data_dir, "candidate_rows"), key=lambda row: row["row_id"]
    ):
        value = (row["value"] or "").strip(WHITE_SPACE).lower()
        if value not in MISSING_VALUE_TOKENS:
            yield row["company_name"], sr_no_by_id.get(
                (row["id"] or "").strip().lstrip("0")
            ), row["provider"], value


def compute_expected_trust(data_dir, iterations):
    claims = defaultdict(dict)
    for company, sr_no, provider, value in get_populated_candidates(data_dir):
        claims[company, sr_no][provider] = value
    multi_provider_claims = [
        (sr_no, votes)
        for (_, sr_no), votes in claims.items()
        if sr_no and len(votes) > 1
    ]
    trust = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        support = defaultdict(list)
        for sr_no, votes in multi_provider_claims:
            for provider, value in votes.items():
                agreeing_trust = sum(
                    trust[other, sr_no] for other in votes if votes[other] == value
                )
                support[provider, sr_no].append(
                    agreeing_trust / sum(trust[other, sr_no] for other in votes)
                )
        trust = {key: fmean(ratios) for key, ratios in support.items()}
    return [
        (*key, len(support[key]), pytest.approx(trust[key], rel=1e-9))
        for key in sorted(trust)
    ]


def test_trust_matches_reference_after_ten_iterations(spark, tables):
    assert collect_sorted_rows(
        consolidation.provider_trust(spark, tables)
    ) == compute_expected_trust(tables, 10)


def test_trust_matches_reference_with_custom_iteration_count(spark, awkward_tables):
    trust_df = compute_provider_trust(*read_candidates(spark, awkward_tables), steps=3)
    assert collect_sorted_rows(trust_df) == compute_expected_trust(awkward_tables, 3)


def test_cardinality_estimates_are_within_five_percent(spark, tables):
    by_attribute = defaultdict(list)
    for company, sr_no, _, value in get_populated_candidates(tables):
        by_attribute[sr_no].append((value, company))
    estimates = collect_sorted_rows(
        consolidation.approx_attribute_cardinality(spark, tables)
    )
    assert len(estimates) == len(read_table_rows(tables, "attribute_specs"))
    for sr_no, row_count, *distinct_counts in estimates:
        rows = by_attribute[sr_no]
        assert row_count == len(rows)
        assert distinct_counts == pytest.approx(
            [len({row[i] for row in rows}) for i in (0, 1)], rel=0.05, abs=2
        )


@pytest.mark.parametrize("scale", ["sf0.1", "awkward"])
def test_stock_answers_include_all_heavy_hitters_and_exclude_rare_values(
    spark, awkward_tables, scale
):
    data_dir = awkward_tables if scale == "awkward" else get_data_dir(scale)
    counts = Counter(
        (provider, value)
        for _, _, provider, value in get_populated_candidates(data_dir)
    )
    totals = Counter(provider for provider, _ in counts.elements())
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            consolidation.approx_stock_answers(spark, data_dir)
        )
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for key, (estimate, total) in actual.items():
        assert total == totals[key[0]] and counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


@pytest.mark.parametrize("chunk_size", [8, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, chunk_size):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 320)
    chain = nodes[:200]
    star = nodes[200:300]
    paired = nodes[300:]
    pairs = list(zip(paired[::2], paired[1::2]))
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    random.Random(4).shuffle(edges)
    components = defaultdict(list)
    for node, label in collect_sorted_rows(
        connected_components(frame(spark, "a long, b long", edges), chunk_size),
        "node",
        "label",
    ):
        components[label].append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, *pairs]))


@pytest.mark.parametrize(
    ("threshold", "lot_size", "longest_key"),
    [
        (0.8, 1000, None),
        (0.8, 2, None),
        (0.5, 1000, None),
        (0.8, 1000, 5),
        (0.65, 3, 3),
        (1.0, 1000, 4),
    ],
)
def test_similar_pairs_match_brute_force(spark, threshold, lot_size, longest_key):
    rng = random.Random(5)
    stems = [
        "".join(rng.choices("abcdefghijklmnop😀 ", k=size))
        for size in (3, 4, 6, 7, 11, 20, 30, 190, 215, 260)
    ]
    names = {"ab", "aaa", "aaaa", "abab", "baba"} | {
        f"north sea logistics {n}" for n in range(40)
    }
    names |= {
        stem[start:] + "xyz"[:suffix_len]
        for stem in stems
        for start in (0, 1, len(stem) // 5)
        for suffix_len in (0, 1, 3)
    }
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in sorted(names)
        if len(name) > 2
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(trigrams, 2)
    )
    pairs_df = find_similar_pairs(
        frame(spark, "name string", [(name,) for name in names]),
        threshold,
        lot_size,
        longest_key,
    )
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]
