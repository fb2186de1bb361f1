"""Tests for spelling variant grouping against a brute-force search of all single edits. All words are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmfold import InputError
from firmfold.llm import spelling
from firmfold.llm.frequency_trie import LEVELS, FrequencyTrie, compute_paths
from firmfold.llm.spelling import group_variants, find_spelling_variants
from tests.llm.corpus import make_documents, add_conflicting_columns
from tests.support import frame, collect_sorted_rows

VOCABULARY_SCHEMA = "word string, n bigint"


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Return the expected (word, form, root, n, n_near, form_n) row for each word."""
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors[word] = {
            head + letter + tail for head, tail in splits for letter in alphabet
        } - {word} & counts.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        forms[word] = best if best is not None and counts[best] >= 2 * n else None

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return sorted(
        (w, forms[w], find_root(w), n, len(neighbors[w]), counts.get(forms[w]))
        for w, n in counts.items()
    )


def test_trie_search_returns_exactly_the_leaves_within_one_increment_and_one_decrement():
    rng = np.random.default_rng(1)
    counts = np.zeros((900, LEVELS), np.int64)
    counts[:, [0, 1, 7, 19, 20]] = rng.choice([0, 1, 2, 7], (900, 5))
    counts = np.unique(counts, axis=0)
    word_indices, groups = (
        np.repeat(index.ravel(), counts.ravel()) for index in np.indices(counts.shape)
    )
    paths = compute_paths(word_indices, groups, len(counts))
    actual = [
        pair
        for queries, leaves, _ in FrequencyTrie(paths, paths).search(paths)
        for pair in zip(queries, leaves)
    ]
    deltas = (counts[None] - counts[:, None]) % 8
    is_neighbor = (
        np.isin(deltas, [0, 1, 7]).all(axis=2)
        & ((deltas == 1).sum(axis=2) <= 1)
        & ((deltas == 7).sum(axis=2) <= 1)
    )
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_neighbor))))


@pytest.mark.parametrize("shard_words", [40, spelling.WORDS_PER_SHARD])
def test_groups_match_brute_force_regardless_of_shard_size(spark, shard_words):
    rng = random.Random(shard_words)
    words = ["".join(rng.choices("abé😀", k=rng.randint(0, 6))) for _ in range(1200)]
    words += [
        "".join(rng.choices("aaaaaaab", k=rng.randint(7, 18))) for _ in range(500)
    ]
    words += [
        stem + chr(code_point)
        for stem in ("wor", "word")
        for code_point in range(0x61, 0x300, 9)
    ]
    counts = {word: 2 ** rng.randint(0, 12) for word in words}
    result_df = group_variants(
        frame(spark, VOCABULARY_SCHEMA, list(counts.items())), shard_words=shard_words
    )
    assert collect_sorted_rows(result_df) == reference_variants(counts)


def test_forms_require_double_count_break_ties_by_code_point_and_resolve_to_root(spark):
    chain = {"z" * size: 2**size for size in range(1, 40)}
    counts = {
        "house": 10,
        "horse": 19,
        "table": 5,
        "fable": 10,
        "cable": 10,
        "\uffeeable": 10,
        "form": 3,
        "from": 9,
    }
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            group_variants(frame(spark, VOCABULARY_SCHEMA, [*(counts | chain).items()]))
        )
    }
    assert actual["house"] == (None, "house", 10, 1, None)
    assert actual["table"] == ("cable", "cable", 5, 3, 10)
    assert actual["form"] == (None, "form", 3, 0, None)
    assert actual["z"] == ("zz", "z" * 39, 2, 1, 4)


def test_large_anagram_group_is_split_across_shards_without_losing_edges(spark):
    counts = dict.fromkeys(map("".join, permutations("abcdefg")), 3) | {
        "abcdef": 6,
        "gbcdefg": 1,
    }
    vocabulary_df = frame(spark, VOCABULARY_SCHEMA, list(counts.items()))
    assert collect_sorted_rows(
        group_variants(vocabulary_df, shard_words=500)
    ) == reference_variants(counts)
    ranked_df = spark.range(5000).selectExpr(
        "string(id) AS word", "1L AS n", "77L AS path", "id AS rank"
    )
    shard_sizes_df = (
        spelling._route_words_to_shards(ranked_df, 500)
        .filter("turn % 2 = 0")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [count for _, count in shard_sizes_df.collect()] == [500] * 10


def count_neighbors_in_shard(words: set[str]) -> dict[str, int]:
    paths = spelling._compute_trie_paths(
        pa.array(list(words)), np.arange(LEVELS, dtype=np.uint8)
    )
    batch = pa.record_batch(
        {"word": list(words), "n": [1] * len(words), "path": paths}
    ).sort_by("path")
    shard = spelling._TrieShard(
        batch.append_column("rank", pa.array(range(len(words))))
    )
    counts = dict.fromkeys(words, 0)
    for match in pa.Table.from_batches(shard.meet(shard.residents)).to_pylist():
        counts[batch["word"][match["rank"]].as_py()] += match["n_near"]
    return counts


@pytest.mark.parametrize("crowded", [0, 3, 10**9])
def test_each_edge_is_counted_once_regardless_of_leaf_size_threshold(
    monkeypatch, crowded
):
    monkeypatch.setattr(spelling, "_CROWDED_LEAF_WORDS", crowded)
    monkeypatch.setattr(spelling, "_MEMBERS_AT_ONCE", 500)
    rng = random.Random(crowded)
    words = {
        "".join(rng.choices(letters, k=rng.randint(0, 19)))
        for letters in ["aaaaab", "abv", "a"] * 500
    }
    expected = {
        word: n_near
        for word, *_, n_near, _ in reference_variants(dict.fromkeys(words, 1))
    }
    assert count_neighbors_in_shard(words) == expected
    monkeypatch.setattr(spelling, "_MULTIPLIER", np.uint64(0))
    subset = set(sorted(words)[:200])
    expected = {
        word: n_near
        for word, *_, n_near, _ in reference_variants(dict.fromkeys(subset, 1))
    }
    assert count_neighbors_in_shard(subset) == expected


def test_anagrams_with_shared_prefix_avoid_pairwise_comparison(monkeypatch):
    comparison_counts = []
    original_edit_places = spelling._edit_places
    prefix = "international"
    monkeypatch.setattr(
        spelling,
        "_edit_places",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_edit_places(*args),
    )
    words = {prefix + "".join(suffix) for suffix in permutations("abcdefg")} | {
        prefix + "abcdef"
    }
    counts = count_neighbors_in_shard(words)
    assert counts[prefix + "abcdef"] == 7 and sum(counts.values()) == 14
    assert sum(comparison_counts) < len(words)


def test_tokenizes_full_text_and_handles_edge_case_rows(spark):
    long_word = "q" * 50_000
    texts = [
        (1, "Colour, COLOUR; colour-colour 3colour4 colour. Color color"),
        *[(None, f"color Élève {long_word}r {long_word}")] * 3,
        (2, None),
        (3, ""),
        (4, "tiny " * 100_000 + "élève " * 6 + "seldom seldom"),
    ]
    assert collect_sorted_rows(
        find_spelling_variants(add_conflicting_columns(make_documents(spark, texts)))
    ) == [
        ("color", None, "color", 5, 1, None),
        ("colour", None, "colour", 6, 1, None),
        (long_word, None, long_word, 3, 1, None),
        (long_word + "r", None, long_word + "r", 3, 1, None),
        ("Élève", "élève", "élève", 3, 1, 6),
        ("élève", None, "élève", 6, 1, None),
    ]
    assert find_spelling_variants(make_documents(spark, [])).collect() == []


def test_sums_duplicate_word_counts_and_ignores_nulls(spark):
    rows = [("stone", 2), ("stone", 2), ("store", 2), ("store", None), (None, 50)]
    vocabulary_df = add_conflicting_columns(
        frame(spark, VOCABULARY_SCHEMA, rows)
    ).withColumn("rank", F.lit("own"))
    assert collect_sorted_rows(group_variants(vocabulary_df)) == reference_variants(
        Counter(stone=4, store=2)
    )
    with pytest.raises(InputError):
        group_variants(vocabulary_df, ratio=1)
