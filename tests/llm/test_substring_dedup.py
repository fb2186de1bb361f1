"""Removal of repeated passages, against a version that keeps every window in a dict."""

import math
import random

import numpy as np
import pytest

from firmfold.llm import substring_dedup
from firmfold.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_documents, prose, split_words
from tests.support import get_physical_plan, collect_sorted_rows


def reference_dedup(rows: list[tuple], size: int) -> list[tuple]:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_rank = {}
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - size + 1):
            first_rank.setdefault(tuple(words[start : start + size]), rank)
    results = []
    for doc_id, rank, words in docs:
        starts = [
            i
            for i in range(len(words) - size + 1)
            if first_rank[tuple(words[i : i + size])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return sorted(results, key=lambda row: [(cell is not None, cell) for cell in row])


def make_overlapping_documents() -> list[tuple]:
    """Build documents from overlapping passages of one text, with boilerplate in a third, plus edge-case rows."""
    rng = random.Random(5)
    shared_words = prose(0, 600).split()
    rows = []
    for doc_id in rng.sample(range(-50, 2**40), 150):
        starts = rng.sample(range(580), rng.randrange(4))
        passages = [
            " ".join(shared_words[start : start + rng.randrange(10, 40)])
            for start in starts
        ]
        passages += [prose(doc_id, rng.randrange(30))] + [prose(1, 60)] * (
            doc_id % 3 == 0
        )
        rows.append(
            (
                doc_id,
                rng.choice([" ", "\n", " \t\x0b\x0c\r"]).join(
                    rng.sample(passages, len(passages))
                ),
            )
        )
    special_chars = "é\xa0x \x00 \x1c \x85 𝄞 " * 5
    return rows + [
        (-99, None),
        (-98, ""),
        (-97, " \n "),
        (-96, "same " * 40),
        (-95, "same " * 13),
        (-94, "same " * 12),
        (-93, special_chars),
        (-92, special_chars),
        (7, prose(77)),
        (7, prose(77)),
        (None, prose(77)),
        (None, prose(78)),
        (None, prose(78)),
    ]


def run_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    deduped_df = remove_repeated_passages(make_documents(spark, rows), **options)
    return collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize(
    ("size", "block_bytes"), [(13, 4 << 20), (13, 300), (1, 5000), (3, 5000)]
)
def test_results_match_brute_force(spark, size, block_bytes):
    assert run_dedup(
        spark, make_overlapping_documents(), size=size, block_bytes=block_bytes
    ) == reference_dedup(make_overlapping_documents(), size)


def test_results_are_unaffected_by_hash_collisions_hot_windows_and_small_automata(
    spark, monkeypatch
):
    monkeypatch.setattr(
        substring_dedup, "scrambled", lambda hashes, seed: hashes >> np.uint64(54)
    )
    monkeypatch.setattr(substring_dedup, "_CROWDED_BLOCKS", 6)
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_WORDS", 200)
    monkeypatch.setattr(substring_dedup, "_PASSAGE_WINDOWS", 9)
    assert run_dedup(spark, make_overlapping_documents()) == reference_dedup(
        make_overlapping_documents(), 13
    )


@pytest.mark.parametrize("size", [2, 7, 13])
def test_handles_branching_and_cyclic_passages(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(300)
    ]
    assert run_dedup(spark, rows, size=size) == reference_dedup(rows, size)


def test_removes_very_long_duplicates_completely(spark):
    text = prose(3, 150_000)
    assert run_dedup(spark, [(1, text), (2, f"Start {text} end")]) == [
        (1, 150_000, 0, text),
        (2, 150_002, 150_000, "Start end"),
    ]


def test_spans_use_word_offsets_and_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "x a b c y d e f"),
        *((doc_id, "c a b c a b") for doc_id in range(3, 60)),
    ]
    deduped_df = remove_repeated_passages(
        make_documents(spark, rows + [(doc_id, "c") for doc_id in range(60, 99)]),
        size=3,
    )
    assert collect_sorted_rows(
        deduped_df.filter("doc_id < 5"), "doc_id", "removed"
    ) == [
        (1, []),
        (2, [(1, 4), (5, 8)]),
        (3, [(1, 4)]),
        (4, [(0, 6)]),
    ]
    assert deduped_df.filter("doc_id >= 60 AND n_removed > 0").isEmpty()


def test_texts_are_shuffled_once(spark):
    deduped_df = remove_repeated_passages(
        make_documents(spark, make_overlapping_documents())
    )
    deduped_df.collect()
    assert get_physical_plan(deduped_df).count("ReusedExchange [") >= 2


def test_heavily_duplicated_row_is_spread_across_blocks_without_losing_copies(spark):
    rows = (
        make_overlapping_documents() + [(None, prose(1, 60))] * 1001 + [(8, None)] * 700
    )
    assert run_dedup(spark, rows, block_bytes=5000) == reference_dedup(rows, 13)
    blocks_df, _ = substring_dedup._assign_blocks(make_documents(spark, rows), 5000)
    copies_per_block_df = (
        blocks_df.filter("doc_id IS NULL").groupBy("block").sum("copies")
    )
    assert (
        blocks_df.count() < 300
        and max(copies for _, copies in copies_per_block_df.collect()) < 100
    )
