"""Tests for exact deduplication and its fuse filter."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from firmfold.llm import exact_dedup, frames
from firmfold.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from firmfold.llm.fuse_filter import FuseFilter
from tests.llm.corpus import make_documents, prose, split_words
from tests.support import collect_sorted_rows

TEXTS = [
    "a b",
    "ab",
    " a\tb\n",
    "a\x0b\x0c\rb",
    "a\xa0b",
    "A b",
    None,
    "",
    " \n",
    "é  é",
    "éé",
    "𝄞 x",
    "𝄞x ",
    prose(1, 200_000),
    prose(1, 200_000) + " ",
    prose(1, 200_000) + ".",
    *["crowded"] * 30,
    *map(prose, range(20)),
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_dedup(texts: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(body.encode()).hexdigest(),
        )
        for body, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size + 500_000, np.uint64)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).sum() < 30
    assert fuse_filter.cells.nbytes * 8 < 20 * size + 8000


@pytest.mark.parametrize("batches", [1, 3])
def test_duplicate_groups_match_reference_for_any_batch_count(spark, batches):
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents(spark, TEXTS), batches), *COLUMNS
    ) == reference_dedup(TEXTS)


def test_hash_collisions_are_resolved_by_content_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda body: (F.length(body) % 2).cast("string").cast("binary"),
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    actual = collect_sorted_rows(
        find_exact_duplicates(make_documents(spark, TEXTS)), *COLUMNS[:-1]
    )
    assert actual == [row[:-1] for row in reference_dedup(TEXTS)]


def test_match_batch_finds_duplicates_in_reopened_snapshot_and_within_batch(
    spark, output
):
    first_batch = make_documents(spark, [(1, "old"), (2, "o l d"), (3, "other")])
    Snapshot.write(first_batch, match_batch(first_batch), output)
    snapshot = Snapshot.open(spark, output)
    assert collect_sorted_rows(snapshot.entries(), "body", "original.doc_id") == [
        ("old", 1),
        ("other", 3),
    ]

    second_batch = make_documents(
        spark, [(10, " old"), (11, "new"), (12, "n ew"), (13, "single")]
    )
    matches = match_batch(second_batch, [snapshot])
    assert collect_sorted_rows(matches, "doc_id", "original.doc_id", "known") == [
        (10, 1, True),
        (11, 11, False),
        (12, 11, False),
        (13, 13, False),
    ]
    assert snapshot.screen(matches.select("digest").distinct()).count() == 1
    with pytest.raises(AnalysisException):
        Snapshot.write(second_batch, matches, output)


def test_identical_rows_are_deduplicated_and_null_ids_rank_last(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "a b"),
        (5, "a b"),
        (None, "alone"),
        (None, "apart"),
        (1, "same id"),
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(make_documents(spark, rows)), "doc_id", "text"
    ) == [
        (None, "alone"),
        (None, "apart"),
        (1, "same id"),
        (1, "twice"),
        (5, "a b"),
    ]
