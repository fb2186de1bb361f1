"""Tests for periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from firmfold import InputError
from firmfold.llm import ntt, periodic_runs
from firmfold.llm.periodic_runs import collapse_runs, find_runs, iter_scales
from firmfold.llm.queries import summarize_periodic_runs
from tests.llm.corpus import make_documents, prose, add_conflicting_columns, split_words
from tests.support import frame, get_physical_plan, collect_sorted_rows


def plain_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find all runs by brute force and return (start, length, period) tuples sorted by start, then period."""
    period_by_span = {}
    word_ids = np.unique(words, return_inverse=True)[1]
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(word_ids[period:] != word_ids[:-period]),
            len(words) - period,
        ]
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def reference_digests(doc_id: int | None, words: list[str]) -> tuple:
    runs = plain_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), reference_collapse(words, runs)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 7)[
        rng.randrange(len(unit)) : rng.randint(len(unit), 7 * len(unit))
    ] + rng.choices("abc")


def make_fibonacci_text(steps: int) -> str:
    previous, current = "a", "ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return " ".join(current)


def collect_runs(runs_df) -> dict:
    return {
        row.doc_id: ([tuple(run) for run in row.runs], row.collapsed)
        for row in runs_df.collect()
    }


@pytest.mark.parametrize(("block", "size"), [(1, 4), (2, 4), (4, 16), (64, 256)])
def test_ntt_computes_exact_sums_of_squared_differences(block, size):
    windows = np.random.default_rng(size).integers(0, ntt.PRIME, (size, 5))
    bigint_windows = windows.astype(object)
    expected = [
        ((bigint_windows[:block] - bigint_windows[shift : shift + block]) ** 2).sum(
            axis=0
        )
        for shift in range(size - block + 1)
    ]
    assert (
        ntt.squared_differences(windows, block) == np.array(expected) % ntt.PRIME
    ).all()


@pytest.mark.parametrize("min_repeats", [2, 3, 4, 9])
def test_scales_cover_each_period_once_with_valid_block_sizes(min_repeats):
    scales = list(iter_scales(5000, min_repeats))
    periods = [
        period
        for scale in scales
        for period in range(scale.nearest, scale.window - scale.block + 1)
    ]
    assert (
        periods == list(range(1, len(periods) + 1))
        and len(periods) >= 5000 // min_repeats
    )
    assert all(
        2 * scale.block - 1 <= (min_repeats - 1) * scale.nearest for scale in scales
    )


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 2), (20, 3)])
def test_finds_all_runs_including_nested_and_overlapping(spark, min_words, min_repeats):
    rng = random.Random(min_repeats)
    texts = [" ".join(make_nested_repeats(rng, 4)) for _ in range(300)] + [
        make_fibonacci_text(12)
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(120)]
    runs = [plain_runs(text.split(), min_words, min_repeats) for text in texts]
    expected = {
        doc_id: (doc_runs, reference_collapse(texts[doc_id].split(), doc_runs))
        for doc_id, doc_runs in enumerate(runs)
    }
    assert sum(map(len, runs)) > 500
    assert (
        collect_runs(find_runs(make_documents(spark, texts), min_words, min_repeats))
        == expected
    )


def test_run_requires_six_words_and_four_full_periods_within_one_document(spark):
    texts = [
        "x " * 5,
        "x " * 6,
        "a b " * 3 + "a",
        "a b " * 4,
        "so " + "a b c " * 4 + "a end",
        "x X x X x X x",
    ]
    assert collect_runs(find_runs(make_documents(spark, texts, partitions=1))) == {
        0: ([], "x x x x x"),
        1: ([(0, 6, 1)], "x"),
        2: ([], "a b a b a b a"),
        3: ([(0, 8, 2)], "a b"),
        4: ([(1, 13, 3)], "so a b c end"),
        5: ([], "x X x X x X x"),
    }


def test_long_repetitive_texts_are_searched_without_truncation(spark):
    passage = " ".join(map(str, range(70_001)))
    texts = [
        f"so {passage} {passage} {passage} {passage}",
        "x " * 400_000,
        ("x " * 60_000 + "y ") * 5,
    ]
    actual = collect_runs(find_runs(make_documents(spark, texts)))
    assert actual[0] == ([(1, 280_004, 70_001)], f"so {passage}")
    assert actual[1] == ([(0, 400_000, 1)], "x")
    inner_runs = [(60_001 * i, 60_000, 1) for i in range(5)]
    assert actual[2] == ([inner_runs[0], (0, 300_005, 60_001), *inner_runs[1:]], "x y")


def test_modular_collisions_do_not_produce_false_runs(monkeypatch):
    original_fn = periodic_runs.squared_differences
    monkeypatch.setattr(
        periodic_runs, "squared_differences", lambda *args: original_fn(*args) % 2
    )
    rng = random.Random(5)
    texts = [make_nested_repeats(rng, 4) for _ in range(200)]
    actual = (
        periodic_runs._RunFinder(6, 4)(pa.array(map(" ".join, texts)))
        .field("runs")
        .to_pylist()
    )
    assert [[tuple(run.values()) for run in runs] for runs in actual] == list(
        map(plain_runs, texts)
    )


def test_digests_match_reference_for_edge_case_rows(spark):
    tied_runs_text = "a b " * 4 + "-\t" + "é\n" * 8
    rows = [
        (1, None),
        (2, ""),
        (3, " \r\n"),
        (4, tied_runs_text),
        (4, tied_runs_text),
        (None, "no\u00a0no " * 7),
        (6, prose(1, 30) * 5),
    ]
    summary_df = summarize_periodic_runs(
        add_conflicting_columns(make_documents(spark, rows))
    )
    assert sorted(collect_sorted_rows(summary_df), key=repr) == sorted(
        (reference_digests(n, split_words(text)) for n, text in rows), key=repr
    )
    assert summarize_periodic_runs(make_documents(spark, [])).collect() == []


def test_collapse_runs_changes_only_texts_with_runs_and_avoids_shuffle(spark):
    docs = add_conflicting_columns(
        frame(
            spark,
            "id int, text string",
            [(1, None), (2, "as  it\nwas"), (3, "ha " * 9)],
        )
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        collapsed_df
    )
    assert collect_sorted_rows(collapsed_df, "id", "text") == [
        (1, None),
        (2, "as  it\nwas"),
        (3, "ha"),
    ]
    with pytest.raises(InputError):
        find_runs(docs, min_repeats=1)
