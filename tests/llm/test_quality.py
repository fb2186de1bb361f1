"""Tests for quality metrics against a Python reference, and for filtering of synthetic junk and labeled documents."""

import math
from collections import Counter
from statistics import median

import pytest

from firmfold.llm import queries
from firmfold.llm.quality import (
    CHARACTER_CLASSES,
    TEXT_WEIGHT,
    LanguageProfile,
    drop_low_quality,
    jensen_shannon_distance,
    judge_quality,
    build_language_profiles,
)
from tests.llm.corpus import COMMON_WORDS, make_documents, prose, split_words
from tests.support import get_data_dir, collect_sorted_rows, read_table_rows

CLEAN_DOCS = [
    (seed, prose(seed, 150, lang), lang) for seed, lang in enumerate(["en", "de"] * 20)
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_python_reference(spark):
    threshold_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    texts = [
        None,
        "",
        " \n \n",
        "x\nx\nx \n\n\nx\r\nx\r\n\xa0\n\xa0",
        "é\xa0𝄞 <#*$%&|>!\x1c",
        "a " * 6,
        threshold_text,
        threshold_text[2:],
        threshold_text.replace(" 7 ", " "),
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9\x0b10",
        "... " * 60,
        prose(1, 200_000),
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = collect_sorted_rows(
        judge_quality(make_documents(spark, texts)), "doc_id", *columns
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_jensen_shannon_distance_matches_known_values():
    assert jensen_shannon_distance([2, 6, 0], [1, 3, 0]) == 0
    assert jensen_shannon_distance([5, 0], [0, 9]) == 1
    assert jensen_shannon_distance([1, 0], [1, 1]) == pytest.approx(
        0.311278**0.5, abs=1e-6
    )


def test_language_profiles_include_every_text_passing_base_rules(spark):
    unlabeled_rows = [(seed, prose(seed, 30), None) for seed in range(60, 70)]
    rows = [
        *CLEAN_DOCS,
        *unlabeled_rows,
        (50, "spam " * 5000, "en"),
        (51, prose(51), "rare"),
        (52, prose(52, 4000), "en"),
    ]
    profiles = build_language_profiles(make_documents(spark, rows), common_words=8)
    doc_counts = {
        lang: sum(profile.word_counts) / TEXT_WEIGHT
        for lang, profile in profiles.items()
    }
    assert doc_counts == pytest.approx({"de": 20, "en": 21, None: 10}, abs=1e-3)
    assert set(profiles["de"].words) == {word.encode() for word in COMMON_WORDS["de"]}
    median_space_percent = median(
        round(100 * text.count(" ") / len(text))
        for _, text, lang in CLEAN_DOCS
        if lang == "de"
    )
    assert (
        profiles["de"].class_percents[CHARACTER_CLASSES.index("space")]
        == median_space_percent
    )


def test_language_profiles_are_robust_to_huge_text_and_one_third_junk_rows(spark):
    junk = [
        (100, " ".join(map(str, range(300_000)))),
        *((n, prose(99).upper()) for n in range(101, 111)),
    ]
    assert collect_sorted_rows(
        drop_low_quality(make_documents(spark, CLEAN_DOCS + junk))
    ) == collect_sorted_rows(make_documents(spark, CLEAN_DOCS))


def test_drops_junk_and_keeps_prose_regardless_of_language_label(spark):
    words = prose(99, 300).split()
    # Synthetic junk: all caps, symbol-heavy text, a keyword list and numbers.
    junk = [
        " ".join(words).upper(),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(number**3) for number in range(200)),
        None,
    ]
    prose_rows = [
        (60, prose(60), None),
        (61, prose(61), "de"),
        (None, prose(62).replace("e", "э"), "xx"),
        CLEAN_DOCS[0],
    ]
    filtered_df = drop_low_quality(
        make_documents(
            spark,
            [
                *CLEAN_DOCS,
                *prose_rows,
                *((100 + n, text) for n, text in enumerate(junk)),
            ],
        )
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_documents(spark, CLEAN_DOCS + prose_rows)
    )


def test_rejects_symbol_delimited_list_after_prose_but_allows_a_few_symbols(spark):
    # A synthetic keyword list preceded by a prose introduction.
    keywords = " | ".join(
        [word for word in prose(98, 300).split() if len(word) > 6 and word.isalpha()][
            :18
        ]
    )
    docs = make_documents(
        spark,
        [f"{prose(97, 48)}\n{keywords}", f"{prose(96)}\nHome | About | Terms & Help"],
    )
    scored_df = judge_quality(
        docs, build_language_profiles(make_documents(spark, CLEAN_DOCS))
    )
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [(0, False), (1, True)]


def test_language_profiles_count_standalone_symbols_as_words(spark):
    profile = build_language_profiles(
        make_documents(spark, [f"{prose(seed, 96)} | a&b & c" for seed in range(10)])
    )["en"]
    assert 50 * profile.lone_symbols == sum(profile.word_counts)


def test_keeps_texts_too_short_to_score(spark):
    short_docs = make_documents(spark, [prose(1, 19).upper(), prose(1, 49)])
    scored_df = judge_quality(
        short_docs, build_language_profiles(make_documents(spark, CLEAN_DOCS))
    )
    assert collect_sorted_rows(
        scored_df.selectExpr(
            "doc_id", "kept", "class_distance IS NULL", "word_distance"
        )
    ) == [
        (0, True, True, None),
        (1, True, False, None),
    ]
    assert collect_sorted_rows(judge_quality(short_docs), "kept", "reference_lang") == [
        (True, None),
        (True, "*"),
    ]


def test_drops_junk_in_rare_languages_and_keeps_non_latin_prose(spark):
    # Synthetic junk, plus synthetic prose in the Cyrillic and Hebrew scripts.
    junk = [
        " ".join(f"{word}$$$" for word in prose(1, 300).upper().split()),
        " | ".join(prose(2, 300).split()),
    ]
    junk_rows = [(100, text, lang) for text in junk for lang in ("EN", "xx", "", None)]
    junk_rows += [(101, prose(seed, 300).upper(), "zz") for seed in range(50)]
    non_latin_rows = [
        (
            102,
            prose(3)
            .lower()
            .translate(
                {97 + offset: first_code_point + offset for offset in range(26)}
            ),
            lang,
        )
        for lang, first_code_point in {"ru": 0x430, "he": 0x5D0}.items()
    ]
    filtered_df = drop_low_quality(
        make_documents(spark, CLEAN_DOCS + junk_rows + non_latin_rows)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_documents(spark, CLEAN_DOCS + non_latin_rows)
    )


def test_distances_and_filter_decisions_match_python_reference(spark):
    def js_distance(observed: list[float], baseline: list[float]) -> float:
        pairs = [
            (a / sum(observed), b / sum(baseline))
            for a, b in zip(observed, baseline, strict=True)
        ]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    def distance_threshold(base: float, n_bins: int, sample_size: float) -> float:
        return math.sqrt(base**2 + 3 * (n_bins - 1) / (8 * math.log(2) * sample_size))

    profile = LanguageProfile((0, 60, 0, 0, 0, 20, 20, 0, 0), (b"the",), (30, 70))
    texts = []
    expected = []
    for n_common, n_uppercase in [(30, 0), (15, 0), (5, 0), (30, 15), (30, 45)]:
        words = [
            "the" if i % 3 == 0 and i < 3 * n_common else f"abc{i}" for i in range(100)
        ]
        texts.append(
            text := " ".join(
                word.upper() if i < n_uppercase else word
                for i, word in enumerate(words)
            )
        )
        class_counts = [
            sum(map(predicate, text))
            for predicate in (str.islower, str.isupper, str.isdigit, str.isspace)
        ]
        distances = js_distance(class_counts, [60, 0, 20, 20]), js_distance(
            [n_common, 100 - n_common], [30, 70]
        )
        kept = distances[0] <= distance_threshold(0.25, 9, len(text) / 2) and distances[
            1
        ] <= distance_threshold(0.2, 2, 100)
        expected.append((len(expected), *map(pytest.approx, distances), kept))
    scored_df = judge_quality(make_documents(spark, texts), {"en": profile})
    assert (
        collect_sorted_rows(
            scored_df, "doc_id", "class_distance", "word_distance", "kept"
        )
        == expected
    )
    assert [kept for *_, kept in expected] == [True, True, False, True, False]


def test_filter_decisions_agree_with_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in read_table_rows(data_dir, "labels")
    }
    predictions = collect_sorted_rows(
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]
