"""Tests for column expressions on edge-case strings, using plain Python as the reference."""

import csv
import io
import itertools
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from firmfold import InputError
from firmfold.functions import delimited, json_text, numbers, patterns, text
from firmfold.functions.providers import parse_providers
from tests.support import frame


def evaluate_expression(spark, texts, expression):
    rows = (
        frame(spark, "at int, t string", list(enumerate(texts)))
        .select("at", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("by_name", [True, False])
def test_trim_removes_only_unicode_whitespace(spark, by_name):
    texts = generate_all_strings(" \t\x85\xa0\u3000\x1f!~\x7fàa😀", 3)
    trimmed = evaluate_expression(
        spark, [*texts, None], text.trim_whitespace("t" if by_name else F.col("t"))
    )
    assert trimmed == [t.strip(text.WHITE_SPACE) for t in texts] + [None]
    assert evaluate_expression(spark, [*texts, None], text.is_blank("t")) == [
        not t for t in trimmed
    ]
    assert len(text.WHITE_SPACE) == 25


def test_is_missing_and_is_populated_are_not_complements(spark):
    texts = [None, "", "Not Found", "N/A", "nan", "NULL", "0"]
    assert evaluate_expression(spark, texts, text.is_missing("t")) == [
        True,
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    assert evaluate_expression(spark, texts, text.is_populated("t")) == [
        False,
        False,
        True,
        True,
        False,
        False,
        True,
    ]


def test_parse_id_accepts_only_ascii_digits(spark):
    expected_ids = {
        " 007 ": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "+7": None,
        "7.0": None,
        "٣": None,
        "": None,
    }
    assert evaluate_expression(spark, expected_ids, text.parse_id("t")) == list(
        expected_ids.values()
    )
    texts = generate_all_strings("09.e-+_ \x1f\xa0", 4)
    matches = (re.fullmatch("[0-9]+", t.strip(text.WHITE_SPACE)) for t in texts)
    assert evaluate_expression(spark, texts, text.parse_id("t")) == [
        match and int(match[0]) for match in matches
    ]


def test_items_splits_trims_and_drops_blanks(spark):
    texts = generate_all_strings("a; \xa0", 5)
    assert evaluate_expression(spark, texts, text.items("t")) == [
        [p.strip() for p in t.split(";") if p.strip()] for t in texts
    ]


def test_safe_file_name_preserves_unicode_letters_and_digits(spark):
    expected_names = {
        "A&B (North)": "A_B__North.json",
        " 工房-2 ": "工房-2.json",
        "../..": ".json",
    }
    assert evaluate_expression(spark, expected_names, text.file_name("t")) == list(
        expected_names.values()
    )


def test_extracts_numbers_years_and_units(spark):
    texts = ["1,200.5 (est.)", "60-40", "$2.45 B", "in 1799, 2025 or 20260", "none"]
    assert evaluate_expression(spark, texts, numbers.extract_first_number("t")) == [
        1200.5,
        60,
        2.45,
        1799,
        None,
    ]
    assert evaluate_expression(spark, texts, numbers.extract_numbers("t"))[1] == [
        60,
        -40,
    ]
    assert evaluate_expression(spark, texts, numbers.extract_years("t")) == [
        [],
        [],
        [],
        [2025],
        [],
    ]
    assert evaluate_expression(spark, texts, numbers.parse_unscaled_number("t")) == [
        None,
        None,
        2.45,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, texts, numbers.is_rating_between("t", 0, 2.45)
    ) == [False, False, True, False, False]
    assert evaluate_expression(spark, texts, numbers.extract_unit_multiplier("t")) == [
        1,
        1,
        1e9,
        1,
        1,
    ]


def test_delimited_parsing_matches_csv_module(spark):
    texts = [
        *generate_all_strings('a,"\n\r', 6),
        '"' + 'x""' * 20000 + '",' + "y," * 20000,
    ]
    non_empty_records = F.filter(
        delimited.records(F.col("t"), ","), lambda record: record != ""
    )
    tables = evaluate_expression(
        spark,
        texts,
        F.transform(non_empty_records, lambda record: delimited.fields(record, ",")),
    )
    assert tables == [
        [row for row in csv.reader(io.StringIO(t, newline="")) if row] for t in texts
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        r"\w+",
        r"\d",
        r"a.b",
        r"(?i)É",
        r"a$",
        r"[[a]",
        r"[a&&b]",
        r"[]a]",
        r"a{,2}",
        r"a{",
        r"(?P<x_1>a)(?P=x_1)",
        "a|b",
        r"(\w)+",
        r"(?i)(É|b)*a$",
        r"(a|b){2,}",
    ],
)
@pytest.mark.filterwarnings("ignore:Possible:FutureWarning")
def test_compiled_patterns_match_like_python_re(spark, pattern):
    texts = ["é", "٣", "a", "aa", "a\n", "a\rb", "ba", "[", "&", "]", "a{", ""]
    matchers = {"anywhere": re.search, "start": re.match, "whole": re.fullmatch}
    matches = F.array(
        *(
            F.expr(patterns.compile_pattern(spark, pattern, anchor).matches("t"))
            for anchor in matchers
        )
    )
    assert evaluate_expression(spark, texts, matches) == [
        [bool(matcher(pattern, t)) for matcher in matchers.values()] for t in texts
    ]


@pytest.mark.parametrize(
    ("pattern", "on_heap"),
    [
        ("a+(,a+)*", False),
        ("b|a?(?:,a?b)+", False),
        ("b|a?(?:,a?[ab]?b)+", True),
        (".*(,)*", True),
        (r"[^,]+(,\s*\w*)*", False),
        ("a(,[^b]+)*", True),
        ("a(,.)*", True),
        ("(a)+(,b)*", True),
        ("(,a|b)*", True),
        ("(,a*)*a", True),
    ],
)
def test_list_patterns_run_in_jvm_only_when_matches_are_unchanged(
    spark, pattern, on_heap
):
    texts = list(generate_all_strings("ab, ", 6))
    compiled = patterns.compile_pattern(spark, pattern, "whole")
    assert compiled.on_heap == on_heap
    assert evaluate_expression(spark, texts, F.expr(compiled.matches("t"))) == [
        bool(re.fullmatch(pattern, t)) for t in texts
    ]


@pytest.mark.parametrize(
    "pattern", ["(a", "a)(b", "[z-a]", "[a", "*", "(a)+(", "(a)*)(b"]
)
def test_compile_pattern_returns_none_for_malformed_pattern(spark, pattern):
    assert patterns.compile_pattern(spark, pattern, "start") is None


def test_parse_document_requires_exactly_one_json_value(spark):
    texts = [
        '{"a": 1}',
        ' {"a": 1}\n',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 2',
        '{"a": 1}]',
        "{'a': 1}",
        "",
        None,
    ]
    parsed_df = frame(spark, "t string", [(t,) for t in texts]).withColumn(
        "d", json_text.parse_document(F.col("t"))
    )
    assert [row.t for row in parsed_df.filter("d IS NOT NULL").collect()] == texts[:2]


def test_parses_iso_timestamps_to_utc(spark):
    expected_timestamps = {
        "2026-03-08T02:30:00+00:00": datetime(2026, 3, 8, 2, 30),
        "2026-01-01T00:00:00.000001+05:30": datetime(2025, 12, 31, 18, 30, 0, 1),
        "2026-01-01 10:00-0100": datetime(2026, 1, 1, 11),
        "2026-01-01T10:00:00": datetime(2026, 1, 1, 10),
        "2026-01-02": datetime(2026, 1, 2),
        "2026-02-30T00:00:00Z": None,
        "2026": None,
        "now": None,
    }
    assert evaluate_expression(
        spark, expected_timestamps, json_text.parse_utc_timestamp(F.col("t"))
    ) == list(expected_timestamps.values())


def test_parse_providers_normalizes_deduplicates_and_rejects_empty_list():
    assert parse_providers(" Vexlo, morqa,,dunik, VEXLO") == ("vexlo", "morqa", "dunik")
    with pytest.raises(InputError):
        parse_providers(" , ")
