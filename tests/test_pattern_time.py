"""Tests that no configured regex can stall a job (ReDoS). The pathological patterns and values are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from firmfold import Catalog
from firmfold.functions import patterns
from firmfold.functions.pattern_shape import (
    to_re2_pattern,
    backtracks_linearly,
    parse_regex,
)
from firmfold.operators.strict import find_field_issues, validate_wide_records
from firmfold.rules.configured import RuleBook
from firmfold.sources.tables import read_catalog
from tests.support import (
    make_candidate,
    get_data_dir,
    frame,
    collect_sorted_rows,
    make_sheet_df,
    make_spec,
)

REDOS_PATTERN = r"(a|aa)+\1(?<!b)c"


@pytest.fixture(autouse=True)
def short_trials(monkeypatch):
    monkeypatch.setattr(patterns, "TRIAL_SECONDS", 0.2)


@pytest.mark.parametrize(
    ("pattern", "wholly", "at_start", "anywhere"),
    [
        (r"\d+", True, True, True),
        (r"\d+%", True, True, False),
        (r"^\d+%", True, True, True),
        (r"[\w.]+@[\w.]+\.\w+", True, True, False),
        (r"\d*\w*x", False, False, False),
        (r"\d*[a-z]*x", True, True, False),
        (r"[一-龥]*\w*x", False, False, False),
        (r"(?i)a*A*x", False, False, False),
        (r".*x.*", False, True, False),
        ("a?" * 30 + "a" * 30, False, False, False),
    ],
)
def test_only_patterns_with_bounded_backtracking_are_classified_as_linear(
    pattern, wholly, at_start, anywhere
):
    anchor_modes = [(True, True), (True, False), (False, False)]
    assert [
        backtracks_linearly(parse_regex(pattern), *anchors) for anchors in anchor_modes
    ] == [wholly, at_start, anywhere]


@pytest.mark.parametrize(
    "pattern",
    [r"(a)\1", "(?=a)", "(?<!a)b", r"\bx", "a++", "(?>a)", "(?m)^a", "a(?i:b)"],
)
def test_parse_regex_returns_none_for_unsupported_constructs(pattern):
    assert parse_regex(pattern) is None


def test_re2_matches_backtracking_engine_on_random_patterns():
    rng = random.Random(4)
    atoms = ["a", "É", ".", r"\d", r"\s", r"\S", "[^a]", "[a-é]", r"\.", "\n"]
    quantifiers = ["", "", "", "*", "+", "?", "{2}", "{,2}", "{1,}", "*?"]

    def generate_pattern(depth: int) -> str:
        items = (
            (
                f"({generate_pattern(depth - 1)})"
                if depth and rng.random() < 0.4
                else rng.choice(atoms)
            )
            for _ in range(2)
        )
        return rng.choice(["", "|"]).join(
            item + rng.choice(quantifiers) for item in items
        )

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé٣.\n", repeat=length)
    ]
    for _ in range(100):
        pattern = (
            rng.choice(["", "(?i)", "(?s)"])
            + rng.choice(["", "^"])
            + generate_pattern(2)
            + rng.choice(["", "$"])
        )
        re2_matches = pc.match_substring_regex(
            pa.array(texts), to_re2_pattern(parse_regex(pattern))
        ).to_pylist()
        assert re2_matches == [
            bool(re.search(pattern, text)) for text in texts
        ], pattern


def test_pattern_compilation_cost_is_bounded(spark):
    assert patterns.compile_pattern(spark, "((a{999}){999}){999}", "whole") is None
    assert not patterns.compile_pattern(
        spark, r"\d{99}-\d{99}-\d{99}-\d{99}", "whole"
    ).on_heap
    assert patterns.compile_pattern(
        spark, "|".join(f"{n * n:x}" for n in range(2000)), "anywhere"
    ).on_heap


def test_sample_attribute_patterns_all_run_in_jvm(spark):
    assert not any(
        pattern.on_heap
        for pattern in read_catalog(spark, get_data_dir("sf0.001")).patterns.values()
    )


def test_pathological_patterns_match_full_values_correctly_or_are_flagged_as_bad_rules(
    spark,
):
    values = ["a" * 300_000 + "!c", "a" * 300_000, "so so"]
    rule_patterns = {
        "exponential": "(a+)+",
        "cubic": "a*a*a*",
        "harmless": r"(\w+) \1",
        "hostile": REDOS_PATTERN,
        "broken": "(a",
    }
    rules = [
        {"rule_id": name, "family": "custom", "column_name": "name", "pattern": p}
        for name, p in rule_patterns.items()
    ]
    rules += [
        {
            "rule_id": family,
            "family": family,
            "column_name": "name",
            "pattern": REDOS_PATTERN,
        }
        for family in ("url", "list")
    ]
    rule_book = RuleBook(
        make_sheet_df(spark, [{"name": value} for value in values]),
        frame(spark, "sheet_rules", rules),
    )
    assert collect_sorted_rows(
        rule_book.custom_outcomes(), "rule_id", "outcome", "passed", "failed"
    ) == [
        ("broken", "bad_rule", 0, 0),
        ("cubic", "fail", 1, 2),
        ("exponential", "fail", 1, 2),
        ("harmless", "fail", 1, 2),
        ("hostile", "bad_rule", 0, 0),
    ]
    assert rule_book.url_formats().isEmpty() and rule_book.list_formats().isEmpty()
    assert rule_book.bad_rules == {
        "broken": "malformed",
        "hostile": "too slow",
        "url": "too slow",
        "list": "too slow",
    }


def test_pathological_attribute_pattern_is_reported_and_rejects_no_values(spark):
    spec_rows = [
        make_spec(1, "name", regex_pattern=REDOS_PATTERN),
        make_spec(2, "category", regex_pattern=r"(?!x)"),
        make_spec(3, "z"),
    ]
    catalog = Catalog.of(frame(spark, "attribute_specs", spec_rows))
    value = "a" * 100 + "!c"
    candidates_df = frame(
        spark,
        "candidate_rows",
        [make_candidate(1, "1", value), make_candidate(2, "2", "x")],
    )
    with pytest.warns(UserWarning, match="takes too long"):
        assert collect_sorted_rows(
            find_field_issues(candidates_df, catalog), "sr_no", "issue"
        ) == [(2, "regex mismatch")]
        errors_df = validate_wide_records(
            make_sheet_df(spark, [{"name": value, "category": "x", "z": "x"}]), catalog
        )
    assert collect_sorted_rows(errors_df, "message") == [("Category: regex mismatch",)]
    assert catalog.bad_patterns() == {"name": "too slow"}
