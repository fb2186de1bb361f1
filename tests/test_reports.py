"""Test candidate reports against hand-computed results on small datasets with ties and nulls."""

from firmfold.operators.golden import build_change_report
from firmfold.operators.insights import (
    find_attribute_conflicts,
    build_provider_scorecard,
)
from firmfold.operators.review import audit_picks
from firmfold.operators.strict import find_enum_issues
from firmfold.operators.validation import summarize_issues
from tests.support import make_candidate, frame, collect_sorted_rows

CANDIDATE_VALUES = [
    ("vexlo", "1", " Acme "),
    ("morqa", "1", "ACME"),
    ("dunik", "1", "Abc"),
    ("dunik", "1", "Abc"),
    ("vexlo", "2", "2001"),
    ("morqa", "2", "1999"),
    ("dunik", "2", None),
    ("vexlo", "10", "n/a"),
    ("morqa", "10", "Peru; Mars;; Venus"),
    ("dunik", "99", "stray"),
]


def make_candidates_df(spark):
    rows = [
        make_candidate(row_id, raw_id, value, provider=provider)
        for row_id, (provider, raw_id, value) in enumerate(CANDIDATE_VALUES)
    ]
    return frame(spark, "candidate_rows", rows)


def test_conflicts_count_distinct_providers_and_break_ties_by_value(spark, catalog):
    assert collect_sorted_rows(
        find_attribute_conflicts(make_candidates_df(spark), catalog)
    ) == [("Acme", 1, 2, 3, "acme", 2), ("Acme", 2, 2, 2, "1999", 1)]


def test_scorecard_breaks_ties_by_first_row_and_ignores_unknown_ids(spark, catalog):
    assert collect_sorted_rows(
        build_provider_scorecard(make_candidates_df(spark), catalog)
    ) == [
        ("dunik", "Basics", 3, 1, 1 / 3, 0, 0),
        ("morqa", "Basics", 3, 0, 0, 1, 1),
        ("vexlo", "Basics", 3, 1, 1 / 3, 2, 0),
    ]


def test_change_report_compares_against_latest_export_row(spark, catalog):
    candidates_df = make_candidates_df(spark).union(
        frame(
            spark, "candidate_rows", [make_candidate(20, "1", "-", company_name="Bolt")]
        )
    )
    lines = [
        ("Acme", "1", "Old"),
        (" Acme", "1", "Acme"),
        ("Acme", "2", "1999"),
        ("Acme", "10", None),
        ("Bolt", "1", "B"),
        ("Gone", "1", "G"),
    ]
    export_rows = [
        dict(zip(["company_name", "id", "value"], line), line_no=line_no)
        for line_no, line in enumerate(lines)
    ]
    assert collect_sorted_rows(
        build_change_report(
            candidates_df, frame(spark, "export_rows", export_rows), catalog
        )
    ) == [
        ("Acme", 2, "1999", "2001", "changed"),
        ("Acme", 10, None, "Peru; Mars;; Venus", "filled"),
        ("Bolt", 1, "B", None, "lost"),
    ]


def test_audit_picks_assigns_each_verdict(spark):
    picks = [
        (1, "Acme", " site"),
        (1, "Abc", None),
        (1, "acme", "site"),
        (1, None, "site"),
        (2, "", "site"),
        (2, "Abc", "site"),
    ]
    schema = "review_id long, row_pos int, company_name string, sr_no long, value string, source string"
    picks_df = frame(
        spark,
        schema,
        [(1, row_pos, "Acme", *pick) for row_pos, pick in enumerate(picks)],
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            audit_picks(picks_df, make_candidates_df(spark)), "row_pos", "verdict"
        )
    ]
    assert verdicts == [
        "copied",
        "wrong_source",
        "invented",
        "placeholder",
        "copied",
        "invented",
    ]


def test_issue_summary_sorts_messages_by_id_and_row_and_truncates_to_limit(
    spark, catalog
):
    messages = [
        "ID 1: duplicate row for ID",
        "ID 2: row#3: field cannot be empty",
        "ID 2: missing row",
        "ID 10: missing row",
    ]
    assert collect_sorted_rows(
        summarize_issues(make_candidates_df(spark), catalog, shown=4)
    ) == [(1, "Acme", "dunik", 5, [1, 2, 10, 99], messages)]


def test_enum_issue_positions_skip_blank_items(spark, catalog):
    assert collect_sorted_rows(
        find_enum_issues(make_candidates_df(spark), catalog)
    ) == [(8, 2, 10, "Mars"), (8, 3, 10, "Venus")]
