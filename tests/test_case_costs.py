"""Tests that a rule case's query plan includes only the work its conditions require."""

from firmfold.rules.cases import evaluate_cases
from firmfold.rules.configured import RuleBook
from tests.support import frame, get_physical_plan, collect_sorted_rows, make_sheet_df


def test_cases_without_measure_skip_number_extraction_and_find_first_row_by_hash_aggregate(
    spark,
):
    records = [
        {"nature_of_company": nature, "name": "Acme 24"}
        for nature in ("Public", "Private", "Private")
    ]
    case = {
        "case_id": "a",
        "family": "private",
        "rule": "name",
        "column_name": "name",
        "expected": "PASS",
    }
    rule_book = RuleBook(make_sheet_df(spark, records), frame(spark, "sheet_rules", []))
    results_df = evaluate_cases(
        rule_book,
        frame(spark, "rule_cases", [case]),
        frame(spark, "url_probes", []),
        2026,
    )
    plan = get_physical_plan(results_df)
    assert "regexp_extract_all" not in plan
    assert "partial_min(row_no" in plan
    assert collect_sorted_rows(results_df, "row_no", "verdict") == [(2, "passed")]
