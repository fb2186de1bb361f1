"""Test both sides of every rule family and profiling boundary against hand-computed results."""

import pytest

from firmfold import Catalog
from firmfold.model import HEADERS
from firmfold.operators import profiling
from firmfold.operators.reply_format import check_reply_format
from firmfold.operators.reshape import unpivot_sheet
from firmfold.rules import standard
from firmfold.rules.grading import FAIL, PASS, evaluate_rules
from firmfold.rules.ranges import evaluate_ranges
from firmfold.sinks.documents import build_markdown_tables
from tests.support import (
    make_candidate,
    frame,
    collect_sorted_rows,
    make_sheet_df,
    make_spec,
)

NULL_LIKE_VALUES = [None, "", " \t", " null ", "None", "NaN"]

# Rule family -> space-separated column names -> (passing values, failing values).
BOUNDARY_CASES = {
    "sign_rules": {
        "annual_profit": (
            ["-$7M", "0", "Break-even", "BREAKEVEN", "zero"],
            ["break even", "Not Found"],
        ),
        "yoy_growth_rate": (["-400%", "0"], ["zero", "flat"]),
        "net_promoter_score": (
            ["100.99", "-100.99", "0", "7 of 500"],
            ["101", "-101", "1,000", "high"],
        ),
        "burn_rate": (["-1", "0.01", "$5M"], ["0", "-0.0", "0 or 5", "low"]),
    },
    "percent_rules": {
        "market_share_percentage churn_rate employee_turnover": (
            ["0", "100%", "5 to 500"],
            ["-0.01", "100.01", "1,00,1", "most"],
        ),
        "yoy_growth_rate": (["-900%"], ["fast"]),
        "net_promoter_score": (["-100", "100"], ["-100.5", "100.5", "n/a"]),
        "revenue_mix": (
            ["60% / 40%", "33.3, 33.3, 33.4", "110 / -10", "50 / 50.0000000005"],
            ["100", "60-40", "60/41", "50 / 50.000000002", "mixed"],
        ),
        "brand_sentiment_score": (
            ["0", "100", "007", " NEUTRAL "],
            ["101", "0100", "-1", "9.5", "٣", "very positive"],
        ),
    },
    "year_rules": {
        "incorporation_year recent_funding_rounds event_participation emergency_preparedness case_studies": (
            ["1800", "2026", "2026, 2030", "1799 and 1999"],
            ["2027", "2027, 2020", "1799", "20200", "soon"],
        ),
        "recent_news layoff_history": (
            ["1900", "2026-12-31", "2200 jobs in 2020"],
            ["1899", "2027", "none yet"],
        ),
        "innovation_roadmap": (
            ["2026", "2199", "2026, 1799"],
            ["2025", "2030, 2025", "2200", "later"],
        ),
        "future_projections": (
            ["2027", "2030, 2027"],
            ["2026", "2030, 2026", "growth"],
        ),
        "exit_strategy_history": (
            ["independent", "IPO 2026", "IPO PLANNED 2030", "Acquired 2026, IPO 2030"],
            ["IPO 2027", "acquired 2027", "IPO 2020, 2027"],
        ),
    },
    "length_rules": {
        "short_name": (["x", "😀" * 50], ["x" * 51, "x" * 50 + " "]),
        "overview_text": (
            ["x" * 200, "x" * 199 + " ", "é" * 500],
            ["x" * 199, "x" * 501],
        ),
        "mission_statement": (["x" * 500], ["x" * 501]),
        "core_value_proposition sustainability_csr crisis_behavior": (
            ["x" * 2000],
            ["x" * 2001],
        ),
    },
}

PRIVATE_BOUNDARY_CASES = {
    "name category headquarters_address employee_size pain_points_addressed focus_sectors offerings_description"
    " core_value_proposition key_competitors ceo_name key_leaders sales_motion remote_policy_details"
    " strategic_priorities go_to_market_strategy board_members": (
        ["x", "Not Found"],
        NULL_LIKE_VALUES,
    ),
    "incorporation_year": (
        [" 1800 ", "2026.9", "01999"],
        ["1799.9", "2027", "1999.", "+1999", "9" * 30, None],
    ),
    "overview_text": (["😀" * 10], [" " + "x" * 9 + " ", None]),
    "website_url": (
        ["http://", " https://a"],
        ["HTTP://a", "www.a.example", "https:/a", None],
    ),
    "profitability_status": (
        ["Profitable", " Break-even", "Loss-making"],
        ["profitable", "Breakeven", None],
    ),
    "linkedin_url ceo_linkedin_url": (
        ["https://a", *NULL_LIKE_VALUES],
        ["Not Found", "a.example"],
    ),
    "decision_maker_access": (
        ["High", "Low ; ask", "Medium,\nlater", None],
        ["high", "High level", ",High"],
    ),
    "primary_contact_email contact_person_email": (
        ["a@b.c", "NULL"],
        ["a@b", "a b@c.d", "a@b@c.d", "a@b c.d"],
    ),
}


def make_sheet_and_expected_statuses(
    spark, boundary_cases: dict, **common_cells: str
) -> tuple:
    """Return a sheet with one record per case, followed by null-like records, and each case's expected (row_no, rule, status)."""
    cases = [
        (column, cell, status)
        for columns, cell_groups in boundary_cases.items()
        for column in columns.split()
        for status, cells in zip((PASS, FAIL), cell_groups, strict=True)
        for cell in cells
    ]
    expected = [
        (row_no, column, status) for row_no, (column, _, status) in enumerate(cases, 1)
    ]
    null_like_records = [
        dict.fromkeys(" ".join(boundary_cases).split(), cell)
        for cell in NULL_LIKE_VALUES
    ]
    return (
        make_sheet_df(
            spark,
            [{column: cell, **common_cells} for column, cell, _ in cases]
            + null_like_records,
        ),
        expected,
    )


@pytest.mark.parametrize("family", BOUNDARY_CASES)
def test_cell_rules_enforce_boundaries_and_skip_null_like_values(spark, family):
    sheet_df, expected = make_sheet_and_expected_statuses(spark, BOUNDARY_CASES[family])
    assert {rule for _, rule, _ in expected} == {
        rule.name for rule in standard.CELL_FAMILIES[family]
    }
    assert (
        collect_sorted_rows(
            evaluate_rules(sheet_df, standard.CELL_FAMILIES[family], this_year=2026),
            "row_no",
            "rule",
            "status",
        )
        == expected
    )


def test_private_company_rules_apply_only_to_private_companies(spark):
    sheet_df, expected = make_sheet_and_expected_statuses(
        spark, PRIVATE_BOUNDARY_CASES, nature_of_company="Private"
    )
    actual = collect_sorted_rows(
        standard.evaluate_private_companies(sheet_df, 2026), "row_no", "rule", "status"
    )
    assert len(actual) == 25 * len(expected) and not set(expected) - set(actual)

    company_types = [
        "Privately Held",
        "Subsidiary",
        "Partnership",
        "private",
        " Private",
        "Public",
        None,
    ]
    results_df = standard.evaluate_private_companies(
        make_sheet_df(
            spark,
            [{"nature_of_company": company_type} for company_type in company_types],
        )
    )
    assert collect_sorted_rows(results_df.select("row_no").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_recent_event_rules_require_twenty_populated_cells_and_event_specific_condition(
    spark,
):
    leadership_record = {
        "recent_news": "in 20250",
        "ceo_name": "A. O'Neil-Li ",
        "ceo_linkedin_url": "https://pronet.example/in/a",
    }
    cases = [
        (leadership_record, 20, {"leadership": PASS}),
        (leadership_record, 19, {"leadership": FAIL}),
        (leadership_record | {"ceo_name": "Zoë"}, 20, {"leadership": FAIL}),
        (
            leadership_record | {"ceo_linkedin_url": " https://pronet.example/in/a"},
            20,
            {"leadership": FAIL},
        ),
        (
            leadership_record | {"ceo_name": "none", "product_pipeline": "2025"},
            21,
            {"launch": PASS},
        ),
        (
            leadership_record | {"innovation_roadmap": "2025"},
            19,
            {"launch": FAIL, "leadership": FAIL},
        ),
        (
            leadership_record
            | {"recent_news": "2024, 2026", "product_pipeline": "2025"},
            20,
            {},
        ),
        (
            {"recent_funding_rounds": "2025", "valuation": "Not Found"},
            20,
            {"funding": PASS},
        ),
        ({"recent_funding_rounds": "2025", "valuation": None}, 30, {}),
        (
            {"exit_strategy_history": "ACQUIRED 2025", "name": "Acme"},
            20,
            {"exit": PASS},
        ),
        ({"exit_strategy_history": "Ipo 2025"}, 20, {"exit": FAIL}),
        ({"exit_strategy_history": "sold 2025", "name": "Acme"}, 20, {}),
    ]
    records = [
        cells
        | {f"more_{i}": "x" for i in range(cell_count - len(cells))}
        | {"net_margin_pct": "no attribute"}
        for cells, cell_count, _ in cases
    ]
    expected = [
        (row_no, *rule_status)
        for row_no, (*_, statuses) in enumerate(cases, 1)
        for rule_status in statuses.items()
    ]
    assert (
        collect_sorted_rows(
            standard.evaluate_recent_events(make_sheet_df(spark, records), 2025)
        )
        == expected
    )


def test_range_rules_enforce_rating_scales_and_accept_size_ranges(spark):
    cases = [
        ("website_rating", "0", PASS, 0, False),
        ("website_rating", "+1 0%", PASS, 10, False),
        ("website_rating", "10.01", FAIL, 10.01, False),
        ("website_rating", "-0.1", FAIL, -0.1, False),
        ("glassdoor_rating", "0.99", FAIL, 0.99, False),
        ("glassdoor_rating", "$1k", PASS, 1, False),
        ("indeed_rating", "5.0", PASS, 5, False),
        ("indeed_rating", "5.1", FAIL, 5.1, False),
        *(
            ("google_rating", cell, FAIL, None, False)
            for cell in ("3-4", "4+", ">4", "4 stars", "4.", "Not Found")
        ),
        ("employee_size", "1,000 - 2,000", PASS, 1000, True),
        ("employee_size", "10–20M people", PASS, 10, True),
        ("employee_size", "5-", PASS, 5, True),
        ("runway_months", ">18+ months", PASS, 18, False),
        ("valuation", "$0", PASS, 0, False),
        ("valuation", "-$0.5B", FAIL, -0.5, False),
        *(
            ("tam", cell, FAIL, None, False)
            for cell in ("-5-10", "USD 5", "5x-9", "5—9", "1e5", "٣")
        ),
    ]
    sheet_df = make_sheet_df(
        spark, [*({column: cell} for column, cell, *_ in cases), {"tam": "NULL"}]
    )
    assert collect_sorted_rows(evaluate_ranges(sheet_df)) == [
        (row_no, rule, *rest) for row_no, (rule, _, *rest) in enumerate(cases, 1)
    ]

    sizes_df = make_sheet_df(
        spark, [{"employee_size": cell} for cell in ("500", "1000-2000", "7 people")]
    )
    for parse_ranges, expected in [(False, [(500,), (500,)]), (True, [(7,), (1000,)])]:
        assert (
            collect_sorted_rows(
                profiling.compute_column_extremes(sizes_df, parse_ranges), "figure"
            )
            == expected
        )


def test_inferred_cell_types_are_checked_against_declared_column_types(spark):
    declared_types = {
        "name": "VARCHAR(9)",
        "short_name": "integer / DECIMAL",
        "category": "Decimal(3,1)",
        "website_url": "",
    }
    specs = [
        make_spec(sr_no, column, data_type=data_type)
        for sr_no, (column, data_type) in enumerate(declared_types.items(), 1)
    ]
    cells = ["NaN", " -007 ", "0.50", "1,200", "+1", ".5", "1.", "٣", None]
    sheet_df = make_sheet_df(
        spark,
        [dict.fromkeys(["name", "short_name", "category"], cell) for cell in cells],
    )
    assert collect_sorted_rows(
        profiling.check_type_conformance(
            sheet_df, Catalog.of(frame(spark, "attribute_specs", specs))
        )
    ) == [
        ("category", "decimal", 1, 1, 5, 5, 4),
        ("name", "text", 1, 1, 5, 2, 2),
        ("short_name", "integer", 1, 1, 5, 6, 3),
        ("website_url", "text", 0, 0, 0, 0, None),
    ]


def test_duplicate_records_require_exact_match_on_all_attributes(spark):
    acme = {"name": "Acme", "category": "a", "company_id": 7}
    near_duplicate_overrides = [
        {"category": "A"},
        {"category": "a "},
        {"short_name": ""},
        {"category": None, "short_name": "a"},
    ]
    records = [
        acme,
        {},
        *(acme | override for override in near_duplicate_overrides),
        acme | {"net_margin_pct": "5"},
        acme | {"company_id": 8},
    ]
    duplicates_df = profiling.find_duplicate_records(
        make_sheet_df(spark, [*records, {}, {"name": "null"}])
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, 8, 3, 2, "Acme"),
        (2, 9, 2, 2, None),
    ]


def test_coverage_requires_twenty_populated_cells_and_sorts_missing_columns_by_attribute_number(
    spark,
):
    specs = [
        make_spec(10, "a_late", nullability="Not Null"),
        make_spec(9, "z_early", nullability="NOT NULL"),
    ]
    specs += [make_spec(20 + i, f"more_{i}") for i in range(19)]
    base_record = {f"more_{i}": "x" for i in range(19)} | {
        "net_margin_pct": "no attribute"
    }
    sheet_df = make_sheet_df(
        spark,
        [
            base_record | {"a_late": "Not Found"},
            base_record | {"a_late": "none", "z_early": " "},
            {},
        ],
    )
    assert collect_sorted_rows(
        profiling.compute_record_coverage(
            sheet_df, Catalog.of(frame(spark, "attribute_specs", specs))
        )
    ) == [
        (1, 1, 20, True, ["z_early"]),
        (2, 2, 19, False, ["z_early", "a_late"]),
        (3, 3, 0, False, ["z_early", "a_late"]),
    ]


def test_unpivot_emits_every_attribute_per_record_and_preserves_values(spark, catalog):
    record = {
        "company_id": 7,
        "name": " Acme ",
        "countries": "NULL",
        "net_margin_pct": "5",
    }
    expected_cells = [
        (1, "Atomic", "Name", " Acme "),
        (2, "Atomic", "Incorporation_Year", ""),
    ]
    expected_cells.append((10, "Composite", "Countries", "NULL"))
    assert collect_sorted_rows(
        unpivot_sheet(make_sheet_df(spark, [record, record]), catalog)
    ) == [
        (row_no, sr_no, 7, "Basics", *rest, "sample_csv")
        for row_no in (1, 2)
        for sr_no, *rest in expected_cells
    ]


def test_markdown_tables_render_delivery_rows_in_arrival_order(spark):
    rows = [
        make_candidate(10, "1", " a\nb | c\n"),
        make_candidate(9, None, None, source=None),
        make_candidate(11, "x", "y", run_id=2),
    ]
    header = (
        "| ID | Category | A/C | Parameter | Research Output / Data | Source |\n"
        + "| --- " * 6
        + "|\n"
    )
    assert collect_sorted_rows(
        build_markdown_tables(frame(spark, "candidate_rows", rows)),
        "run_id",
        "row_count",
        "markdown",
    ) == [
        (
            1,
            2,
            header
            + "|  | Basics | Atomic | Label |  |  |\n| 1 | Basics | Atomic | Label | a b | c | site |",
        ),
        (2, 1, header + "| x | Basics | Atomic | Label | y | site |"),
    ]


def test_reply_format_check_counts_each_violation(spark, catalog):
    def make_table(
        *values: str, ids=(1, "02", 10), header=tuple(HEADERS.values())
    ) -> str:
        lines = (
            f"| {raw_id} | c | Atomic | p |{value}| s |"
            for raw_id, value in zip(ids, values, strict=True)
        )
        return "\r\n".join([f"|{'|'.join(header)}|", "|:--|--:|", *lines])

    all_columns = list(HEADERS)
    expected_by_body = {
        make_table("a", '"b|c"', "[d] (e)")
        + "||  \n \n": (3, 0, [], 0, 0, 0, True, True),
        "Sure:\n```\n"
        + make_table("a", "b", "c")
        + "\n ```": (3, 3, [], 0, 0, 0, True, False),
        make_table("a | b", " ", "see [](x)"): (3, 0, [], 1, 1, 1, True, False),
        make_table("```", "b", "c", "d", ids=(1, 2, 10, 10)): (
            4,
            0,
            [],
            0,
            0,
            1,
            False,
            False,
        ),
        make_table("a", "b", "c", "d", ids=(1, 2, 10, "x")): (
            4,
            0,
            [],
            0,
            0,
            0,
            False,
            False,
        ),
        make_table("a", "b", "c", header=("id", "Source")): (
            3,
            0,
            all_columns[1:5],
            3,
            3,
            0,
            True,
            False,
        ),
        make_table(ids=()): (0, 0, [], 0, 0, 0, False, False),
        "| ID |": (0, 0, all_columns, 0, 0, 0, False, False),
        None: (0, 0, all_columns, 0, 0, 0, False, False),
    }
    violations_df = check_reply_format(
        frame(spark, "response_id int, body string", list(enumerate(expected_by_body))),
        catalog,
    )
    assert collect_sorted_rows(violations_df) == [
        (response_id, *counts)
        for response_id, counts in enumerate(expected_by_body.values())
    ]
