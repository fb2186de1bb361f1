"""Test custom rules, band thresholds, very long cells, and sheets with missing columns or labels as headers."""

import contextlib
import csv
import io
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmfold import Catalog, InputError
from firmfold.model import OPTIONAL_COLUMNS
from firmfold.operators.strict import find_field_issues, validate_wide_records
from firmfold.plans.sheets import report_quality, report_uploaded_sheets
from firmfold.queries import expected_sql, exports, rules
from firmfold.rules.configured import RuleBook
from firmfold.rules.grading import (
    ACCEPTABLE,
    FAIL,
    PASS,
    WARNING,
    Rule,
    evaluate_rules,
    require,
)
from firmfold.rules.standard import MARGIN_BANDS, RATE_BANDS, RATIO_BANDS
from firmfold.sources.tables import SCHEMAS
from tests.support import (
    NOON,
    make_candidate,
    get_data_dir,
    frame,
    collect_sorted_rows,
    make_sheet_df,
    make_spec,
    diff_against_sql,
    read_table_rows,
)


def test_custom_rules_evaluate_arbitrary_columns(spark):
    sheet_df = make_sheet_df(
        spark,
        [
            {"Head. count": cell, "name": "Est. 2031"}
            for cell in ("1,200", "3", "many", "NULL")
        ],
    )
    custom_rules = [
        Rule("Head. count", {"number >= 10": PASS, "number > 0": WARNING}),
        *require("years[0] <= this_year", "name", "gone"),
    ]
    results_df = evaluate_rules(sheet_df, custom_rules, this_year=2031)
    assert collect_sorted_rows(
        results_df.filter("rule != 'name'"), "row_no", "status"
    ) == [(1, PASS), (2, WARNING), (3, FAIL)]
    assert (
        collect_sorted_rows(results_df.filter("rule = 'name'"), "status")
        == [(PASS,)] * 4
    )


def test_quality_report_lists_rules_skipped_for_missing_columns(spark, output):
    rules_df = frame(
        spark,
        "sheet_rules",
        [{"rule_id": "u", "family": "url", "column_name": "logo_url", "pattern": ".*"}],
    )
    folder = report_quality(
        make_sheet_df(spark, [{"short_name": "Acme", "incorporation_year": "2030"}]),
        rules_df,
        output,
        2026,
    )
    outcomes = collect_sorted_rows(
        folder.table("rule_outcomes"), "rule", "passed", "failed"
    )
    assert outcomes == [("incorporation_year", 0, 1), ("short_name", 1, 0)]
    skipped = {
        (entry["family"], entry["rule"]) for entry in folder.report["skipped_rules"]
    }
    assert {
        ("url_format_rules", "u"),
        ("margin_bands", "net_margin_pct"),
        ("recency_rules", "exit"),
    } <= skipped


def test_quality_report_rejects_sheet_without_records_or_core_columns(spark, output):
    rules_df = frame(spark, "sheet_rules", [])
    with pytest.raises(InputError, match="no records"):
        report_quality(make_sheet_df(spark, []), rules_df, output)
    with pytest.raises(InputError, match="website_url"):
        report_quality(make_sheet_df(spark, [{}]).drop("website_url"), rules_df, output)


def copy_tables_with_sheet(data_dir, records, target_dir):
    """Copy the input tables to the target directory, replacing the flat sheet's rows with the given records."""
    for table in SCHEMAS:
        shutil.copyfile(f"{data_dir}/{table}.parquet", target_dir / f"{table}.parquet")
    sheet_table = pa.Table.from_pylist(
        records, pq.read_schema(f"{data_dir}/company_sheet.parquet")
    )
    pq.write_table(sheet_table, target_dir / "company_sheet.parquet")
    return str(target_dir)


def test_export_quality_report_matches_flat_sheet_report(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    columns = [
        spec["column_name"]
        for spec in sorted(
            read_table_rows(data_dir, "attribute_specs"), key=lambda s: int(s["sr_no"])
        )
    ]
    values_by_company = dict(exports.flat_sheet_export(spark, data_dir).collect())
    export_rows = sorted(
        read_table_rows(data_dir, "export_rows"), key=lambda row: row["line_no"]
    )
    ordered_companies = dict.fromkeys(
        name
        for row in export_rows
        if (name := (row["company_name"] or "").strip()) in values_by_company
    )
    records = [
        {
            "row_no": row_no,
            "company_id": row_no,
            "exported_at": NOON,
            **dict(zip(columns, values_by_company[name])),
        }
        for row_no, name in enumerate(ordered_companies, 1)
    ]
    report = rules.export_quality_report(spark, data_dir).toArrow()
    assert (
        diff_against_sql(
            report,
            expected_sql("sheet_quality_report"),
            copy_tables_with_sheet(data_dir, records, tmp_path),
        )
        == {}
    )


def decode_latin1(content):
    for encoding in ("utf-8-sig", "cp1252"):
        with contextlib.suppress(UnicodeDecodeError):
            return content.decode(encoding)
    return content.decode("latin-1")


def test_aggregated_upload_reports_match_report_on_combined_records(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    specs = sorted(
        read_table_rows(data_dir, "attribute_specs"), key=lambda s: -int(s["sr_no"])
    )
    columns = [*(s["column_name"] for s in specs), *OPTIONAL_COLUMNS]
    column_by_header = {s["parameter"].lower(): s["column_name"] for s in specs} | dict(
        zip(columns, columns)
    )
    records = []
    for file in (
        file
        for file in read_table_rows(data_dir, "input_files")
        if file["kind"] == "sheet"
    ):
        reader = csv.reader(io.StringIO(decode_latin1(file["content"]), newline=""))
        mapped_columns = [
            column_by_header.get(header.strip().lower()) for header in next(reader, [])
        ]
        for record_no, cells in enumerate(filter(None, reader), 1):
            records.append(
                {
                    "row_no": file["upload_id"] * 10_000 + record_no,
                    **dict(reversed([*zip(mapped_columns, cells)])),
                }
            )
    totals_df = (
        rules.uploaded_sheet_quality(spark, data_dir)
        .groupBy("family", "rule")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("checked", "passed", "acceptable", "warned", "failed")
            ),
            F.expr("min(upload_id * 10000 + first_failed_record) AS first_failed_row"),
        )
    )
    combined_data_dir = copy_tables_with_sheet(data_dir, records, tmp_path)
    assert (
        diff_against_sql(
            totals_df.toArrow(), expected_sql("sheet_quality_report"), combined_data_dir
        )
        == {}
    )


def test_uploaded_sheets_are_mapped_by_header_and_validated_per_file(
    spark, specs, output
):
    csv_contents = [
        " INCORPORATION_YEAR ,Name,Incorporation_Year,Colour\n1999,Acme,2999,red\n\n2030\n",
        "net_margin_pct,incorporation_year\n0,soon,surplus\n",
        "name\n",
    ]
    uploads_df = frame(
        spark,
        "input_files",
        [
            (upload_id, "sheet", f"{upload_id}.csv", text.encode())
            for upload_id, text in enumerate(csv_contents)
        ],
    )
    folder = report_uploaded_sheets(
        uploads_df, specs, frame(spark, "sheet_rules", []), output, 2026
    )
    assert collect_sorted_rows(
        folder.table("rule_outcomes"),
        "upload_id",
        "rule",
        "checked",
        "failed",
        "first_failed_record",
    ) == [
        (0, "incorporation_year", 2, 1, 2),
        (1, "incorporation_year", 1, 1, 1),
        (1, "net_margin_pct", 1, 0, None),
    ]
    assert collect_sorted_rows(
        folder.table("files"), "upload_id", "unmapped_headers"
    ) == [(0, ["Colour"]), (1, []), (2, [])]
    assert folder.report == {
        "files": 3,
        "files_without_records": 1,
        "files_without_core_columns": 3,
        "bad_rules": {},
    }


def test_cells_with_100k_items_are_fully_validated(spark):
    valid_cell = ",".join(["Peru"] * 100_000)
    columns = ["operating_countries", "partnership_ecosystem", "industry_associations"]
    sheet_df = make_sheet_df(
        spark,
        [dict.fromkeys(columns, cell) for cell in (valid_cell, valid_cell + ",/")],
    )
    configured_rules = [
        rule
        for rule in read_table_rows(get_data_dir("sf0.001"), "sheet_rules")
        if rule["column_name"] in columns
    ]
    custom_rule = {
        "rule_id": "own",
        "family": "custom",
        "column_name": columns[0],
        "selector": "^(P|e|r|u|,)+",
        "pattern": r"(\w+,?)*+",
    }
    rule_book = RuleBook(
        sheet_df, frame(spark, "sheet_rules", [*configured_rules, custom_rule])
    )
    assert (
        collect_sorted_rows(rule_book.list_formats(), "row_no", "status")
        == [(1, PASS)] * 3 + [(2, FAIL)] * 3
    )
    assert collect_sorted_rows(
        rule_book.custom_outcomes(), "selected", "passed", "first_failed_row"
    ) == [(2, 1, 2)]

    specs = [
        make_spec(1, columns[0], regex_pattern=r"^\w+(,\w+)*$"),
        make_spec(2, columns[1], regex_pattern="Peru"),
    ]
    catalog = Catalog.of(frame(spark, "attribute_specs", specs))
    assert collect_sorted_rows(
        validate_wide_records(sheet_df, catalog), "row_no", "error_count"
    ) == [(1, 0), (2, 1)]
    rows = [
        make_candidate(1, "1", valid_cell),
        make_candidate(2, "1", valid_cell + ",/", run_id=2),
        make_candidate(3, "2", "Chad"),
        make_candidate(4, "2", valid_cell),
    ]
    issues = collect_sorted_rows(
        find_field_issues(frame(spark, "candidate_rows", rows), catalog),
        "row_id",
        "issue",
    )
    assert issues == [(2, "regex mismatch"), (3, "regex mismatch")]


THRESHOLD_CASES = {
    "cac_ltv_ratio": {
        PASS: ["0", "0.2", "0.5"],
        WARNING: ["0.01", "0.19", "0.51", "1"],
        FAIL: ["-0.1", "1.01", "∞"],
    },
    "burn_multiplier": {
        PASS: ["0"],
        ACCEPTABLE: ["0.01", "1.5"],
        WARNING: ["1.51", "1.99"],
        FAIL: ["-0.1", "2", "x"],
    },
    "fixed_vs_variable_pay": {
        PASS: ["1:99", "99:1"],
        ACCEPTABLE: ["100:0", "FIXED only"],
        WARNING: ["0:100"],
        FAIL: ["50:51", "50/50"],
    },
    "churn_rate": {
        PASS: ["0", "4.99%", "5.01", "99.99"],
        WARNING: ["<5%"],
        FAIL: ["-0.01", "100", "5 or so", "1.234"],
    },
    "employee_turnover": {
        PASS: ["0", "19.9", "20.1", "99.9"],
        WARNING: ["20% a year"],
        FAIL: ["-1", "100", "low"],
    },
    "customer_concentration_risk": {
        PASS: ["0", "49.9", "50.1", "99.9"],
        WARNING: ["50"],
        FAIL: ["-1", "100"],
    },
    "r_and_d_investment": {
        PASS: ["0.1", "99.9"],
        ACCEPTABLE: ["100.1"],
        WARNING: ["0", "100"],
        FAIL: ["-0.1"],
        None: ["x"],
    },
    "sales_marketing_spend_pct": {
        PASS: ["-1", "0.1", "99.9"],
        ACCEPTABLE: ["100.1"],
        WARNING: ["0", "100"],
        None: ["x"],
    },
    "operating_margin_pct": {
        PASS: ["-101", "-99", "99", "101"],
        ACCEPTABLE: ["0"],
        WARNING: ["-100", "100"],
        None: ["x"],
    },
    "net_margin_pct": {
        PASS: ["-101", "-99", "99", "101"],
        ACCEPTABLE: ["0"],
        WARNING: ["-100", "100"],
        None: ["x"],
    },
    "ebitda_margin_pct": {
        PASS: ["-101", "-99", "100"],
        ACCEPTABLE: ["0"],
        WARNING: ["-100", "100.1"],
        None: ["x"],
    },
    "customer_payback_period": {
        PASS: ["1", "11", "13", "23.9"],
        ACCEPTABLE: ["12"],
        WARNING: ["0", "24"],
        FAIL: ["Infinite"],
    },
}


def test_band_rules_classify_values_on_both_sides_of_each_threshold(spark):
    expected = [
        (column, cell, status)
        for column, bands in THRESHOLD_CASES.items()
        for status, cells in bands.items()
        for cell in cells
    ]
    sheet_df = make_sheet_df(spark, [{column: cell} for column, cell, _ in expected])
    results_df = evaluate_rules(sheet_df, [*RATIO_BANDS, *RATE_BANDS, *MARGIN_BANDS])
    assert [
        row[1:]
        for row in collect_sorted_rows(results_df, "row_no", "rule", "cell", "status")
    ] == expected


def test_custom_rules_report_each_outcome(spark):
    sheet_df = make_sheet_df(
        spark, [{"name": name} for name in ("NULL", " a1 ", None, "b", "a", "a")]
    )
    rule_configs = [
        ("name", "a", r"a\d"),
        ("name", None, r"\w+"),
        ("name", "z", None),
        ("name", None, "("),
        ("gone", None, "("),
    ]
    rule_rows = [
        dict(
            zip(["column_name", "selector", "pattern"], rule),
            rule_id=str(i),
            family="custom",
        )
        for i, rule in enumerate(rule_configs)
    ]
    assert collect_sorted_rows(
        RuleBook(sheet_df, frame(spark, "sheet_rules", rule_rows)).custom_outcomes()
    ) == [
        ("0", "fail", 3, 1, 2, 2, 5),
        ("1", "pass", 4, 4, 0, 2, None),
        ("2", "no_sample", 0, 0, 0, None, None),
        ("3", "bad_rule", 0, 0, 0, None, None),
        ("4", "missing_column", 0, 0, 0, None, None),
    ]


def test_namesake_rules_report_each_outcome(spark):
    records = [
        (1, "Ajax", "old"),
        (1, "Ajax One", "SMB"),
        (2, "AJAX Two", "Startup"),
        (3, "Bolt", "SMB"),
        (4, "Bolt", "Startup"),
        (5, "Core A", "SMB"),
        (6, "Core B", "NULL"),
        (7, "Dune", None),
        (8, None, "SMB"),
    ]
    sheet_df = make_sheet_df(
        spark,
        [dict(zip(["company_id", "name", "category"], record)) for record in records],
    )
    column_by_selector = {
        "ajax": "category",
        "bolt": "category",
        "core": "category",
        "dune": "category",
        "jax": "gone",
    }
    rule_rows = [
        {
            "rule_id": selector,
            "family": "namesake",
            "selector": selector,
            "compare_columns": [column],
        }
        for selector, column in column_by_selector.items()
    ]
    assert collect_sorted_rows(
        RuleBook(sheet_df, frame(spark, "sheet_rules", rule_rows)).namesake_outcomes()
    ) == [
        ("ajax", 2, 2, 1, "pass"),
        ("bolt", 2, 1, 1, "duplicate_names"),
        ("core", 2, 2, 0, "no_difference"),
        ("dune", 1, 1, 0, "too_few"),
        ("jax", 2, 2, 0, "missing_column"),
    ]
