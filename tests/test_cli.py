"""End-to-end CLI tests that run jobs on input files and check the exit status and report."""

import json
from pathlib import Path

import pytest

from firmfold.cli import main
from firmfold.model import CORE_COLUMNS
from tests.support import get_data_dir, read_table_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(job, *options):
        status = main(
            [
                job,
                "--tables",
                get_data_dir("sf0.001"),
                "--output",
                str(tmp_path / job),
                *map(str, options),
            ],
            spark,
        )
        captured = capsys.readouterr()
        return status, json.loads(captured.out) if captured.out else captured.err

    return run_command


@pytest.fixture
def sheet_file(tmp_path):
    (tmp_path / "attributes.csv").write_text("ID,column_name\n1,name\n2,short_name\n")
    return tmp_path / "attributes.csv"


def test_pipeline_runs_from_candidates_to_quality_report(run):
    status, consolidate_report = run(
        "consolidate", "--method", "llm", "--strict", "--first-id", 10
    )
    assert (status, consolidate_report["consolidation_method"]) == (
        0 if consolidate_report["passed"] else 1,
        "llm",
    )
    status, format_report = run(
        "format-sheet", "--input", consolidate_report["outputs"]["long_csv"]
    )
    assert (status, format_report["company_count"]) == (
        0,
        consolidate_report["record_count"],
    )
    status, quality_report = run(
        "report-quality",
        "--sheet",
        format_report["outputs"]["flat_csv"],
        "--year",
        2026,
    )
    assert (
        status == 0
        and Path(quality_report["outputs"]["rule_outcomes"], "_SUCCESS").exists()
    )


def test_reads_attribute_specs_and_companies_from_files(run, sheet_file, tmp_path):
    (tmp_path / "companies.json").write_text('[{"company_name": "Nobody"}]')
    options = [
        "--specs",
        sheet_file,
        "--companies",
        tmp_path / "companies.json",
        "--providers",
        "dunik",
    ]
    assert run("collect", *options)[1]["failed_calls"] == 1
    assert run("research", *options)[1]["provider_coverage"] == {"failed": 1}


def test_converts_csv_and_payload_files_to_wide_records(run, sheet_file, tmp_path):
    (tmp_path / "wide.csv").write_bytes(b"a,b\nCaf\xe9,C\n")
    assert (
        run("import-wide", "--specs", sheet_file, "--input", tmp_path / "wide.csv")[1][
            "record_count"
        ]
        == 1
    )
    (tmp_path / "payloads").mkdir()
    (tmp_path / "payloads" / "Acme.json").write_text(
        '{"company_name": "Acme", "rows": []}'
    )
    status, report = run(
        "consolidate-payloads", "--specs", sheet_file, "--input", tmp_path / "payloads"
    )
    assert (status, report["record_count"], report["row_issues"]) == (1, 1, 4)


def test_invalid_input_exits_with_descriptive_error(run, tmp_path):
    (tmp_path / "companies.json").write_text('"Acme"')
    status, message = run("collect", "--companies", tmp_path / "companies.json")
    assert status == 2 and "not a list of companies" in message


def test_quality_reports_accept_sheet_with_label_headers(run, tmp_path):
    labels = {
        row["column_name"]: row["parameter"]
        for row in read_table_rows(get_data_dir("sf0.001"), "attribute_specs")
    }
    (tmp_path / "sheet.csv").write_text(
        ",".join(f'"{labels[name]}"' for name in CORE_COLUMNS)
        + "\nAcme,A,SMB,1999,x,x\n"
    )
    assert run("report-quality", "--sheet", tmp_path / "sheet.csv")[0] == 0
    assert (
        run("report-uploads", "--input", tmp_path / "sheet.csv")[1][
            "files_without_core_columns"
        ]
        == 0
    )
    report = run(
        "audit-links", "--sheet", tmp_path / "sheet.csv", "--store", tmp_path / "probes"
    )[1]
    assert (report["links"], report["broken_links"], report["urls_fetched"]) == (
        1,
        1,
        0,
    )


def test_retry_refresh_and_audit_commands_report_counts(run, sheet_file, tmp_path):
    assert (
        run("retry", "--specs", sheet_file, "--retry-limit", 0)[1]["retries_run"] == 0
    )
    report = run(
        "refresh", "--specs", sheet_file, "--published", tmp_path / "published"
    )[1]
    assert report["records"]["inserted"] == report["record_count"] > 0
    table_options = (
        "--wide-table",
        f"wide_{tmp_path.name}",
        "--payload-table",
        f"payloads_{tmp_path.name}",
    )
    audit_report = run(
        "audit-published",
        "--specs",
        sheet_file,
        "--published",
        tmp_path / "published",
        *table_options,
    )[1]
    assert sum(audit_report["audited_values"].values()) == 2 * report["record_count"]


def test_call_command_uses_configured_client(run, sheet_file, tmp_path):
    (tmp_path / "companies.json").write_text('[{"company_name": "Acme"}]')
    options = [
        "--specs",
        sheet_file,
        "--companies",
        tmp_path / "companies.json",
        "--providers",
        "dunik",
    ]
    # operator.concat acts as a stub client: its response is the provider name followed by the request.
    report = run(
        "call",
        *options,
        "--client",
        "operator:concat",
        "--calls-per-second",
        50,
        "--retry-limit",
        0,
    )[1]
    assert {
        stage: counts["dunik"]["sent"] for stage, counts in report["calls"].items()
    } == {"profile": 1, "collect": 2, "consolidate": 0}
