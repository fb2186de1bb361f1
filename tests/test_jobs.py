"""Tests for batch job outputs, reports and input validation on a small synthetic research run."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from firmfold import InputError, OutputFolder
from firmfold.model import HEADERS
from firmfold.operators.export_contract import run_export_checks
from firmfold.operators.validation import count_delivery_issues
from firmfold.plans import consolidate as consolidation
from firmfold.plans import incremental, intake, sheets
from firmfold.plans.collect import collect_payloads, merge_payload_files
from firmfold.plans.company_files import read_company_file, write_company_files
from firmfold.plans.consolidate import (
    consolidate,
    consolidate_payloads,
    read_profile_rows,
    repair_export,
)
from firmfold.plans.publish import PAYLOAD_TABLE, UNREADABLE_TABLE, WIDE_TABLE, publish
from firmfold.plans.refill import run_refills, validate_and_quarantine
from firmfold.plans.refresh import publish_export, refresh_published
from firmfold.plans.research import collect_with_retries, research
from firmfold.sources.csv_files import read_flat_sheet, read_long_csv
from firmfold.sources.payloads import read_payload_folder, read_payload_lines
from tests.support import (
    NOON,
    SPECS,
    make_answer,
    make_candidate,
    frame,
    collect_sorted_rows,
    settings,
    make_spec,
)

HEADER = "| " + " | ".join(HEADERS.values()) + " |\n"


def read_json_documents(folder):
    lines = (
        line
        for part in Path(folder).glob("*.json")
        for line in part.read_text().splitlines()
    )
    return [json.loads(line) for line in sorted(lines)]


def read_csv_records(folder):
    return [
        row
        for part in sorted(Path(folder).glob("*.csv"))
        for row in csv.DictReader(part.open(newline=""))
    ]


@pytest.fixture(scope="module")
def run_inputs(spark, specs):
    """Return job inputs for Acme, where vexlo omits the year, morqa times out and dunik has no response."""
    markdown_table = (
        HEADER
        + "| 1 | c | Atomic | p | Acme Ltd | s |\n| 10 | c | Composite | p | Peru; Chad | s |"
    )
    responses = [
        (1, "Acme", "vexlo", NOON, markdown_table, None),
        (2, "Acme", "morqa", NOON, None, "timeout"),
    ]
    answers = [
        make_answer(1, 2, "round1", "```text\n1999```"),
        make_answer(2, 1, "round2", "Acme Limited", provider="morqa"),
    ]
    companies_df = frame(spark, "company_list", [(1, "Acme"), (2, "Acme"), (3, None)])
    return (
        specs,
        companies_df,
        frame(spark, "provider_responses", responses),
        frame(spark, "refill_answers", answers),
    )


def test_collect_writes_one_payload_per_call_and_one_merged_per_company(
    spark, run_inputs, output
):
    folder = collect_payloads(*run_inputs, output)
    dunik, morqa, vexlo = read_json_documents(folder.path("provider_json"))
    assert (dunik["error"], morqa["validation"]["issues"]) == (
        "no response",
        ["provider_error: timeout"],
    )
    assert (vexlo["path"], vexlo["generated_at"]) == (
        "provider_json/Acme__vexlo.json",
        "2026-03-01T12:00:00+00:00",
    )
    assert (vexlo["row_count"], vexlo["validation"]["issues"]) == (
        2,
        ["ID 2: missing row"],
    )
    assert vexlo["rows"][0] == dict(
        zip(HEADERS.values(), ["1", "c", "Atomic", "p", "Acme Ltd", "vexlo_api"])
    )
    [merged] = read_json_documents(folder.path("merged_json"))
    assert [row["Source"][0] for row in merged["rows"]] == list("vvmmmddd")
    assert folder.report == {"payloads": 3, "failed_calls": 2, "payload_issues": 3}

    offline_folder = consolidate_payloads(
        run_inputs[0],
        read_payload_lines(spark, folder.path("provider_json")),
        output + "2",
    )
    expected = {
        "company_id": 1,
        "name": "Acme Ltd",
        "incorporation_year": "Not Found",
        "countries": "Peru; Chad",
    }
    assert read_json_documents(offline_folder.path("wide_json")) == [expected]


def test_full_run_exports_publishes_and_is_repeatable(spark, run_inputs, tmp_path):
    output = str(tmp_path / "run")
    target = str(tmp_path / "published")
    first_run, second_run = (
        research(*run_inputs, output, target, retry_limit=2, first_id=7)
        for _ in range(2)
    )
    expected = {
        "company_id": "7",
        "name": "Acme Limited",
        "incorporation_year": "1999",
        "countries": "Peru; Chad",
    }
    assert read_csv_records(second_run.path("wide_csv")) == [expected]
    assert [row["ID"] for row in read_csv_records(second_run.path("long_csv"))] == [
        "1",
        "2",
        "10",
    ]
    for name in (
        "provider_json",
        "merged_json",
        "long_json",
        "wide_json",
        "run_header",
    ):
        assert read_json_documents(first_run.path(name)) == read_json_documents(
            second_run.path(name)
        )

    report = OutputFolder(spark, output).report
    assert (
        report["issues_before"],
        report["issues_after_each_retry"],
        report["retries_run"],
    ) == (3, [2, 1], 2)
    assert (report["provider_coverage"], report["coverage_passed"]) == (
        {"ok": 1, "failed": 2},
        False,
    )
    assert collect_sorted_rows(
        second_run.table("retry_log").filter("provider = 'dunik'"),
        "round_no",
        "failing_ids",
    ) == [(1, [1, 2]), (2, [1])]
    assert report["passed"] and len(report["export_checks"]) == 5

    before, after = (OutputFolder(spark, target, version) for version in (1, 2))
    assert after.report["rows_upserted"] == {WIDE_TABLE: 1, PAYLOAD_TABLE: 3}
    for table in (WIDE_TABLE, PAYLOAD_TABLE):
        assert collect_sorted_rows(
            before.table(table).drop("updated_at")
        ) == collect_sorted_rows(after.table(table).drop("updated_at"))
        assert after.table(table).filter("updated_at <= created_at").isEmpty()


@pytest.mark.parametrize(
    "fault",
    [
        make_spec(1, "again"),
        make_spec(0, "zero"),
        make_spec(3, " NAME "),
        make_spec(3, "x", ac="List"),
    ],
)
def test_invalid_attribute_specs_fail_jobs_before_writing(
    spark, run_inputs, output, fault
):
    specs_df = frame(spark, "attribute_specs", [*SPECS, fault])
    empty_df = frame(spark, "candidate_rows", [])
    for job in (research, collect_payloads):
        with pytest.raises(InputError, match="1 issues"):
            job(specs_df, *run_inputs[1:], output)
    for job in (consolidate, consolidate_payloads):
        with pytest.raises(InputError, match="1 issues"):
            job(specs_df, empty_df, output)
    assert not Path(output).exists()


def test_consolidation_failing_validation_is_still_written_and_published(
    spark, specs, catalog, tmp_path
):
    candidates_df = frame(
        spark,
        "candidate_rows",
        [make_candidate(1, "1", "N/A"), make_candidate(2, "2", "abc")],
    )
    target = str(tmp_path / "published")
    folder = consolidate(
        specs, candidates_df, str(tmp_path / "run"), strict=True, target=target
    )
    [document] = read_json_documents(folder.path("long_json"))
    assert document["errors"][1]["errors"] == [
        "length<4",
        "regex mismatch",
        "not integer",
    ]
    assert document["validation"]["issues"] == [
        "ID 1: required value missing",
        "ID 10: row#3: field cannot be empty",
        "ID 10: missing row",
    ]
    assert (folder.report["passed"], folder.report["total_validation_errors"]) == (
        False,
        3,
    )
    assert collect_sorted_rows(
        OutputFolder(spark, target).table(WIDE_TABLE), "company_id", "name"
    ) == [(1, "N/A")]

    files_df = frame(
        spark,
        "path string, content string",
        [("a", '{"company_name": "Acme"}'), ("b", "{")],
    )
    with pytest.raises(Exception, match="lost"):
        renumbered_df = folder.table("profiles").selectExpr(
            "2L AS company_id", "company_name", "generated_at", "rows"
        )
        publish(
            renumbered_df,
            files_df.selectExpr("path", "string(raise_error('lost')) AS content"),
            catalog,
            target,
        )
    assert OutputFolder(spark, target).table(WIDE_TABLE).count() == 1
    assert collect_sorted_rows(
        publish(folder.table("profiles"), files_df, catalog, target).table(
            UNREADABLE_TABLE
        )
    ) == [("b", "{")]


def test_repair_export_reports_checks_before_and_after(spark, specs, output):
    export_rows = [
        {"line_no": i, "company_name": "Good", "id": spec["sr_no"], "value": "kept"}
        for i, spec in enumerate(SPECS)
    ]
    export_rows.append({"line_no": 9, "company_name": " Acme", "id": "x"})
    inputs = [
        ("export_rows", export_rows),
        ("candidate_rows", [make_candidate(1, "1", "Acme")]),
        ("review_responses", []),
    ]
    folder = repair_export(
        specs, *(frame(spark, *table_args) for table_args in inputs), output
    )
    actual = collect_sorted_rows(
        read_profile_rows(folder).filter("sr_no = 1"), "value", "method"
    )
    assert actual == [("Acme", "deterministic"), ("kept", "export")]
    assert not folder.report["export_checks_before"]["numeric_ids"]
    assert all(folder.report["export_checks"].values())


def test_each_row_is_accepted_or_quarantined_with_reason(spark, catalog, output):
    rows = [
        make_candidate(1, "1", " "),
        make_candidate(2, "01", " Acme "),
        make_candidate(3, "1", " Later "),
        make_candidate(4, "one", "x"),
    ]
    rows += [make_candidate(5, "99", "x"), make_candidate(6, "2", "x", ac=None)]
    validated_df = validate_and_quarantine(
        frame(spark, "candidate_rows", rows), catalog, output
    ).table("rows")
    assert collect_sorted_rows(
        validated_df, "row_id", "verdict", "reason", "value"
    ) == [
        (1, "quarantined", "field cannot be empty", " "),
        (2, "accepted", None, "Acme"),
        (3, "quarantined", "duplicate row for ID", " Later "),
        (4, "quarantined", "ID must be numeric", "x"),
        (5, "quarantined", "unknown ID", "x"),
        (6, "quarantined", "A/C must be Atomic or Composite", "x"),
    ]


def test_retries_stop_early_and_write_one_version_each(spark, catalog, output):
    desk_rows = [
        make_candidate(10 + i, raw_id, "x", provider="desk")
        for i, raw_id in enumerate(["1", "02", "10", "note"])
    ]
    candidates_df = frame(
        spark,
        "candidate_rows",
        [make_candidate(1, "1", "n/a"), make_candidate(2, "2", "1999"), *desk_rows],
    )
    answers = [
        make_answer(1, 10, "round1", "Peru"),
        make_answer(2, 1, "round2", "Acme"),
        make_answer(3, 1, "round3", "never asked"),
    ]
    folder = run_refills(
        candidates_df,
        frame(spark, "refill_answers", answers),
        catalog,
        output,
        retry_limit=3,
    )
    assert folder.report == {"issues_before": 2, "issues_after_each_retry": [1, 0]}
    assert collect_sorted_rows(folder.table("failing_ids"), "retry", "sr_no") == [
        (1, 1),
        (1, 10),
        (2, 1),
    ]
    actual = collect_sorted_rows(
        folder.table("rows").filter("provider = 'desk'"), "row_id", "id"
    )
    assert actual == [(row["row_id"], row["id"]) for row in desk_rows]
    for version, name, issue_count in [(1, "n/a", 1), (2, "Acme", 0)]:
        vexlo_df = (
            OutputFolder(spark, output, version)
            .table("rows")
            .filter("provider = 'vexlo'")
        )
        assert collect_sorted_rows(vexlo_df, "sr_no", "value") == [
            (1, name),
            (2, "1999"),
            (10, "Peru"),
        ]
        assert (
            count_delivery_issues(vexlo_df, catalog).first().issue_count == issue_count
        )
        assert (
            OutputFolder(spark, output, version).table("issues_left").count()
            == issue_count
        )


def test_interrupted_merge_resumes_and_replay_is_idempotent(spark, catalog, output):
    monthly_values = [(1, "ab"), (2, "a"), (3, "abc")]
    rows = [
        make_candidate(month, "1", value, generated_at=datetime(2026, month, 28))
        for month, value in monthly_values
    ]
    batches = list(
        incremental.iter_monthly_batches(
            frame(spark, "candidate_rows", rows), "generated_at"
        )
    )
    incremental.merge_candidate_batches(batches[:2], catalog, output)
    for _ in range(2):
        folder = incremental.merge_candidate_batches(batches, catalog, output)
        actual = collect_sorted_rows(
            folder.table(incremental.BEST_ROWS_TABLE), "value", "versions", "changed_in"
        )
        assert actual == [("abc", 2, date(2026, 3, 1))]
        assert folder.version == 3


def test_rewriting_company_overwrites_only_its_own_rows(spark, output):
    initial_rows = [
        make_candidate(1, "1", "old", company_name="A&B"),
        make_candidate(2, "1", "", company_name="A+B"),
    ]
    write_company_files(
        frame(spark, "candidate_rows", [*initial_rows, make_candidate(3, "1", "x")]),
        output,
        buckets=4,
    )
    updated_row = make_candidate(
        4,
        None,
        "new",
        company_name="A&B",
        generated_at=datetime(2026, 1, 1, microsecond=1),
    )
    folder = write_company_files(frame(spark, "candidate_rows", [updated_row]), output)
    actual = [
        row.asDict()
        for row in read_company_file(folder, "A_B.json").orderBy("row_id").collect()
    ]
    assert actual == [initial_rows[1], updated_row]


def test_read_payload_folder_reads_one_payload_per_file_and_skips_subfolders(
    spark, tmp_path, output
):
    payload = json.dumps(
        {"company_name": "Acme", "rows": [{"ID": "1"}, "no object"]}, indent=2
    )
    (tmp_path / "in" / "older").mkdir(parents=True)
    files = {
        "a.json": payload,
        "cut.json": payload[:30],
        "a.txt": payload,
        "older/b.json": payload,
        "é 5%+.json": "",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
    folder = intake.load_payload_rows(
        read_payload_folder(spark, str(tmp_path / "in")), output
    )
    assert collect_sorted_rows(
        folder.table("rows").filter("verdict = 'usable'"), "row_pos", "id"
    ) == [(1, "1"), (2, None)]
    assert [
        Path(path).name for (path,) in collect_sorted_rows(folder.table("rejected"))
    ] == ["cut.json", "é 5%+.json"]


def test_unparseable_reviews_are_rejected(spark, catalog, output):
    reviews = [
        (1, "Acme", NOON, '{"rows": []}'),
        (2, "Acme", NOON, '{"rows": ['),
        (3, "Acme", NOON, None),
    ]
    folder = intake.load_reviews(
        frame(spark, "review_responses", reviews), catalog, output
    )
    assert collect_sorted_rows(folder.table("rejected"), "review_id") == [(2,), (3,)]


def test_converts_external_long_csv_to_flat_sheet(spark, catalog, tmp_path, output):
    export_path = tmp_path / "export.csv"
    with export_path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file)
        writer.writerow([*HEADERS.values(), "company_name"])
        id_value_pairs = [("2", "1800"), ("2", "c. 19-99"), ("10", 'Peru,\n"Chad"')]
        writer.writerows(
            [raw_id, "", "", "", value, "", " Acme "]
            for raw_id, value in id_value_pairs
        )
    folder = sheets.format_flat_sheet(str(export_path), catalog, output)
    assert folder.report == {"company_count": 1, "column_count": 3}
    assert collect_sorted_rows(read_flat_sheet(spark, folder.path("flat_csv"))) == [
        ("Acme", "1999", 'Peru,\n"Chad"', 1, 1)
    ]


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for part_number in (100_000, 99_999):
        (tmp_path / f"part-{part_number}.csv").write_text(
            f"name\n{part_number} a\n{part_number} b\n"
        )
    names = [
        name
        for _, name in collect_sorted_rows(
            read_flat_sheet(spark, str(tmp_path)), "row_no", "name"
        )
    ]
    assert names == ["99999 a", "99999 b", "100000 a", "100000 b"]


def test_label_headers_are_mapped_to_column_names(spark, catalog, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "company_id,Name,Countries,note\n7,Acme,Peru,x\n"
    )
    [record] = read_flat_sheet(spark, str(tmp_path / "sheet.csv"), catalog).collect()
    assert record.asDict() == {
        "company_id": 7,
        "name": "Acme",
        "countries": "Peru",
        "note": "x",
        "row_no": 1,
    }


def test_invalid_exports_and_sheets_raise_descriptive_errors(
    spark, catalog, tmp_path, output
):
    (tmp_path / "narrow.csv").write_text("company_name,ID,Category,Parameter,Source\n")
    with pytest.raises(InputError, match="A/C, Research Output / Data"):
        read_long_csv(spark, str(tmp_path / "narrow.csv"))
    with pytest.raises(InputError, match="columns: ac, source"):
        run_export_checks(frame(spark, "export_rows", []).drop("ac", "source"), catalog)
    no_company_export = sheets.export_long(
        frame(spark, "export_rows", [{"line_no": 1, "id": "1"}]), str(tmp_path / "long")
    )
    with pytest.raises(InputError, match="no company"):
        sheets.format_flat_sheet(no_company_export.path("long_csv"), catalog, output)
    assert not Path(output).exists()


def test_rejects_csv_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,note\nAcme,1\n", encoding="utf-8-sig")
    (tmp_path / "b.csv").write_text('"name",note\r\nBolt,2\r\n')
    assert collect_sorted_rows(read_flat_sheet(spark, str(tmp_path)), "name") == [
        ("Acme",),
        ("Bolt",),
    ]
    (tmp_path / "c.csv").write_text("note,name\n3,Core\n")
    with pytest.raises(InputError, match="a.csv and .*c.csv have different headers"):
        read_flat_sheet(spark, str(tmp_path))


def test_retries_leave_company_without_issues_unchanged(spark, catalog, tmp_path):
    clean_rows = [
        make_candidate(i, raw_id, "x", company_name="Tidy")
        for i, raw_id in enumerate(["1", "2", "10", "note"])
    ]
    failing_rows = [
        make_candidate(10 + i, raw_id, "x")
        for i, raw_id in enumerate(["1", "1", "2", "99", "note"])
    ]
    answers_df = frame(spark, "refill_answers", [make_answer(1, 10, "round1", "Peru")])

    folder = run_refills(
        frame(spark, "candidate_rows", clean_rows + failing_rows),
        answers_df,
        catalog,
        str(tmp_path / "mixed"),
        3,
    )
    assert collect_sorted_rows(folder.table("rows"), "row_id") == [
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
        (11,),
        (12,),
    ]
    for tidy_all, expected_count in [(False, 4), (True, 3)]:
        folder = run_refills(
            frame(spark, "candidate_rows", clean_rows),
            answers_df,
            catalog,
            str(tmp_path / "clean"),
            tidy_all=tidy_all,
        )
        assert folder.report == {"issues_before": 0, "issues_after_each_retry": []}
        assert collect_sorted_rows(folder.table("rows"), "row_id") == [
            (i,) for i in range(expected_count)
        ]


def test_incremental_merge_includes_late_arriving_rows_and_new_rows_in_latest_month(
    spark, catalog, output
):
    arrivals = [
        (1, "1", "a"),
        (2, "1", "ab"),
        (1, "1", "late but best"),
        (2, "2", "1999"),
    ]
    rows = [
        make_candidate(10 * i, *id_and_value, generated_at=datetime(2026, month, 9))
        for i, (month, *id_and_value) in enumerate(arrivals)
    ]
    for row_count, expected_version in [(2, 2), (4, 4), (4, 4)]:
        batches = incremental.iter_monthly_batches(
            frame(spark, "candidate_rows", rows[:row_count]), "generated_at"
        )
        folder = incremental.merge_candidate_batches(batches, catalog, output)
        assert folder.version == expected_version
    assert collect_sorted_rows(
        folder.table(incremental.BEST_ROWS_TABLE), "sr_no", "value"
    ) == [(1, "late but best"), (2, "1999")]


@pytest.mark.parametrize("table", [PAYLOAD_TABLE, WIDE_TABLE])
def test_late_arriving_upserts_match_in_order_result(spark, output, table):
    january = datetime(2026, 1, 1)
    february = datetime(2026, 2, 1)
    arrivals = list(
        enumerate(
            [
                (1, january),
                (2, february),
                (3, february),
                (1, january),
                (2, january),
                (3, february),
                (4, january),
            ]
        )
    )
    if table == PAYLOAD_TABLE:
        rows = [
            (i, str(i), event_time, json.dumps({"company_name": str(key)}))
            for i, (key, event_time) in arrivals
        ]
        schema = "payload_files"
        upsert = incremental.upsert_payload_batches
        select_exprs = ["int(company_name)", "source_file"]
    else:
        rows = [(i, key, event_time, str(i)) for i, (key, event_time) in arrivals]
        schema = "row_no long, company_id long, exported_at timestamp_ntz, name string"
        upsert = incremental.upsert_sheet_batches
        select_exprs = ["company_id", "name"]
    for row_count in (3, 7, 7):
        source_df = frame(spark, schema, rows[:row_count])
        folder = upsert(
            spark,
            incremental.iter_monthly_batches(source_df, source_df.columns[2]),
            output,
        )
    assert folder.version == 4
    assert collect_sorted_rows(
        folder.table(table).selectExpr(*select_exprs, "created_at", "updated_at")
    ) == [
        (1, "3", january, january),
        (2, "1", january, february),
        (3, "5", february, february),
        (4, "6", january, january),
    ]


def test_repeated_unreadable_file_is_quarantined_once(spark, output):
    files_df = frame(
        spark,
        "payload_files",
        [(1, "p", NOON, "{"), (2, "p", NOON, ""), (2, "p", NOON, "")],
    )
    folder = incremental.upsert_payload_batches(
        spark, incremental.iter_monthly_batches(files_df, "written_at"), output
    )
    assert collect_sorted_rows(folder.table(UNREADABLE_TABLE)) == [("p", "")]


def make_payload(company_name, values_by_id):
    rows = [
        dict(zip(HEADERS.values(), [raw_id, "c", "Atomic", "p", value, "s"]))
        for raw_id, value in values_by_id.items()
    ]
    return json.dumps({"company_name": company_name, "provider": "vexlo", "rows": rows})


def test_payload_files_are_reviewed_repaired_exported_in_order_and_published(
    spark, specs, tmp_path
):
    names = [f"C{i:02}" for i in range(12)]
    complete_values = {"10": "Peru", "2": "1999", "1": "A name"}
    (tmp_path / "in").mkdir()
    for name in names:
        (tmp_path / "in" / f"{name}.json").write_text(
            make_payload(name, {"2": "soon"} if name == "C01" else complete_values)
        )
    (tmp_path / "in" / "empty.json").touch()
    reviews_df = frame(
        spark,
        "review_responses",
        [(1, "C00", NOON, make_payload("C00", complete_values | {"1": "Picked"}))],
    )
    answers = [
        make_answer(
            1, 1, "consolidate", " Mended ", company_name="C01", provider="morqa"
        )
    ]
    options = {
        "reviews": reviews_df,
        "method": "llm",
        "strict": True,
        "first_id": 5,
        "repair_provider": "morqa",
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files_df = read_payload_folder(spark, str(tmp_path / "in"))
        target = str(tmp_path / "published")
        folder = consolidate_payloads(
            specs,
            files_df,
            str(tmp_path / "run"),
            answers=frame(spark, "refill_answers", answers),
            target=target,
            **options,
        )
    assert collect_sorted_rows(
        read_profile_rows(folder).filter("company_id < 7 AND sr_no < 10"),
        "value",
        "method",
        "repaired",
        "errors",
    ) == [
        ("1999", "llm", False, []),
        ("Mended", "deterministic", True, []),
        ("Picked", "llm", False, []),
        ("soon", "deterministic", False, ["regex mismatch", "not integer"]),
    ]
    assert [
        int(row["company_id"]) for row in read_csv_records(folder.path("wide_csv"))
    ] == list(range(5, 17))
    long_rows = [
        (row["company_name"], row["ID"])
        for row in read_csv_records(folder.path("long_csv"))
    ]
    assert long_rows == [
        (name, raw_id) for name in names for raw_id in ("1", "2", "10")
    ]
    assert (folder.report["passed"], folder.table("rejected").count()) == (False, 1)
    assert OutputFolder(spark, target).report["rows_upserted"] == {
        WIDE_TABLE: 12,
        PAYLOAD_TABLE: 12,
    }


def test_valid_run_falls_back_to_llm_review_when_export_checks_fail(
    spark, specs, output, monkeypatch
):
    check_results = iter([{"id_set": False}, {"id_set": True}])
    monkeypatch.setattr(consolidation, "gate_verdicts", lambda *_: next(check_results))
    files_df = frame(
        spark,
        "path string, content string",
        [("a", make_payload("Acme", dict.fromkeys(["1", "2", "10"], "x")))],
    )
    report = consolidate_payloads(
        specs, files_df, output, reviews=frame(spark, "review_responses", [])
    ).report
    assert (report["consolidation_method"], report["passed"]) == ("llm", True)


def test_retries_are_logged_and_outages_are_recorded_in_payload(
    spark, run_inputs, output
):
    for _ in range(2):
        folder = collect_with_retries(*run_inputs, output, providers="vexlo,morqa")
        assert collect_sorted_rows(folder.table("retry_log").drop("company_name")) == [
            (1, "morqa", [1, 2], [1, 2], True, 1, 1),
            (1, "vexlo", [1, 2], [1], False, 1, 0),
            (2, "morqa", [1], [], False, 1, 0),
            (2, "vexlo", [1], [1], True, 0, 0),
        ]
    assert [
        folder.report[name]
        for name in ("retries_run", "payloads_updated", "outages", "issues_left")
    ] == [2, 2, 2, 0]
    morqa, _ = read_json_documents(
        OutputFolder(spark, output, version=1).path("provider_json")
    )
    assert morqa["validation"]["issues"] == [
        "provider_error: timeout",
        "regeneration_error: no answer in round1",
    ]


def test_refresh_preserves_existing_ids_and_assigns_next_ids_to_new_companies(
    spark, specs, tmp_path
):
    complete_values = {"1": "A name", "2": "1999", "10": "Peru"}
    exported_values = [
        (name, *pair)
        for name in (" Same", "Gone", "Edited")
        for pair in complete_values.items()
    ]
    export_rows = [
        {"line_no": i, "company_name": name, "id": raw_id, "value": value}
        for i, (name, raw_id, value) in enumerate(exported_values)
    ]
    candidate_values = [
        (name, *pair)
        for name in ("Same", "Zeta", "Same ")
        for pair in complete_values.items()
    ] + [("Edited", "2", "1999")]
    rows = [
        make_candidate(i, raw_id, value, company_name=name)
        for i, (name, raw_id, value) in enumerate(candidate_values)
    ]
    target = str(tmp_path / "published")
    refresh_folders = []
    for _ in range(2):
        publish_export(specs, frame(spark, "export_rows", export_rows), target)
        refresh_folders.append(
            refresh_published(
                specs,
                frame(spark, "candidate_rows", rows),
                str(tmp_path / "run"),
                target,
            )
        )
    assert collect_sorted_rows(refresh_folders[0].table("changes")) == [
        (1, "unchanged", 0),
        (2, "kept", 0),
        (3, "updated", 2),
        (4, "inserted", 0),
        (5, "inserted", 0),
    ]
    assert refresh_folders[1].report["records"] == {
        "inserted": 0,
        "updated": 0,
        "unchanged": 4,
        "kept": 1,
    }
    published_df = OutputFolder(spark, target).table(WIDE_TABLE)
    assert collect_sorted_rows(
        published_df, "company_id", "company_name", "countries"
    ) == [
        (1, "Same", "Peru"),
        (2, "Gone", "Peru"),
        (3, "Edited", "Not Found"),
        (4, "Same ", "Peru"),
        (5, "Zeta", "Peru"),
    ]
    assert (
        published_df.filter("company_id <= 3").select("created_at").distinct().count()
        == 1
    )


def test_payloads_with_null_or_blank_company_name_are_all_merged_under_empty_name(
    spark, output
):
    files = [
        (f"{i:04}", make_payload([None, "", " "][i % 3], {"1": str(i)}))
        for i in range(2000)
    ]
    folder = merge_payload_files(
        frame(spark, "path string, content string", files).repartition(5), output
    )
    [merged] = read_json_documents(folder.path("merged_json"))
    assert merged["company_name"] == ""
    assert [int(row[HEADERS["value"]]) for row in merged["rows"]] == list(range(2000))
