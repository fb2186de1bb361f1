"""Test that the research pipeline avoids redundant shuffles and parsing. All replies and payloads are synthetic."""

import re

from firmfold.operators.collection import explode_call_rows, collect_calls
from firmfold.plans.publish import PAYLOAD_TABLE, upsert_payloads
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.payloads import parse_payloads
from firmfold.sources.replies import parse_markdown_rows
from tests.support import (
    NOON,
    frame,
    capture_write_plans,
    collect_sorted_rows,
    get_sanitized_plan,
)
from tests.test_slot_layout import get_downstream_operators

HEADER = "| ID | A/C | Parameter | Research Output / Data |\n"

PAYLOADS = [
    (
        "whole",
        '{"company_name": "Acme", "rows": [{"ID": "1"}], "provider": "vexlo", "row_count": 1}',
    ),
    (
        "odd rows",
        '{"rows": 7, "company_name": "Bolt", "validation": {"issue_count": 1, "issues": ["late"]}}',
    ),
    ("broken rows", '{"company_name": "Cork", "rows": [{"ID": }]}'),
]


def test_replies_are_deduplicated_with_a_single_shuffle(spark, catalog, tmp_path):
    reply = (2, "Acme", "vexlo", NOON, HEADER + "| 1 | Atomic | Name | Acme |", None)
    older_reply = (
        1,
        "Acme",
        "vexlo",
        NOON,
        HEADER + "| 1 | Atomic | Name | Old |",
        None,
    )
    frame(spark, "provider_responses", [reply, older_reply, reply]).write.parquet(
        str(tmp_path / "replies")
    )
    companies_df = frame(spark, "company_list", [(1, "Acme")])
    answers_df = frame(spark, "refill_answers", [])
    calls_df = collect_calls(
        companies_df,
        spark.read.parquet(str(tmp_path / "replies")),
        answers_df,
        catalog,
        ["vexlo"],
    )
    [operators] = get_downstream_operators(
        get_sanitized_plan(calls_df), "FileScan parquet"
    )
    assert (
        len(
            [
                op
                for op in operators
                if re.match(r"Exchange hashpartitioning\(company_name", op)
            ]
        )
        == 1
    )
    assert not [
        op for op in operators if op.startswith("SortAggregate(key=[response_id")
    ]
    assert collect_sorted_rows(explode_call_rows(calls_df), "sr_no", "value") == [
        (1, "Acme")
    ]


def test_cells_are_trimmed_of_ascii_spaces_before_other_whitespace(spark):
    body = HEADER + "| 1 |   Atomic\t |   |   Acme  Ltd 　 |"
    parsed_df = parse_markdown_rows(frame(spark, "body string", [(body,)]))
    assert "trim(cells#" in get_sanitized_plan(parsed_df)
    assert collect_sorted_rows(
        parsed_df, "id", "category", "ac", "parameter", "value"
    ) == [("1", "", "Atomic", "", "Acme  Ltd")]


def test_parsing_payloads_without_rows_returns_same_metadata(spark):
    files_df = frame(spark, "path string, content string", PAYLOADS)
    expected_df = parse_payloads(files_df).drop("rows")
    metadata_df = parse_payloads(files_df, with_rows=False)
    assert (metadata_df.columns, collect_sorted_rows(metadata_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )
    assert collect_sorted_rows(metadata_df, "path", "readable") == [
        ("broken rows", False),
        ("odd rows", True),
        ("whole", True),
    ]


def test_upsert_stores_raw_payloads_without_parsing_rows(spark, output, monkeypatch):
    files_df = frame(spark, "path string, content string", PAYLOADS)
    plans = capture_write_plans(monkeypatch, "save")
    folder = OutputFolder(spark, output)
    with folder.commit() as transaction:
        upsert_payloads(transaction, files_df, "path", NOON)
    assert all(
        "StructField(row_count," in plan and "StructField(rows," not in plan
        for plan in plans
    )
    assert collect_sorted_rows(
        folder.table(PAYLOAD_TABLE), "source_file", "payload"
    ) == sorted(PAYLOADS[:2])
