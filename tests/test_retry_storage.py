"""Test that retries do not shuffle collected calls and can compress their payloads. The replies are synthetic."""

import gzip
import json
from pathlib import Path

from firmfold import OutputFolder
from firmfold.plans.research import collect_with_retries
from firmfold.sources.payloads import read_payload_lines
from tests.support import NOON, make_answer, frame, capture_write_plans
from tests.test_slot_layout import get_downstream_operators


def test_each_retry_writes_gzipped_payloads_without_shuffling_calls(
    spark, specs, output, monkeypatch
):
    companies_df = frame(spark, "company_list", [(1, "Acme")])
    reply = "| ID | A/C | Parameter | Research Output / Data |\n| 1 | Atomic | Name | Acme |"
    responses_df = frame(
        spark, "provider_responses", [(1, "Acme", "vexlo", NOON, reply, None)]
    )
    answers_df = frame(
        spark,
        "refill_answers",
        [make_answer(1, 2, "round1", "1999"), make_answer(2, 10, "round2", "Peru")],
    )
    table_plans = capture_write_plans(monkeypatch, "saveAsTable")
    payload_plans = capture_write_plans(monkeypatch, "json")
    folder = collect_with_retries(
        specs,
        companies_df,
        responses_df,
        answers_df,
        output,
        "vexlo",
        compression="gzip",
    )

    scans = [
        operators
        for plan in table_plans + payload_plans
        for operators in get_downstream_operators(plan, "FileScan parquet")
    ]
    assert len(scans) == 6
    assert not [op for operators in scans for op in operators if "Exchange" in op]
    for version, expected_values in (
        (1, ["Acme", "1999"]),
        (2, ["Acme", "1999", "Peru"]),
    ):
        for name in ("provider_json", "merged_json"):
            files = Path(OutputFolder(spark, output, version).path(name)).glob(
                "*.json.gz"
            )
            [line] = [
                line
                for file in files
                for line in gzip.decompress(file.read_bytes()).splitlines()
            ]
            assert [
                row["Research Output / Data"] for row in json.loads(line)["rows"]
            ] == expected_values
    assert read_payload_lines(spark, folder.path("provider_json")).count() == 1
