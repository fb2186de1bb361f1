"""Test that the research pipeline retries and writes stored calls without a shuffle. The reply is synthetic."""

from firmfold.plans.research import research
from tests.support import (
    NOON,
    make_answer,
    frame,
    capture_write_plans,
    collect_sorted_rows,
)
from tests.test_slot_layout import get_downstream_operators


def test_research_retries_and_writes_payloads_without_shuffling_calls(
    spark, specs, output, monkeypatch
):
    companies_df = frame(spark, "company_list", [(1, "Acme")])
    reply = "| ID | A/C | Parameter | Research Output / Data |\n| 1 | Atomic | Name | Acme |"
    responses_df = frame(
        spark, "provider_responses", [(1, "Acme", "vexlo", NOON, reply, None)]
    )
    answers_df = frame(spark, "refill_answers", [make_answer(1, 2, "round1", "1999")])
    table_plans = capture_write_plans(monkeypatch, "saveAsTable")
    json_plans = capture_write_plans(monkeypatch, "json")
    folder = research(
        specs, companies_df, responses_df, answers_df, output, providers="vexlo"
    )

    payload_plans = [plan for plan in json_plans if "InMemoryRelation" not in plan]
    scans = [
        operators
        for plan in table_plans + payload_plans
        for operators in get_downstream_operators(plan, "FileScan parquet")
    ]
    assert len(scans) == 3
    assert not [op for operators in scans for op in operators if "Exchange" in op]
    profile_rows_df = (
        folder.table("profiles").selectExpr("inline(`rows`)").filter("sr_no <= 2")
    )
    assert collect_sorted_rows(profile_rows_df, "sr_no", "value") == [
        (1, "Acme"),
        (2, "1999"),
    ]
