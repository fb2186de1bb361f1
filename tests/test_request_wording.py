"""Test that long request text is built in the stage that sends it. The client is a stub; nothing is sent."""

from firmfold.sources.calls import request_profiles, build_profile_requests
from tests.support import (
    frame,
    get_physical_plan,
    capture_write_plans,
    collect_sorted_rows,
)
from tests.test_slot_layout import get_downstream_operators


def test_profile_request_text_is_not_sorted_or_shuffled(spark, catalog, monkeypatch):
    companies_df = frame(spark, "company_list", [(1, "Acme"), (2, "Bolt"), (3, "Acme")])
    plans = capture_write_plans(monkeypatch, "parquet")
    calls_df = request_profiles(
        lambda _, request: request, companies_df, catalog, "vexlo"
    )
    [operators] = [
        operators
        for plan in plans
        for operators in get_downstream_operators(plan, "Profile this company")
    ]
    assert any("MapInArrow" in op for op in operators)
    assert not [op for op in operators if op.startswith(("Exchange", "Sort"))]
    assert "Exchange" not in get_physical_plan(calls_df)
    expected = collect_sorted_rows(
        build_profile_requests(companies_df, catalog, "vexlo"),
        "company_name",
        "request",
        "request",
    )
    assert collect_sorted_rows(calls_df, "company_name", "request", "body") == expected
