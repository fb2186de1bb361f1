"""Tests that the cost of auditing review picks scales linearly with the number of picks."""

from functools import partial

from firmfold.operators import review
from firmfold.operators.grouping import narrowed
from tests.support import (
    make_candidate,
    frame,
    get_physical_plan,
    capture_write_plans,
    collect_sorted_rows,
)


def test_unreviewed_companies_are_filtered_early_when_picks_exceed_broadcast_limit(
    spark, monkeypatch
):
    value_source_pairs = [
        (" Acme", "site"),
        ("Acme", "site"),
        ("Acme", None),
        ("n/a", "site"),
        ("Bolt", "site"),
        (None, None),
    ]
    picks_df = frame(
        spark,
        "review_id long, row_pos int, company_name string, sr_no long, value string, source string",
        [
            (1, row_pos, "Acme", 1, *pair)
            for row_pos, pair in enumerate(value_source_pairs)
        ],
    )
    rows = [
        make_candidate(1, "1", "Acme"),
        make_candidate(2, "01", "Acme"),
        make_candidate(3, "1", "Bolt", company_name="Bolt"),
    ]
    rows += [make_candidate(4, "1", " ", source=None), make_candidate(5, "one", "Bolt")]
    monkeypatch.setattr(review, "narrowed", partial(narrowed, limit=2))
    write_plans = capture_write_plans(monkeypatch, "parquet")
    audited_df = review.audit_picks(picks_df, frame(spark, "candidate_rows", rows))
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(audited_df, "row_pos", "verdict")
    ]
    assert verdicts == [
        "copied",
        "copied",
        "wrong_source",
        "placeholder",
        "invented",
        "copied",
    ]
    assert "LeftSemi" in get_physical_plan(audited_df)
    assert len(write_plans) == 1
