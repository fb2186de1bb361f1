"""Test that candidates in a bucketed slot layout are validated and refilled without a shuffle."""

import pytest

from firmfold.operators import refill as refilling
from firmfold.operators.layout import SlotLayout
from firmfold.plans.refill import run_refills
from firmfold.sinks.folder import Transaction
from firmfold.sources.tables import read_candidates, read_table
from tests.support import (
    make_answer,
    make_candidate,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_downstream_operators(plan: str, marker: str) -> list[list[str]]:
    """Return the downstream (ancestor) operators, root first, of each plan node that contains the marker."""
    matches, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            (ancestor_depth, op)
            for ancestor_depth, op in ancestors
            if ancestor_depth < depth
        ]
        if marker in line:
            matches.append([op for _, op in ancestors])
        ancestors.append((depth, line[depth:]))
    return matches


def test_bucketed_candidates_are_not_shuffled_or_sorted_with_broadcast_disabled(
    spark, output, monkeypatch
):
    data_dir, plans = get_data_dir("sf0.001"), []
    candidates_df, catalog = read_candidates(spark, data_dir)
    original_write_part = Transaction._write_part
    original_checkpoint = refilling.checkpoint
    monkeypatch.setattr(
        Transaction,
        "_write_part",
        lambda *args: plans.append(get_physical_plan(args[-1]))
        or original_write_part(*args),
    )
    monkeypatch.setattr(
        refilling,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    with settings(spark, NO_BROADCAST_CONF):
        layout = SlotLayout.of(candidates_df, catalog)
        folder = run_refills(
            layout,
            read_table(spark, data_dir, "refill_answers"),
            catalog,
            output,
            retry_limit=3,
        )
        assert "Exchange" not in get_physical_plan(folder.table("rows"))
    table_name = (
        get_physical_plan(layout.filed)
        .partition("FileScan parquet ")[2]
        .partition("[")[0]
    )
    scans = [
        operators
        for plan in plans
        for operators in get_downstream_operators(plan, table_name)
    ]
    assert (folder.version, len(scans), layout.oversized) == (3, 3, None)
    assert not [
        op
        for operators in scans
        for op in operators
        if op.startswith(("Exchange", "Sort"))
    ]
    assert not spark.catalog.tableExists(table_name)


@pytest.mark.parametrize(("bucket_rows", "filed"), [(100, 2), (1000, 303)])
def test_oversized_delivery_is_excluded_from_buckets_without_changing_results(
    spark, catalog, output, bucket_rows, filed
):
    rows = [
        *(make_candidate(row_id, "1", "Acme") for row_id in range(300)),
        make_candidate(300, "note", "x"),
    ]
    rows += [
        make_candidate(301, "1", "Acme Ltd", provider="morqa"),
        make_candidate(302, "2", "1999", provider="morqa"),
    ]
    layout = SlotLayout.of(frame(spark, "candidate_rows", rows), catalog, bucket_rows)
    folder = run_refills(
        layout,
        frame(spark, "refill_answers", [make_answer(1, 10, "round1", "Peru")]),
        catalog,
        output,
    )
    assert layout.filed.count() == filed
    assert collect_sorted_rows(folder.table("rows"), "row_id", "sr_no") == [
        (None, 10),
        (299, 1),
        (301, 1),
        (302, 2),
    ]
    assert collect_sorted_rows(
        folder.table("outcome"), "provider", "issues_before", "issues_after"
    ) == [("morqa", 1, 1), ("vexlo", 301, 1)]


def test_delivery_is_colocated_in_one_file_and_only_specified_slots_are_removed(
    spark, catalog
):
    sr_nos = [*range(1, 100), 257, 10**17]
    layout = SlotLayout.of(
        frame(
            spark,
            "candidate_rows",
            [make_candidate(sr_no, str(sr_no), "x") for sr_no in sr_nos],
        ),
        catalog,
    )
    assert (
        layout.filed.filter("sr_no < 100")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        == 1
    )
    slots_to_remove = [
        (1, "Acme", "vexlo", sr_no, retained_row_id)
        for sr_no, retained_row_id in ((1, None), (2, 2), (3, 4), (10**17, None))
    ]
    slots_df = frame(
        spark,
        "run_id long, company_name string, provider string, sr_no long, spared long",
        slots_to_remove,
    )
    assert [
        sr_no for (sr_no,) in collect_sorted_rows(layout.without(slots_df), "sr_no")
    ] == [2, *range(4, 100), 257]
