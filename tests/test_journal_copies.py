"""Tests that the provider call job stores call text only in its journal. Responses are fake; no requests are sent."""

from pathlib import Path

import pyarrow.parquet as pq

from firmfold.plans.calls import run_provider_calls
from tests.support import frame, collect_sorted_rows


def test_first_run_does_not_checkpoint_request_text_and_rerun_is_idempotent(
    spark, specs, output
):
    def client(provider, request):
        return "| ID | A/C | Parameter | Research Output / Data |\n| 1 | Atomic | Name | Acme |"

    companies_df = frame(spark, "company_list", [(1, "Acme")])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    first_run_df = run_provider_calls(
        specs, companies_df, output, client, "vexlo", retry_limit=0
    ).table("calls")
    checkpoint_contents = [
        str(pq.read_table(file).to_pylist())
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    ]
    assert checkpoint_contents and not any(
        "Reply with" in content for content in checkpoint_contents
    )
    calls_with_prompt_df = first_run_df.filter(
        "request LIKE '%Reply with%' AND request LIKE '%Acme%'"
    )
    assert collect_sorted_rows(calls_with_prompt_df, "stage", "sr_no") == [
        ("collect", 2),
        ("collect", 10),
        ("profile", 0),
    ]

    rerun = run_provider_calls(
        specs, companies_df, output, lambda *_: "unused", "vexlo", retry_limit=0
    )
    assert collect_sorted_rows(rerun.table("calls")) == collect_sorted_rows(
        first_run_df
    )
