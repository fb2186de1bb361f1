"""Jobs that validate candidate rows, quarantine invalid ones and retry failed attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.providers import provider_key, parse_providers
from firmfold.model import PROVIDERS, SLOT_KEYS
from firmfold.operators.layout import SlotLayout
from firmfold.operators.refill import (
    AnswerSource,
    RetryResult,
    build_answer_rows,
    find_failing_deliveries,
    find_open_slots,
    apply_retry_patch,
    run_retries,
    summarize_retries,
    worklist,
)
from firmfold.operators.row_contract import with_rejection_reason
from firmfold.runtime import run_concurrently
from firmfold.sinks.folder import Transaction, OutputFolder


def validate_and_quarantine(
    candidates: DataFrame, catalog: Catalog, output: str
) -> OutputFolder:
    """Write each row once to the 'rows' table, partitioned into 'accepted' and 'quarantined' (with a reason)."""
    verdict = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        txn.replace(
            "rows",
            with_rejection_reason(candidates, catalog).withColumn("verdict", verdict),
            partition_by=["verdict"],
        )
    return folder


def plan_refills(
    candidates: DataFrame,
    catalog: Catalog,
    output: str,
    providers: str | Sequence[str] = PROVIDERS,
) -> OutputFolder:
    """Write the 'worklist' table of attributes to request from the providers again."""
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        txn.replace(
            "worklist", worklist(candidates, catalog, parse_providers(providers))
        )
    return folder


def _write_rows(
    txn: Transaction,
    retry: RetryResult,
    layout: SlotLayout,
    deliveries_to_clean_df: DataFrame,
    catalog: Catalog,
    is_last: bool,
) -> None:
    """Write all rows on the first retry and, to simplify reads, on the last. Otherwise upsert only the refilled rows."""
    if retry.number <= 1 or is_last:
        patch_df = build_answer_rows(retry.slots.filter("refilled_in > 0"), catalog)
        txn.replace(
            "rows",
            apply_retry_patch(
                layout, patch_df, retry.slots, deliveries_to_clean_df, catalog
            ),
            SLOT_KEYS,
        )
    else:
        txn.upsert(
            "rows",
            build_answer_rows(
                retry.slots.filter(F.col("refilled_in") == retry.number), catalog
            ),
            SLOT_KEYS,
        )


def _write_failing_ids(txn: Transaction, retry: RetryResult) -> None:
    failing_df = retry.slots.filter(F.col("failed_in") == retry.number).selectExpr(
        "failed_in AS retry", *SLOT_KEYS
    )
    write = txn.replace if retry.number <= 1 else txn.append
    write("failing_ids", failing_df)


def run_refills(
    candidates: DataFrame | SlotLayout,
    answers: AnswerSource,
    catalog: Catalog,
    output: str,
    retry_limit: int = 1,
    providers: str | Sequence[str] = PROVIDERS,
    tidy_all: bool = False,
) -> OutputFolder:
    """Validate candidates and patch failed rows with the providers' answers, retrying up to ``retry_limit`` times.

    Each retry commits one version of the folder, containing the resulting 'rows', the 'failing_ids' at the
    start of the retry, the 'issues_left' and the 'outcome' per delivery. For companies with an issue (or all
    companies if ``tidy_all`` is set), deliveries from ``providers`` are deduplicated to one row per attribute
    and rows without a known id are dropped. All other deliveries are unchanged. If there are no issues, no
    retry is recorded.

    The candidates are shuffled once to build a ``SlotLayout``. Passing a ``SlotLayout`` avoids that shuffle.
    """
    providers = parse_providers(providers)
    layout = (
        candidates
        if isinstance(candidates, SlotLayout)
        else SlotLayout.of(candidates, catalog)
    )
    folder = OutputFolder(catalog.spark, output)
    provider_deliveries_df = layout.outline.filter(provider_key().isin(*providers))
    issue_counts = []
    for retry in run_retries(
        find_open_slots(layout, catalog, providers), answers, catalog, retry_limit
    ):
        if retry.number:
            issue_counts.append(retry.issues_left)
        deliveries_to_clean_df = (
            provider_deliveries_df
            if tidy_all
            else find_failing_deliveries(provider_deliveries_df, retry.slots)
        )
        is_last = not retry.issues_left or retry.number >= retry_limit
        with folder.commit() as txn:
            run_concurrently(
                folder.spark,
                lambda: _write_rows(
                    txn, retry, layout, deliveries_to_clean_df, catalog, is_last
                ),
                lambda: _write_failing_ids(txn, retry),
                lambda: txn.replace(
                    "issues_left",
                    retry.slots.filter("issues > 0").select(*SLOT_KEYS, "issues"),
                ),
                lambda: txn.replace(
                    "outcome", summarize_retries(retry.slots, layout.outline)
                ),
            )
            txn.report.update(
                issues_before=retry.issues_before,
                issues_after_each_retry=list(issue_counts),
            )
    return folder
