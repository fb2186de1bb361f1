"""End-to-end research pipeline, from a company list and raw responses to exported files and published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.providers import provider_rank, parse_providers
from firmfold.model import PROVIDERS
from firmfold.operators.collection import (
    COMPANY_KEYS,
    CALL_KEYS,
    estimate_call_buckets,
    explode_call_rows,
    collect_calls,
    retry_calls,
    retry_log,
)
from firmfold.operators.golden import (
    METHOD_REVIEW,
    METHOD_RULE,
    get_candidate_companies,
    build_golden_record,
)
from firmfold.operators.payloads import build_expected_calls
from firmfold.operators.refill import AnswerSource, repair_invalid_rows
from firmfold.operators.review import apply_review_picks
from firmfold.plans.collect import write_payloads
from firmfold.plans.consolidate import (
    export_profiles,
    assign_company_ids,
    read_profiles,
)
from firmfold.plans.publish import publish
from firmfold.runtime import run_concurrently
from firmfold.sinks.folder import Transaction, OutputFolder, Snapshot
from firmfold.sources.payloads import read_payload_lines

_RETRY_LOG_SCHEMA = (
    "round_no int, company_name string, provider string, failing_ids array<bigint>, unanswered_ids array<bigint>,"
    " outage boolean, issues_before bigint, issues_after bigint"
)


def _init_retries(txn: Transaction) -> None:
    """Initialize the retry metrics from the newly written 'calls' table and create an empty 'retry_log'."""
    issue_count = (
        txn.table("calls").selectExpr("coalesce(sum(size(issues)), 0)").first()[0]
    )
    txn.start_over("retry_log", _RETRY_LOG_SCHEMA)
    txn.report.update(
        issues_before=issue_count,
        issues_left=issue_count,
        issues_after_each_retry=[],
        retries_run=0,
        payloads_updated=0,
        outages=0,
    )


def _should_retry(snapshot: Snapshot, limit: int) -> bool:
    return snapshot.report["issues_left"] > 0 and snapshot.report["retries_run"] < limit


def _run_retry(
    txn: Transaction,
    calls: DataFrame,
    num_buckets: int,
    answers: AnswerSource,
    catalog: Catalog,
) -> DataFrame:
    """Run one retry round, record it in 'retry_log' and the report, and return the updated 'calls' table."""
    report = txn.report
    report["retries_run"] += 1
    retried_calls = retry_calls(calls, answers, catalog, report["retries_run"])
    calls = txn.replace_bucketed("calls", retried_calls, COMPANY_KEYS, num_buckets)
    txn.append("retry_log", retry_log(calls, report["retries_run"]))
    round_log = txn.last_added("retry_log")
    issues_left, updated_count, outage_count = round_log.selectExpr(
        "sum(issues_after)", "count_if(NOT outage)", "count_if(outage)"
    ).first()
    report["issues_left"] = issues_left
    report["issues_after_each_retry"].append(issues_left)
    report["payloads_updated"] += updated_count
    report["outages"] += outage_count
    return calls


def collect_with_retries(
    specs: DataFrame,
    company_list: DataFrame,
    responses: DataFrame,
    answers: AnswerSource,
    output: str,
    providers: str | Sequence[str] = PROVIDERS,
    retry_limit: int = 3,
    compression: str | None = None,
) -> OutputFolder:
    """Collect provider payloads, then retry failures until no issues remain or ``retry_limit`` is reached.

    Each retry commits one version of the output folder, with the updated payloads and the cumulative 'retry_log'
    of failing and unanswered ids per call. Provider outages are logged and never fail the run.
    Every version stores all payloads twice, so large runs should set a ``compression`` codec such as 'gzip'.
    """
    catalog = Catalog.checked(specs)
    providers = parse_providers(providers)
    folder = OutputFolder(catalog.spark, output)
    num_buckets = estimate_call_buckets(company_list, providers)
    with folder.commit() as txn:
        collected_calls = collect_calls(
            company_list, responses, answers, catalog, providers, num_buckets
        )
        calls = txn.replace_bucketed(
            "calls", collected_calls, COMPANY_KEYS, num_buckets
        )
        _init_retries(txn)
        if _should_retry(txn, retry_limit):
            calls = _run_retry(txn, calls, num_buckets, answers, catalog)
        write_payloads(txn, calls, providers, compression)
    while _should_retry(folder, retry_limit):
        with folder.commit() as txn:
            calls = _run_retry(txn, calls, num_buckets, answers, catalog)
            write_payloads(txn, calls, providers, compression)
    return folder


def _check_coverage(txn: Transaction, expected_calls: DataFrame) -> None:
    """Count the expected calls by the status of their written payload and add the counts to the report."""
    schema = "company_name string, provider string, row_count int, error string"
    payloads = txn.spark.read.schema(schema).json(txn.path("provider_json"))
    status = (
        F.when(F.isnull("row_count"), "absent")
        .when(F.isnotnull("error"), "failed")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("ok")
    )
    status_counts = dict(
        expected_calls.join(payloads, list(CALL_KEYS), "left")
        .groupBy(status)
        .count()
        .collect()
    )
    txn.report.update(
        provider_coverage=status_counts, coverage_passed=set(status_counts) <= {"ok"}
    )


def research(
    specs: DataFrame,
    company_list: DataFrame,
    responses: DataFrame,
    answers: AnswerSource,
    output: str,
    target: str | None = None,
    *,
    providers: str | Sequence[str] = PROVIDERS,
    retry_limit: int = 1,
    strict: bool = False,
    first_id: int = 1,
    reviews: DataFrame | None = None,
) -> OutputFolder:
    """Collect, retry, consolidate and export to ``output``, then publish to ``target`` if one is given.

    The first provider is also used to repair the consolidated rows. Failed checks are reported and outages are
    logged in 'retry_log'. Neither fails the run; only an invalid attribute sheet does, before anything is written.
    """
    catalog, providers = Catalog.checked(specs), parse_providers(providers)
    folder = OutputFolder(catalog.spark, output)
    num_buckets = estimate_call_buckets(company_list, providers)
    with folder.commit() as txn:
        collected_calls = collect_calls(
            company_list, responses, answers, catalog, providers, num_buckets
        )
        initial_calls = txn.replace_bucketed(
            "calls", collected_calls, COMPANY_KEYS, num_buckets
        )

        def retry_failures() -> DataFrame:
            retried_calls = initial_calls
            _init_retries(txn)
            while _should_retry(txn, retry_limit):
                retried_calls = _run_retry(
                    txn, retried_calls, num_buckets, answers, catalog
                )
            return retried_calls

        companies, calls = run_concurrently(
            catalog.spark,
            lambda: assign_company_ids(
                get_candidate_companies(initial_calls), first_id
            ),
            retry_failures,
        )

        def write_and_check_payloads() -> None:
            write_payloads(txn, calls, providers)
            _check_coverage(txn, build_expected_calls(company_list, providers))

        def build_and_export_profiles() -> None:
            golden_rows = build_golden_record(
                explode_call_rows(calls).withColumn("row_id", provider_rank(providers)),
                catalog,
                companies,
            )
            if reviews is not None:
                golden_rows = apply_review_picks(golden_rows, reviews, catalog)
            method = METHOD_RULE if reviews is None else METHOD_REVIEW
            export_profiles(
                txn,
                repair_invalid_rows(golden_rows, answers, catalog, providers[0]),
                catalog,
                method,
                strict,
            )

        run_concurrently(
            catalog.spark, write_and_check_payloads, build_and_export_profiles
        )
    if target:
        payload_files = read_payload_lines(catalog.spark, folder.path("provider_json"))
        publish(read_profiles(folder), payload_files, catalog, target)
    return folder
