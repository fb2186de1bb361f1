"""The provider call job: make every call of a research run, with rate limiting and journaling."""

from collections.abc import Sequence
from functools import reduce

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
)
from firmfold.operators.golden import build_golden_record
from firmfold.operators.refill import REPAIR_STAGE, repair_questions
from firmfold.runtime import stage_as_bucketed_table
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.calls import (
    calls_to_answers,
    calls_to_responses,
    request_attributes,
    request_profiles,
)
from firmfold.sources.journal import PROFILE_STAGE, Client


def journal_entries_path(journal: str) -> str:
    """Return the path of the job's full call history, which ``fetch_responses`` and ``make_answer_fetcher`` can share."""
    return f"{journal.rstrip('/')}/entries"


def run_provider_calls(
    specs: DataFrame,
    company_list: DataFrame,
    journal: str,
    client: Client,
    providers: str | Sequence[str] = PROVIDERS,
    retry_limit: int = 1,
    **rate_limits,
) -> OutputFolder:
    """Make the provider calls needed to research the listed companies, stage by stage, within the ``RateLimits``.

    'profile' queries each provider about each company, and 'collect' re-requests the attributes that fail validation
    in a reply. Each retry asks all providers for the attributes that fail for any of them, and 'consolidate' asks the
    first provider for those still failing in the golden record. Each stage's requests are derived from previously
    journaled replies, so a rerun replays an interrupted run and sends only the unanswered calls.

    Also writes this run's 'calls' table and a report of sent and reused calls to the ``journal`` folder.
    """
    catalog, providers = Catalog.checked(specs), parse_providers(providers)
    entries_path = journal_entries_path(journal)
    calls_by_stage = {
        PROFILE_STAGE: request_profiles(
            client, company_list, catalog, providers, entries_path, **rate_limits
        )
    }

    def fetch_answers(stage: str, questions: DataFrame) -> DataFrame:
        calls_by_stage[stage] = request_attributes(
            client, questions, catalog, stage, entries_path, **rate_limits
        )
        return calls_to_answers(calls_by_stage[stage], stage)

    num_buckets = estimate_call_buckets(company_list, providers)
    collected = collect_calls(
        company_list,
        calls_to_responses(calls_by_stage[PROFILE_STAGE]),
        fetch_answers,
        catalog,
        providers,
        num_buckets,
    )
    calls = stage_as_bucketed_table(collected, COMPANY_KEYS, num_buckets)
    for attempt in range(1, retry_limit + 1):
        calls = stage_as_bucketed_table(
            retry_calls(calls, fetch_answers, catalog, attempt),
            COMPANY_KEYS,
            num_buckets,
        )
    candidates = explode_call_rows(calls).withColumn("row_id", provider_rank(providers))
    golden = build_golden_record(
        candidates, catalog, calls.select("company_name").distinct()
    )
    fetch_answers(REPAIR_STAGE, repair_questions(golden, catalog, providers[0]))

    all_calls = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", F.lit(stage)) for stage, df in calls_by_stage.items()),
    )
    columns = [
        "stage",
        "sr_no",
        "request",
        "outcome",
        "recorded_id",
        "body AS reply",
        "error",
        "received_at",
    ]
    counts = {
        stage: {provider: {"sent": 0, "reused": 0} for provider in providers}
        for stage in calls_by_stage
    }
    for stage, provider, reused, count in (
        all_calls.groupBy("stage", "provider", "reused").count().collect()
    ):
        counts[stage][provider]["reused" if reused else "sent"] = count
    folder = OutputFolder(catalog.spark, journal)
    with folder.commit() as txn:
        txn.replace("calls", all_calls.selectExpr(*CALL_KEYS, *columns))
        txn.report["calls"] = counts
    return folder
