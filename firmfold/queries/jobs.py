"""Queries that run the batch jobs on a folder of input tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.literals import sql_array
from firmfold.model import CONTENT_COLUMNS
from firmfold.operators.collection import CALL_KEYS, explode_call_rows
from firmfold.operators.golden import METHOD_REVIEW, COMPANY_ATTRIBUTE_KEYS
from firmfold.operators.reshape import get_attribute_columns
from firmfold.plans import incremental
from firmfold.plans.audit import publish_and_audit
from firmfold.plans.calls import run_provider_calls
from firmfold.plans.collect import collect_payloads
from firmfold.plans.consolidate import (
    consolidate,
    consolidate_and_publish,
    read_profile_rows,
    repair_export,
)
from firmfold.plans.links import audit_links
from firmfold.plans.publish import PAYLOAD_TABLE, WIDE_TABLE
from firmfold.plans.refresh import (
    publish_export,
    read_published_records,
    refresh_published,
)
from firmfold.plans.research import collect_with_retries, research
from firmfold.runtime import new_scratch_path
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.journal import Recording
from firmfold.sources.payloads import get_latest_files
from firmfold.sources.tables import (
    read_catalog,
    read_extended_sheet,
    read_sheet,
    read_table,
    read_tables,
)

# Replayed calls cost nothing to repeat, so each task can take a much larger batch than with live calls.
REPLAY_CALLS_PER_TASK = 10_000

_COLLECT_INPUTS = (
    "attribute_specs",
    "company_list",
    "provider_responses",
    "refill_answers",
)


def full_research_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline from responses to published tables and return the final row per listed company and attribute."""
    inputs = read_tables(spark, tables, *_COLLECT_INPUTS)
    folder = research(
        *inputs,
        new_scratch_path(spark, "research"),
        new_scratch_path(spark, "published"),
    )
    return read_profile_rows(folder).select(
        "company_id", *COMPANY_ATTRIBUTE_KEYS, "value", "source", "repaired", "valid"
    )


def collect_provider_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listed company's payload rows: parsed rows, refilled rows and placeholders for failed calls."""
    folder = collect_payloads(
        *read_tables(spark, tables, *_COLLECT_INPUTS),
        new_scratch_path(spark, "collected"),
    )
    return explode_call_rows(folder.table("calls"))


def research_retry_log(spark: SparkSession, tables: str) -> DataFrame:
    """Return the failing ids, unanswered ids and remaining issues per retry and call, for companies with issues."""
    inputs = read_tables(spark, tables, *_COLLECT_INPUTS)
    return collect_with_retries(
        *inputs, new_scratch_path(spark, "retried"), compression="gzip"
    ).table("retry_log")


def provider_call_journal(spark: SparkSession, tables: str) -> DataFrame:
    """Replay a full run from recorded responses and return the journal entry for every provider call."""
    specs, companies, *recordings = read_tables(spark, tables, *_COLLECT_INPUTS)
    journal_path = new_scratch_path(spark, "journal")
    folder = run_provider_calls(
        specs,
        companies,
        journal_path,
        Recording(*recordings),
        calls_per_task=REPLAY_CALLS_PER_TASK,
    )
    return folder.table("calls").select(
        *CALL_KEYS, "stage", "sr_no", "request", "outcome", "recorded_id", "reply"
    )


def consolidate_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exported best row per company and attribute after repairs, with a validity flag."""
    specs, candidates, answers = read_tables(
        spark, tables, "attribute_specs", "candidate_rows", "refill_answers"
    )
    folder = consolidate(
        specs, candidates, new_scratch_path(spark, "consolidated"), answers=answers
    )
    return read_profile_rows(folder).select(
        *COMPANY_ATTRIBUTE_KEYS, *CONTENT_COLUMNS, "repaired", "valid"
    )


def consolidate_reviewed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows selected by each company's latest review, falling back to rule-based selection if it is unusable."""
    specs, candidates, reviews = read_tables(
        spark, tables, "attribute_specs", "candidate_rows", "review_responses"
    )
    output_path = new_scratch_path(spark, "reviewed")
    folder = consolidate(
        specs,
        candidates,
        output_path,
        reviews=reviews,
        method=METHOD_REVIEW,
        exports=["long_json", "long_csv"],
    )
    return read_profile_rows(folder).select(
        *COMPANY_ATTRIBUTE_KEYS, "value", "source", "method"
    )


def refresh_published_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the previous export, merge in a new run, and return the wide records with the action applied to each."""
    specs, export_rows, candidates, answers = read_tables(
        spark,
        tables,
        "attribute_specs",
        "export_rows",
        "candidate_rows",
        "refill_answers",
    )
    target_path = publish_export(
        specs, export_rows, new_scratch_path(spark, "published")
    ).root
    changes = refresh_published(
        specs, candidates, new_scratch_path(spark, "refreshed"), target_path, answers
    ).table("changes")
    records = read_published_records(
        OutputFolder(spark, target_path), read_catalog(spark, tables)
    ).join(changes, "company_id")
    return records.select(
        "company_id", "company_name", "action", "changed_cells", "attribute_values"
    )


def link_audit_run(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sheet record's link health, replaying the probes recorded in 'extra_probes' for unprobed links."""
    probe_history, recorded_probes = read_tables(
        spark, tables, "url_probes", "extra_probes"
    )
    output_paths = new_scratch_path(spark, "probes"), new_scratch_path(spark, "links")
    return audit_links(
        read_extended_sheet(spark, tables),
        *output_paths,
        recorded_probes,
        probe_history,
    ).table("link_health")


def repair_failed_export(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the invalid companies in the long export and return all rows with the method that produced each."""
    inputs = read_tables(
        spark,
        tables,
        "attribute_specs",
        "export_rows",
        "candidate_rows",
        "review_responses",
    )
    folder = repair_export(*inputs, new_scratch_path(spark, "repaired"))
    return read_profile_rows(folder).select(
        *COMPANY_ATTRIBUTE_KEYS, "value", "source", "method"
    )


def publish_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the wide records and return each with its company's published payload count."""
    specs, candidates, payload_files = read_tables(
        spark, tables, "attribute_specs", "candidate_rows", "payload_files"
    )
    folder = consolidate_and_publish(
        specs,
        candidates,
        get_latest_files(payload_files),
        new_scratch_path(spark, "published"),
    )
    payload_counts = folder.table(PAYLOAD_TABLE).groupBy("company_name").count()
    return (
        folder.table(WIDE_TABLE)
        .join(payload_counts, "company_name", "left")
        .selectExpr(
            "company_id",
            "company_name",
            "source_company_name",
            "generated_at",
            "coalesce(count, 0) AS payload_rows",
            "raw_payload",
            "ready_record",
        )
    )


def published_tables_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Query the published tables by SQL name and count each record's values that the stored payloads support."""
    inputs = read_tables(
        spark,
        tables,
        "attribute_specs",
        "payload_files",
        "export_rows",
        "candidate_rows",
        "refill_answers",
    )
    run_id = uuid.uuid4().hex
    table_names = f"{PAYLOAD_TABLE}_{run_id}", f"{WIDE_TABLE}_{run_id}"
    folder = publish_and_audit(
        *inputs,
        new_scratch_path(spark, "published"),
        *table_names,
        new_scratch_path(spark, "audit"),
    )
    return folder.table("audit")


def upsert_provider_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all payload files in monthly batches and return the payload table."""
    batches = incremental.iter_monthly_batches(
        read_table(spark, tables, "payload_files"), "written_at"
    )
    return incremental.upsert_payload_batches(
        spark, batches, new_scratch_path(spark, "published")
    ).table(PAYLOAD_TABLE)


def upsert_wide_records(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert all sheet records in monthly batches and return the wide table."""
    sheet = read_sheet(spark, tables)
    batches = incremental.iter_monthly_batches(sheet, "exported_at")
    wide_records = incremental.upsert_sheet_batches(
        spark, batches, new_scratch_path(spark, "published")
    ).table(WIDE_TABLE)
    attribute_values = F.expr(sql_array(get_attribute_columns(sheet))).alias(
        "attribute_values"
    )
    return wide_records.select(
        "company_id",
        "source_company_name",
        attribute_values,
        "created_at",
        "updated_at",
    )


def incremental_golden_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the candidates in monthly batches and return the best row per company and attribute."""
    candidates = read_table(spark, tables, "candidate_rows").drop(
        "run_id", "provider", "category", "ac", "parameter"
    )
    batches = incremental.iter_monthly_batches(candidates, "generated_at")
    folder = incremental.merge_candidate_batches(
        batches, read_catalog(spark, tables), new_scratch_path(spark, "golden")
    )
    return folder.table(incremental.BEST_ROWS_TABLE).drop("merit")
