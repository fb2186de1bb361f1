"""Validation queries for candidate rows, exports and payloads, and the retries that failures trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.providers import provider_key, source_label
from firmfold.model import CONTENT_COLUMNS, DELIVERY_KEYS, PROVIDERS
from firmfold.operators import export_contract, payloads, strict, validation
from firmfold.operators.refill import build_placeholder_rows, provider_error
from firmfold.operators.row_contract import with_rejection_reason
from firmfold.plans.refill import plan_refills, run_refills, validate_and_quarantine
from firmfold.runtime import new_scratch_path
from firmfold.sources.payloads import get_latest_files, parse_payloads
from firmfold.sources.tables import (
    read_candidates,
    read_catalog,
    read_table,
    read_tables,
    table_path,
)


def row_contract_issues(spark: SparkSession, tables: str) -> DataFrame:
    """List each delivery's issues: invalid cells, unknown or duplicate IDs, missing rows and missing required values."""
    return validation.find_sequenced_issues(*read_candidates(spark, tables))


def issue_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return issue counts and verdicts per delivery, company and run."""
    return validation.compute_issue_totals(*read_candidates(spark, tables))


def issue_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Return the failing IDs and the first 20 issue messages for each failing delivery."""
    return validation.summarize_issues(*read_candidates(spark, tables))


def accept_candidate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first valid row per delivery and attribute, normalized. All other rows are quarantined."""
    validated_df = validate_and_quarantine(
        *read_candidates(spark, tables), new_scratch_path(spark, "triage")
    ).table("rows")
    return validated_df.filter("verdict = 'accepted'").select(
        "row_id", *DELIVERY_KEYS, "sr_no", *CONTENT_COLUMNS
    )


def quarantine_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rejected row count and the first row ID per provider and rejection reason."""
    rejected_df = with_rejection_reason(*read_candidates(spark, tables)).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.groupBy("provider", "reason").agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )


def strict_field_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Find accepted values that violate their attribute's length, pattern or type constraints."""
    return strict.find_field_issues(*read_candidates(spark, tables))


def enum_issues(spark: SparkSession, tables: str) -> DataFrame:
    """Find accepted values and list items that are not among their attribute's allowed values."""
    return strict.find_enum_issues(*read_candidates(spark, tables))


def composite_item_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Find list values with too few or too many items."""
    return strict.find_item_count_issues(*read_candidates(spark, tables))


def export_id_set_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each exported company's attribute IDs with the catalog and report missing or extra IDs."""
    return export_contract.check_id_sets(
        read_table(spark, tables, "export_rows"), read_catalog(spark, tables)
    )


def export_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Run the five table-level checks on the long-format export, read without a schema to detect missing columns."""
    export_df = spark.read.parquet(table_path(tables, "export_rows"))
    return export_contract.run_export_checks(export_df, read_catalog(spark, tables))


def provider_coverage(
    spark: SparkSession, tables: str, providers: str = ",".join(PROVIDERS)
) -> DataFrame:
    """Check that each of the comma-separated providers has a usable payload for every listed company."""
    companies_df, payload_files_df = read_tables(
        spark, tables, "company_list", "payload_files"
    )
    return payloads.provider_coverage(
        companies_df, parse_payloads(get_latest_files(payload_files_df)), providers
    )


def payload_recount(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the latest payloads' reported row and issue counts with a recount using the current catalog."""
    latest_payloads_df = parse_payloads(
        get_latest_files(read_table(spark, tables, "payload_files"))
    )
    return payloads.recount_payloads(latest_payloads_df, read_catalog(spark, tables))


def failed_provider_placeholders(spark: SparkSession, tables: str) -> DataFrame:
    """Build one 'Not Found' placeholder row per failed provider call and attribute."""
    failed_responses_df = read_table(spark, tables, "provider_responses").filter(
        "error IS NOT NULL"
    )
    failed_calls_df = failed_responses_df.select(
        "response_id",
        "company_name",
        "provider",
        source_label().alias("source"),
        provider_error().alias("issue"),
    )
    placeholders_df = build_placeholder_rows(
        failed_calls_df.distinct(), read_catalog(spark, tables)
    )
    return placeholders_df.select(
        "response_id", "sr_no", "company_name", "provider", *CONTENT_COLUMNS, "issue"
    )


def refill_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """List the attributes to retry for each provider, along with that provider's issues."""
    return plan_refills(
        *read_candidates(spark, tables), new_scratch_path(spark, "worklist")
    ).table("worklist")


def apply_refills(spark: SparkSession, tables: str) -> DataFrame:
    """Return the expected providers' deliveries after one retry."""
    candidates_df, answers_df = read_tables(
        spark, tables, "candidate_rows", "refill_answers"
    )
    output_path = new_scratch_path(spark, "refilled")
    refilled_df = run_refills(
        candidates_df,
        answers_df,
        read_catalog(spark, tables),
        output_path,
        tidy_all=True,
    ).table("rows")
    return refilled_df.filter(provider_key().isin(*PROVIDERS)).select(
        *DELIVERY_KEYS, "sr_no", *CONTENT_COLUMNS, "refilled"
    )


def refill_rounds(spark: SparkSession, tables: str, retry_limit: int = 3) -> DataFrame:
    """Retry each delivery until it has no issues or reaches the retry limit, and report its issues before and after."""
    candidates_df, answers_df = read_tables(
        spark, tables, "candidate_rows", "refill_answers"
    )
    output_path = new_scratch_path(spark, "refilled")
    return run_refills(
        candidates_df, answers_df, read_catalog(spark, tables), output_path, retry_limit
    ).table("outcome")
