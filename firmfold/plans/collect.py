"""The collect job: turn raw provider replies into validated and refilled payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.json_text import format_iso_timestamp
from firmfold.functions.providers import payload_path, parse_providers
from firmfold.functions.text import file_name
from firmfold.model import PROVIDERS
from firmfold.operators.collection import CALL_KEYS, REFILLED, collect_calls
from firmfold.operators.payloads import merge_payloads
from firmfold.operators.refill import AnswerSource, provider_error
from firmfold.runtime import cached, run_concurrently
from firmfold.sinks.documents import file_rows, build_validation_struct
from firmfold.sinks.exports import write_json
from firmfold.sinks.folder import Transaction, OutputFolder
from firmfold.sources.payloads import FILE_ROWS_SCHEMA, parse_payloads


def _build_payload_documents(payloads: DataFrame, *leading_cols: str) -> DataFrame:
    return payloads.select(
        *leading_cols,
        format_iso_timestamp("generated_at").alias("generated_at"),
        F.size("rows").alias("row_count"),
        "rows",
        build_validation_struct("after_generation", "issues").alias("validation"),
    )


def _write_merged_payloads(
    txn: Transaction, merged: DataFrame, compression: str | None = None
) -> None:
    documents = _build_payload_documents(
        merged.withColumn("path", file_name("company_name")),
        "path",
        "company_name",
        "providers",
    )
    write_json(documents, txn.new_path("merged_json"), compression)


def write_payloads(
    txn: Transaction,
    calls: DataFrame,
    providers: Sequence[str],
    compression: str | None = None,
) -> None:
    """Write collected calls as JSON Lines to 'provider_json' and, merged per company, to 'merged_json'.

    A failed call's placeholder rows count as a single issue, the provider error, unless some were later refilled.
    Each retry that a provider left entirely unanswered adds one more issue to its payload.
    """
    failed_without_refill = F.isnotnull("error") & ~F.array_contains(
        "rows.origin", REFILLED
    )
    issues = F.concat(
        F.when(failed_without_refill, F.array(provider_error())).otherwise(
            F.col("issues")
        ),
        "outages",
    )
    payloads = calls.withColumns(
        {"issues": issues, "rows": file_rows("rows"), "path": payload_path()}
    )
    totals = payloads.selectExpr(
        "count(*) AS payloads",
        "count(error) AS failed_calls",
        "coalesce(sum(size(issues)), 0) AS payload_issues",
    )
    documents = _build_payload_documents(payloads, "path", *CALL_KEYS, "error")
    run_concurrently(
        txn.spark,
        lambda: write_json(documents, txn.new_path("provider_json"), compression),
        lambda: _write_merged_payloads(
            txn, merge_payloads(payloads, providers), compression
        ),
        lambda: txn.report.update(totals.first().asDict()),
    )


def collect_payloads(
    specs: DataFrame,
    company_list: DataFrame,
    responses: DataFrame,
    answers: AnswerSource,
    output: str,
    providers: str | Sequence[str] = PROVIDERS,
) -> OutputFolder:
    """Write a 'calls' row and a payload for each listed company and provider, plus a merged payload per company."""
    catalog = Catalog.checked(specs)
    providers = parse_providers(providers)
    folder = OutputFolder(specs.sparkSession, output)
    with folder.commit() as txn:
        txn.replace(
            "calls", collect_calls(company_list, responses, answers, catalog, providers)
        )
        write_payloads(txn, txn.table("calls"), providers)
    return folder


def merge_payload_files(
    files: DataFrame, output: str, providers: Sequence[str] = PROVIDERS
) -> OutputFolder:
    """Merge current payload files into one 'merged_json' payload per company; list unreadable files in 'rejected'."""
    parsed = parse_payloads(files).select(
        "path",
        "readable",
        *CALL_KEYS,
        "generated_at",
        F.col("rows").cast(FILE_ROWS_SCHEMA),
        "issues",
    )
    folder = OutputFolder(files.sparkSession, output)
    with folder.commit() as txn, cached(parsed) as payloads:
        run_concurrently(
            folder.spark,
            lambda: _write_merged_payloads(
                txn, merge_payloads(payloads.filter("readable"), providers)
            ),
            lambda: txn.replace(
                "rejected", payloads.filter("NOT readable").select("path")
            ),
        )
    return folder
