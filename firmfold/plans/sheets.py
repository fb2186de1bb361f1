"""Jobs that convert between export formats and report on the data quality of the flat sheet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.errors import InputError
from firmfold.functions.text import parse_id, null_to_empty
from firmfold.model import CORE_COLUMNS
from firmfold.operators.grouping import number_rows
from firmfold.operators.reshape import build_flat_records, build_wide_records
from firmfold.rules.cases import VERDICTS, evaluate_cases
from firmfold.rules.configured import RuleBook
from firmfold.rules.report import rule_outcomes, skipped_rules
from firmfold.runtime import (
    checkpoint,
    run_concurrently,
    require_columns,
    stage_as_parquet,
)
from firmfold.sinks.exports import write_flat_sheet, write_long_csv, write_wide
from firmfold.sinks.folder import Transaction, OutputFolder
from firmfold.sources.csv_files import read_long_csv, read_exported_csv
from firmfold.sources.uploads import (
    summarize_header_issues,
    parse_records_by_header,
    parse_sheet_files,
    parse_records_by_position,
    map_headers_to_columns,
)


def export_long(rows: DataFrame, output: str) -> OutputFolder:
    """Write long-format rows as the 'long_csv' export, sorted by company and id, then by ``line_no`` if present."""
    tiebreakers = [name for name in ("line_no",) if name in rows.columns]
    folder = OutputFolder(rows.sparkSession, output)
    with folder.commit() as txn:
        write_long_csv(
            rows.orderBy(null_to_empty("company_name"), parse_id("id"), *tiebreakers),
            txn.new_path("long_csv"),
        )
    return folder


def _write_records(txn: Transaction, records: DataFrame, catalog: Catalog) -> None:
    """Write numbered wide records to the 'records' table and both wide exports, and reconcile the export row counts."""
    spark = txn.spark
    run_concurrently(
        spark,
        lambda: txn.replace("records", records),
        lambda: write_wide(records, catalog, txn),
    )
    csv_count, json_count = run_concurrently(
        spark,
        read_exported_csv(
            spark, txn.path("wide_csv"), ["company_id", *catalog.columns]
        ).count,
        spark.read.text(txn.path("wide_json")).count,
    )
    if csv_count != json_count:
        raise OSError(
            f"the wide CSV has {csv_count} records but the wide JSON has {json_count}"
        )
    txn.report["record_count"] = csv_count


def export_wide(
    export_rows: DataFrame, catalog: Catalog, output: str, first_id: int = 1
) -> OutputFolder:
    """Pivot a long export into numbered 'records', 'wide_csv' and 'wide_json'."""
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        _write_records(txn, build_wide_records(export_rows, catalog, first_id), catalog)
    return folder


def import_wide_csv(
    uploads: DataFrame, catalog: Catalog, output: str, first_id: int = 1
) -> OutputFolder:
    """Convert uploaded wide CSV files to numbered 'records', 'wide_csv' and 'wide_json', mapping columns by position."""
    records = parse_records_by_position(parse_sheet_files(uploads), len(catalog))
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        _write_records(
            txn,
            number_rows(records, ["upload_id", "record_no"], "company_id", first_id),
            catalog,
        )
    return folder


def format_flat_sheet(export_path: str, catalog: Catalog, output: str) -> OutputFolder:
    """Clean the long CSV export at ``export_path`` and write it as the 'flat_csv' sheet and the 'records' table."""
    records = checkpoint(
        build_flat_records(read_long_csv(catalog.spark, export_path), catalog)
    )
    company_count = records.count()
    if not company_count:
        raise InputError(f"no company in {export_path} has a row with a known id")
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        run_concurrently(
            catalog.spark,
            lambda: txn.replace("records", records),
            lambda: write_flat_sheet(records, catalog, txn.new_path("flat_csv")),
        )
        txn.report.update(company_count=company_count, column_count=len(catalog))
    return folder


def report_quality(
    sheet: DataFrame, rules: DataFrame, output: str, current_year: int | None = None
) -> OutputFolder:
    """Write 'rule_outcomes' for all rule families.

    The report lists rules whose column is missing under 'skipped_rules' and rules with an unusable pattern under 'bad_rules'.
    """
    require_columns(sheet.columns, CORE_COLUMNS, "the sheet")
    if sheet.select(F.lit(1)).isEmpty():
        raise InputError("the sheet has no records")
    rule_book = RuleBook(sheet, rules)
    folder = OutputFolder(sheet.sparkSession, output)
    with folder.commit() as txn:
        txn.replace(
            "rule_outcomes", rule_outcomes(rule_book, current_year or date.today().year)
        )
        txn.report.update(
            skipped_rules=skipped_rules(rule_book), bad_rules=rule_book.bad_rules
        )
    return folder


def report_cases(
    sheet: DataFrame,
    rules: DataFrame,
    cases: DataFrame,
    probes: DataFrame,
    output: str,
    current_year: int | None = None,
) -> OutputFolder:
    """Write 'case_verdicts' for all acceptance cases, and report the count per verdict and the reason for each skip."""
    verdicts = evaluate_cases(
        RuleBook(sheet, rules), cases, probes, current_year or date.today().year
    )
    folder = OutputFolder(sheet.sparkSession, output)
    with folder.commit() as txn:
        txn.replace("case_verdicts", verdicts)
        case_results = sorted(
            txn.table("case_verdicts").select("case_id", "verdict", "reason").collect()
        )
        txn.report["cases"] = {
            verdict: sum(case.verdict == verdict for case in case_results)
            for verdict in VERDICTS
        }
        txn.report["skipped_cases"] = {
            case.case_id: case.reason for case in case_results if case.reason
        }
    return folder


def report_uploaded_sheets(
    uploads: DataFrame,
    specs: DataFrame,
    rules: DataFrame,
    output: str,
    current_year: int | None = None,
) -> OutputFolder:
    """Write 'rule_outcomes' for each uploaded CSV file as a separate sheet, mapping columns by header.

    The 'files' table lists each file's unmapped headers and missing core columns. Files without records or core
    columns are counted in the report and never fail the run.
    """
    catalog = Catalog.checked(specs)
    files = stage_as_parquet(
        map_headers_to_columns(parse_sheet_files(uploads), catalog)
    )
    rule_book = RuleBook(
        stage_as_parquet(parse_records_by_header(files, catalog)), rules
    )
    outcomes = rule_outcomes(
        rule_book,
        current_year or date.today().year,
        F.col("row_no.upload_id").alias("upload_id"),
    )
    outcomes_with_record_no = outcomes.withColumn(
        "first_failed_record", F.col("first_failed_row.record_no")
    ).drop("first_failed_row")
    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        run_concurrently(
            catalog.spark,
            lambda: txn.replace("rule_outcomes", outcomes_with_record_no),
            lambda: txn.replace("files", summarize_header_issues(files)),
        )
        totals = txn.table("files").selectExpr(
            "count(*) AS files",
            "count_if(record_count = 0) AS files_without_records",
            "count_if(size(missing_columns) > 0) AS files_without_core_columns",
        )
        txn.report.update(totals.first().asDict(), bad_rules=rule_book.bad_rules)
    return folder
