"""Queries for exports, imports and rendered documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.json_text import parse_utc_timestamp
from firmfold.model import HEADERS, SLOT_KEYS
from firmfold.operators import reshape
from firmfold.operators.refill import worklist
from firmfold.plans import sheets
from firmfold.plans.company_files import list_company_files, write_company_files
from firmfold.plans.consolidate import consolidate
from firmfold.queries.ingest import read_uploads_by_kind
from firmfold.runtime import new_scratch_path
from firmfold.sinks.documents import build_markdown_tables, build_review_requests
from firmfold.sinks.exports import write_long_csv
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.calls import build_refill_requests
from firmfold.sources.csv_files import read_long_csv
from firmfold.sources.tables import (
    read_candidates,
    read_catalog,
    read_sheet,
    read_table,
    read_tables,
)


def long_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the long export as CSV and read it back."""
    folder = sheets.export_long(
        read_table(spark, tables, "export_rows"), new_scratch_path(spark, "long")
    )
    return read_long_csv(spark, folder.path("long_csv")).drop("line_no")


def wide_record_export(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the long export into numbered wide records, write them as CSV and JSON, and return them."""
    export_rows = read_table(spark, tables, "export_rows")
    catalog = read_catalog(spark, tables)
    folder = sheets.export_wide(export_rows, catalog, new_scratch_path(spark, "wide"))
    return folder.table("records").select("company_id", "attribute_values")


def write_formatted_sheet(spark: SparkSession, tables: str) -> OutputFolder:
    """Write the long export as CSV, and format that CSV as the flat sheet."""
    export_path = new_scratch_path(spark, "long_csv")
    write_long_csv(
        read_table(spark, tables, "export_rows").orderBy("line_no"), export_path
    )
    return sheets.format_flat_sheet(
        export_path, read_catalog(spark, tables), new_scratch_path(spark, "flat")
    )


def flat_sheet_export(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the long export to cleaned flat sheet records."""
    return write_formatted_sheet(spark, tables).table("records")


def wide_csv_import(spark: SparkSession, tables: str) -> DataFrame:
    """Import the uploaded wide CSV files as numbered records."""
    uploads = read_uploads_by_kind(spark, tables, "sheet")
    catalog = read_catalog(spark, tables)
    folder = sheets.import_wide_csv(
        uploads, catalog, new_scratch_path(spark, "imported")
    )
    return folder.table("records").select("company_id", "upload_id", "attribute_values")


def nested_json_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export each company as a JSON document and read back its golden rows and strict validation result."""
    specs, candidates = read_tables(spark, tables, "attribute_specs", "candidate_rows")
    folder = consolidate(
        specs,
        candidates,
        new_scratch_path(spark, "nested"),
        strict=True,
        exports=["long_json"],
    )
    schema = (
        "company_name string, generated_at string, is_valid boolean, error_count int,"
        " errors array<struct<sr_no: bigint>>,"
        f" rows array<struct<ID: string, `{HEADERS['value']}`: string, Source: string>>"
    )
    return (
        spark.read.schema(schema)
        .json(folder.path("long_json"))
        .select(
            "company_name",
            parse_utc_timestamp(F.col("generated_at")).alias("generated_at"),
            "is_valid",
            "error_count",
            F.col("errors.sr_no").alias("error_ids"),
            F.col("rows")
            .cast("array<struct<sr_no: bigint, value: string, source: string>>")
            .alias("golden_rows"),
        )
    )


def per_company_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return each company's file name, the rows written to that file, and the number of other companies sharing it."""
    folder = write_company_files(
        read_table(spark, tables, "candidate_rows"),
        new_scratch_path(spark, "company_files"),
    )
    return list_company_files(folder)


def render_markdown_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Render each provider delivery of candidate rows as a Markdown table."""
    return build_markdown_tables(read_table(spark, tables, "candidate_rows"))


def render_review_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Render the candidates for each run and company as a JSON review request."""
    return build_review_requests(read_table(spark, tables, "candidate_rows"))


def render_refill_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Render the provider request for each item in the refill worklist."""
    candidates, catalog = read_candidates(spark, tables)
    return build_refill_requests(worklist(candidates, catalog), catalog).select(
        *SLOT_KEYS, "request"
    )


def unpivot_sheet(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the flat sheet into long-format candidate rows."""
    return reshape.unpivot_sheet(read_sheet(spark, tables), read_catalog(spark, tables))
