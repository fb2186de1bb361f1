"""Queries that parse uploaded files, payload files and raw responses into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.model import CELL_COLUMNS, CONTENT_COLUMNS
from firmfold.operators.reply_format import check_reply_format
from firmfold.operators.specs import with_spec_issues
from firmfold.plans import intake
from firmfold.plans.collect import merge_payload_files
from firmfold.runtime import new_scratch_path, repartition_if_small
from firmfold.sources.payloads import get_latest_files
from firmfold.sources.replies import parse_markdown_rows
from firmfold.sources.tables import read_catalog, read_table
from firmfold.sources.uploads import (
    parse_sheet_files,
    parse_spec_files,
    validate_sheet_files,
    spec_records,
)


def read_uploads_by_kind(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    """Read the uploaded files of the given kind: 'spec', 'list' or 'sheet'."""
    return repartition_if_small(
        read_table(spark, tables, "input_files").filter(F.col("kind") == kind),
        "upload_id",
    )


def load_spec_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load the records from all readable uploaded attribute sheets."""
    folder = intake.load_attribute_sheets(
        read_uploads_by_kind(spark, tables, "spec"), new_scratch_path(spark, "specs")
    )
    return folder.table("specs").select(
        *("upload_id", "record_no", "sr_no", "column_name", "category", "ac"),
        *(
            "minimum_element",
            "maximum_element",
            "data_type",
            "regex_pattern",
            "required",
        ),
    )


def check_spec_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the issues in each uploaded attribute sheet: invalid or duplicate ids and names, invalid kinds and bounds."""
    specs = spec_records(parse_spec_files(read_uploads_by_kind(spark, tables, "spec")))
    specs_with_issues = with_spec_issues(specs, ["upload_id"])
    return specs_with_issues.select(
        "upload_id",
        "record_no",
        F.explode("issues").alias("issue"),
        "sr_no",
        "column_name",
    )


def load_company_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Load the company names from all uploaded lists."""
    folder = intake.load_company_lists(
        read_uploads_by_kind(spark, tables, "list"),
        new_scratch_path(spark, "companies"),
    )
    return folder.table("companies")


def sheet_file_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Report each uploaded sheet's encoding and size, and whether it has records and the core columns."""
    return validate_sheet_files(
        parse_sheet_files(read_uploads_by_kind(spark, tables, "sheet"))
    )


def merge_provider_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the payloads for each company and return the providers, ids and issues in the order written."""
    latest_files = get_latest_files(read_table(spark, tables, "payload_files"))
    folder = merge_payload_files(latest_files, new_scratch_path(spark, "merged"))
    schema = (
        "company_name string, providers array<string>, row_count bigint, rows array<struct<ID: string>>,"
        " validation struct<issue_count: bigint, issues: array<string>>"
    )
    return (
        spark.read.schema(schema)
        .json(folder.path("merged_json"))
        .selectExpr(
            "company_name",
            "providers",
            "row_count",
            "transform(rows, row -> coalesce(row.ID, '')) AS ids",
            "validation.*",
        )
    )


def parse_markdown_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the Markdown table in each provider response into rows."""
    responses = read_table(spark, tables, "provider_responses").select(
        "response_id", "company_name", "provider", "body"
    )
    rows = parse_markdown_rows(responses.dropDuplicates(["response_id"]))
    return rows.select(
        "response_id", "row_pos", "company_name", "provider", *CELL_COLUMNS
    )


def reply_format_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report how each successful response deviates from the requested format."""
    responses = read_table(spark, tables, "provider_responses").filter("error IS NULL")
    bodies = repartition_if_small(
        responses.select("response_id", "provider", "body"), "response_id"
    )
    return check_reply_format(bodies, read_catalog(spark, tables)).distinct()


def parse_review_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows selected by each review."""
    reviews = read_table(spark, tables, "review_responses")
    folder = intake.load_reviews(
        reviews, read_catalog(spark, tables), new_scratch_path(spark, "picks")
    )
    return folder.table("picks").select(
        "review_id", "row_pos", "company_name", "sr_no", *CONTENT_COLUMNS
    )
