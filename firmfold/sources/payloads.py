"""Read and parse provider payloads: JSON documents containing one provider's rows for one company.

All readers return one row per payload file, with ``path`` and ``content``, regardless of the folder layout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.functions.json_text import (
    from_json,
    extract_json_container,
    extract_json_fields,
    parse_json_objects,
    parse_document,
    string_struct_type,
    unescape_json,
    parse_utc_timestamp,
)
from firmfold.functions.text import null_to_empty, trim_whitespace
from firmfold.model import CELL_COLUMNS, HEADERS
from firmfold.operators.grouping import with_columns_evaluated_once, latest
from firmfold.sources.files import read_whole_files
from firmfold.sources.tables import SCHEMAS

_FILE_ROW_SCHEMA = string_struct_type(HEADERS.values())
FILE_ROWS_SCHEMA = f"array<{_FILE_ROW_SCHEMA}>"

PAYLOAD_FIELDS = (
    "company_name",
    "provider",
    "generated_at",
    "row_count",
    "rows",
    "validation",
    "error",
)


def read_payload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one payload per ``*.json`` file, including empty files. Subfolders are ignored."""
    return read_whole_files(spark, folder, "*.json").withColumn(
        "content", F.col("content").cast("string")
    )


def read_payload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the collect job's JSON Lines output, where each line is a payload with its own ``path`` field."""
    return spark.read.text(folder).selectExpr(
        "get_json_object(value, '$.path') AS path", "value AS content"
    )


def read_payload_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON archives that each hold many raw payload files, including malformed ones."""
    return spark.read.schema(SCHEMAS["payload_files"]).json(folder, mode="FAILFAST")


def get_latest_files(write_log: DataFrame) -> DataFrame:
    """Return the latest write to each path. It supersedes earlier writes even if it is malformed."""
    return latest(write_log, ["path"], "file_id")


def parse_payloads(files: DataFrame, with_rows: bool = True) -> DataFrame:
    """Add a ``readable`` flag and the parsed payload fields. Counts and lists of the wrong type are treated as missing.

    ``rows`` makes up most of a payload. If ``with_rows`` is false, its syntax is validated but it isn't extracted.
    """
    document = F.col("document")
    payload = F.col("payload")
    validation = F.col("check")
    field_names = [name for name in PAYLOAD_FIELDS if with_rows or name != "rows"]
    parsed = with_columns_evaluated_once(
        files, document=parse_document(F.col("content"))
    )
    parsed = with_columns_evaluated_once(
        parsed, payload=extract_json_fields(document, field_names)
    )
    parsed = parsed.withColumn(
        "check", extract_json_fields(payload["validation"], ["issue_count", "issues"])
    )
    if with_rows:
        parsed = parsed.withColumn(
            "listed", extract_json_container(document, "rows", payload["rows"])
        )
    rows = parse_json_objects(F.col("listed"), _FILE_ROW_SCHEMA).cast(
        f"array<{string_struct_type(CELL_COLUMNS)}>"
    )
    return parsed.select(
        *files.columns,
        payload.isNotNull().alias("readable"),
        null_to_empty(trim_whitespace(payload["company_name"])).alias("company_name"),
        null_to_empty(trim_whitespace(payload["provider"])).alias("provider"),
        parse_utc_timestamp(payload["generated_at"]).alias("generated_at"),
        F.coalesce(payload["row_count"].try_cast("int"), F.lit(0)).alias("row_count"),
        *([F.coalesce(rows, F.array()).alias("rows")] if with_rows else []),
        F.coalesce(unescape_json(payload["validation"]), F.lit("{}")).alias(
            "validation"
        ),
        F.coalesce(validation["issue_count"].try_cast("int"), F.lit(0)).alias(
            "issue_count"
        ),
        F.coalesce(from_json(validation["issues"], "array<string>"), F.array()).alias(
            "issues"
        ),
        "payload.error",
    )


def explode_payload_rows(payloads: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed payloads into long format, keeping each row's file path and 1-based position."""
    exploded = payloads.selectExpr(
        "path",
        "company_name",
        "provider",
        "generated_at",
        *extra_columns,
        "posexplode(`rows`)",
    )
    return exploded.selectExpr(
        "path",
        "pos + 1 AS row_pos",
        "company_name",
        "provider",
        "generated_at",
        "col.*",
        *extra_columns,
    )
