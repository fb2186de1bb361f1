"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.catalog import Catalog
from firmfold.runtime import read_with_split_size, repartition_if_small

# Long-format rows repeat their labels, so they decompress to about 40x their size on disk. Selecting the best rows
# sorts a task's entire input, which would be several GB with Spark's default 128 MB split size.
LONG_TABLES = ("candidate_rows", "export_rows", "refill_answers")
LONG_SPLIT_BYTES = 8 * 2**20

# Tables with one document per row. These also compress well, and selecting the latest records needs the same sort.
DOCUMENT_TABLES = ("provider_responses", "review_responses", "payload_files")

_CELLS_SCHEMA = "id string, category string, ac string, parameter string, value string, source string"

_PROBES_SCHEMA = (
    "probe_id bigint, url string, probed_at timestamp_ntz, status int, final_url string, content_type string,"
    " body string, error string"
)

SCHEMAS = {
    "attribute_specs": (
        "sr_no string, column_name string, parameter string, category string, ac string, data_type string,"
        " nullability string, regex_pattern string, description string, content_type string,"
        " minimum_element int, maximum_element int"
    ),
    "sheet_rules": (
        "rule_id string, family string, column_name string, selector string, pattern string, item_separator string,"
        " min_count int, relation string, bound double, compare_columns array<string>"
    ),
    "company_list": "list_no bigint, company_name string",
    "provider_responses": (
        "response_id bigint, company_name string, provider string, received_at timestamp_ntz, body string, error string"
    ),
    "candidate_rows": (
        f"row_id bigint, run_id bigint, company_name string, provider string, generated_at timestamp_ntz, {_CELLS_SCHEMA}"
    ),
    "refill_answers": (
        "answer_id bigint, company_name string, provider string, sr_no string, stage string,"
        " answered_at timestamp_ntz, answer string"
    ),
    "payload_files": "file_id bigint, path string, written_at timestamp_ntz, content string",
    "review_responses": "review_id bigint, company_name string, received_at timestamp_ntz, body string",
    "export_rows": f"line_no bigint, company_name string, {_CELLS_SCHEMA}",
    "url_probes": _PROBES_SCHEMA,
    "extra_probes": _PROBES_SCHEMA,
    "sheet_extras": "row_no bigint, is_public_company string, registry_url string, press_kit_url string",
    "rule_cases": (
        "case_id string, family string, rule string, column_name string, expected string, selector string,"
        " measure string, relation string, bound double, upper_bound double, seek boolean, first_cells int,"
        " types array<struct<column_name: string, type: string>>"
    ),
    "input_files": "upload_id bigint, kind string, path string, content binary",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in the input directory."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table in ``SCHEMAS``. Long-format and document tables use small splits to bound the input per task."""
    if name in LONG_TABLES + DOCUMENT_TABLES:
        return read_with_split_size(
            spark, table_path(input_dir, name), SCHEMAS[name], LONG_SPLIT_BYTES
        )
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several of the tables in ``SCHEMAS``."""
    return [read_table(spark, input_dir, name) for name in names]


def read_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the wide company sheet. Its columns depend on the attribute sheet, so the schema is inferred."""
    return spark.read.parquet(table_path(input_dir, "company_sheet"))


def read_extended_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the company sheet left-joined to 'sheet_extras'. The extra columns are null for unmatched records."""
    return read_sheet(spark, input_dir).join(
        read_table(spark, input_dir, "sheet_extras"), "row_no", "left"
    )


def read_repartitioned_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the company sheet, repartitioned if small: processing every cell is costly enough to use all cores."""
    return repartition_if_small(read_sheet(spark, input_dir), "row_no")


def read_catalog(spark: SparkSession, input_dir: str) -> Catalog:
    """Build the catalog from the current attribute sheet."""
    return Catalog.of(read_table(spark, input_dir, "attribute_specs"))


def read_candidates(spark: SparkSession, input_dir: str) -> tuple[DataFrame, Catalog]:
    """Read the candidate rows and the catalog that defines their attribute ids."""
    return read_table(spark, input_dir, "candidate_rows"), read_catalog(
        spark, input_dir
    )
