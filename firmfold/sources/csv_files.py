"""Readers for CSV exports. All cells are read as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from firmfold.catalog import Catalog
from firmfold.errors import InputError
from firmfold.functions.delimited import BYTE_ORDER_MARK, fields
from firmfold.functions.literals import sql_name
from firmfold.functions.text import WHITE_SPACE, null_to_empty
from firmfold.model import HEADERS
from firmfold.operators.grouping import with_columns_evaluated_once, number_rows
from firmfold.runtime import require_columns, stage_as_parquet
from firmfold.sources.csv_records import read_csv_records

LONG_HEADERS = {"company_name": "company_name", **HEADERS}

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _resolve_common_header(records_df: DataFrame) -> list[str]:
    """Return the header shared by all files, suffixing empty, reserved or duplicate names with their position."""
    header = fields(F.ltrim("text", F.lit(BYTE_ORDER_MARK)), ",").alias("header")
    headers_df = (
        records_df.filter("is_header")
        .groupBy(header)
        .agg(F.min("line_no.file").alias("file"))
    )
    samples = headers_df.orderBy("file").take(2)
    names = []
    if len(samples) > 1:
        raise InputError(
            f"{samples[0].file} and {samples[1].file} have different headers"
        )
    for name in samples[0].header if samples else ():
        needs_suffix = name.lower() in ("", "line_no", *map(str.lower, names))
        names.append(f"{name} ({len(names) + 1})" if needs_suffix else name)
    return names


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as string columns, plus the ``line_no`` from ``read_csv_records``.

    Large files are split across tasks. Empty and missing cells become null, and extra cells are ignored.
    """
    records_df = read_csv_records(spark, path)
    cell_exprs = (
        f"nullif(get(cells, {i}), '') AS {sql_name(name)}"
        for i, name in enumerate(_resolve_common_header(records_df))
    )
    return with_columns_evaluated_once(
        records_df.filter("NOT is_header"), cells=fields(F.col("text"), ",")
    ).selectExpr(*cell_exprs, "line_no")


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a firmfold export with known columns, like ``read_text_csv``.

    Each file was written by a single task, so it is small enough for a single task to read.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])
    file_path = F.col("_metadata.file_path")
    sort_key = F.struct(
        F.octet_length(file_path).alias("length"),
        file_path,
        F.monotonically_increasing_id().alias("place"),
    )
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.schema(schema).csv(path).withColumn("line_no", sort_key)


def read_long_csv(spark: SparkSession, path: str, own: bool = False) -> DataFrame:
    """Read a long-format export using the candidate column names. Raise an error listing any missing headers.

    Set ``own`` for a firmfold export. Its schema is known, so headers are validated lazily as rows are read.
    """
    df = (
        read_exported_csv(spark, path, list(LONG_HEADERS.values()))
        if own
        else read_text_csv(spark, path)
    )
    require_columns(df.columns, LONG_HEADERS.values(), "the export")
    return df.select(
        "line_no",
        *(
            null_to_empty(sql_name(header)).alias(name)
            for name, header in LONG_HEADERS.items()
        ),
    )


def read_flat_sheet(
    spark: SparkSession, path: str, catalog: Catalog | None = None
) -> DataFrame:
    """Read a flat sheet for the quality rules, numbering its rows in ``row_no``.

    If there is no ``company_id`` column, it defaults to ``row_no``. With a catalog, the first column whose header
    matches an attribute's name or label (case-insensitively) is renamed to that attribute's column name.
    """
    sheet = number_rows(read_text_csv(spark, path), ["line_no"], "row_no").drop(
        "line_no"
    )
    if catalog is not None:
        names = []
        for header in sheet.columns:
            column = catalog.column_of_header.get(
                header.strip(WHITE_SPACE).lower(), header
            )
            names.append(f"{header} ({len(names) + 1})" if column in names else column)
        sheet = sheet.toDF(*names)
    company_id = F.col("company_id" if "company_id" in sheet.columns else "row_no")
    return stage_as_parquet(sheet.withColumn("company_id", company_id.cast("bigint")))
