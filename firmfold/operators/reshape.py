"""Convert between long rows, nested documents and wide records.

A wide record is represented as one array, ``attribute_values``, in sr_no order. It is expanded to one column per
attribute only at a sink, which keeps plans narrow enough for whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import LABEL_COLUMNS, Catalog, aliased_label_columns, with_sr_no
from firmfold.functions.literals import typed_literal, sql_array, sql_name
from firmfold.functions.text import (
    is_missing,
    is_populated,
    null_to_empty,
    trim_sql,
    trim_whitespace,
)
from firmfold.model import CONTENT_COLUMNS, OPTIONAL_COLUMNS, SHEET_KEYS
from firmfold.operators.grouping import collect_sorted, number_rows
from firmfold.operators.row_contract import first_cell_fault, is_required_value_missing

# Written to the flat sheet in place of an invalid email address.
PLACEHOLDER_EMAIL = "info@example.com"
SHEET_SOURCE = "sample_csv"


def nested_row_struct(*extra_columns: str) -> Column:
    """Build a struct of a row with its ``fault`` and ``gap``. The row must have its attribute's ``required`` column."""
    return F.struct(
        "sr_no",
        *CONTENT_COLUMNS,
        first_cell_fault().alias("fault"),
        is_required_value_missing().alias("gap"),
        *extra_columns,
    )


def nest_rows(
    df: DataFrame,
    keys: Sequence[str],
    catalog: Catalog,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's row structs into ``rows``, sorted by sr_no. Expects at most one row per key and attribute."""
    return collect_sorted(
        catalog.join(df, "required"), keys, nested_row_struct(*extra_columns), "rows"
    )


def fill_missing_name(values: Column, catalog: Catalog) -> Column:
    """Replace an empty name in the attribute values with the trimmed ``company_name``."""
    if "name" not in catalog.columns:
        return values
    name_index = catalog.columns.index("name")
    company_name = trim_whitespace("company_name")
    return F.transform(
        values,
        lambda value, index: F.when(
            (index == name_index) & (value == ""), company_name
        ).otherwise(value),
    )


def wide_values(catalog: Catalog) -> Column:
    """Build ``attribute_values`` from a company's nested ``rows``, which must contain every attribute."""
    return fill_missing_name(
        F.expr(f"transform(`rows`.value, cell -> {trim_sql('cell')})"), catalog
    )


def wide_column_exprs(
    catalog: Catalog, columns: Sequence[str] | None = None
) -> list[str]:
    """Return SQL expressions that expand ``attribute_values`` into the given attribute columns, by default all."""
    index_by_name = {name: index for index, name in enumerate(catalog.columns)}
    return [
        f"attribute_values[{index_by_name[name]}] AS {sql_name(name)}"
        for name in columns or catalog.columns
    ]


def normalize_export_rows(export: DataFrame) -> DataFrame:
    """Add ``sr_no`` to a long export, trim its company names, and drop rows without a company name."""
    return (
        with_sr_no(export)
        .withColumn("company_name", trim_whitespace("company_name"))
        .filter("company_name != ''")
    )


def get_latest_export_rows(
    df: DataFrame, value_columns: Sequence[str] = ("value",)
) -> DataFrame:
    """Deduplicate a long export to the last row per company and sr_no, adding each group's ``first_line``."""
    return (
        df.groupBy("company_name", "sr_no")
        .agg(
            F.max(F.struct("line_no", *value_columns)).alias("last"),
            F.min("line_no").alias("first_line"),
        )
        .select(
            "company_name",
            "sr_no",
            *(f"last.{name}" for name in value_columns),
            "first_line",
        )
    )


def _pivot_attributes(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Pivot the result of ``get_latest_export_rows`` to one row per company, filling missing attributes with ''."""
    entry = F.when(catalog.knows(), F.struct("sr_no", "value"))
    sparse_df = df.groupBy("company_name").agg(
        F.collect_list(entry).alias("entries"), F.min("first_line").alias("first_line")
    )
    missing_sr_nos = F.array_except(catalog.all_sr_nos(), F.col("entries.sr_no"))
    padding = F.transform(
        missing_sr_nos,
        lambda sr_no: F.struct(sr_no.alias("sr_no"), F.lit("").alias("value")),
    )
    dense_values = F.sort_array(F.concat("entries", padding))["value"]
    return sparse_df.select(
        "company_name",
        "first_line",
        fill_missing_name(dense_values, catalog).alias("attribute_values"),
    )


def build_wide_records(
    export: DataFrame, catalog: Catalog, first_id: int = 1
) -> DataFrame:
    """Pivot a long export to wide records, assigning company ids in order of first appearance."""
    values_df = get_latest_export_rows(normalize_export_rows(export)).withColumn(
        "value", null_to_empty(trim_whitespace("value"))
    )
    return number_rows(
        _pivot_attributes(values_df, catalog), ["first_line"], "company_id", first_id
    ).drop("first_line")


def _format_sheet_cell(column_name: Column, text: Column) -> Column:
    """Normalize a trimmed value to the format that the sheet's rules expect for its column."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    url_with_scheme = F.concat(F.lit("https://"), F.ltrim(text, F.lit("/")))
    return (
        F.when(is_missing(text), "")
        .when(column_name.endswith("_url") & ~text.rlike("^https?://"), url_with_scheme)
        .when(column_name.contains("email") & ~text.contains("@"), PLACEHOLDER_EMAIL)
        .when(
            (column_name == "incorporation_year") & (F.length(digits) >= 4),
            F.substring(digits, 1, 4),
        )
        .otherwise(text)
    )


def build_flat_records(export: DataFrame, catalog: Catalog) -> DataFrame:
    """Pivot a long export to cleaned wide records for the flat sheet, ordered by each company's first appearance."""
    values_df = catalog.join(
        get_latest_export_rows(normalize_export_rows(export)), "column_name"
    )
    cleaned_df = values_df.withColumn("text", trim_whitespace("value")).withColumn(
        "value", _format_sheet_cell(F.col("column_name"), F.col("text"))
    )
    return (
        _pivot_attributes(cleaned_df, catalog).orderBy("first_line").drop("first_line")
    )


def get_attribute_columns(sheet: DataFrame) -> list[str]:
    """Return the attribute columns of a flat sheet, in sheet order."""
    return [name for name in sheet.columns if name not in SHEET_KEYS + OPTIONAL_COLUMNS]


def explode_sheet_cells(
    sheet: DataFrame, columns: Sequence[str], *passthrough_columns: Column | str
) -> DataFrame:
    """Return one row per record and given column, with ``position``, ``column_name``, ``cell`` and trimmed ``text``."""
    cells_df = sheet.select(
        "row_no",
        *passthrough_columns,
        F.posexplode(F.expr(sql_array(columns))).alias("position", "cell"),
    )
    column_names = typed_literal(list(columns), "array<string>")
    return cells_df.withColumns(
        {
            "column_name": column_names[F.col("position")],
            "text": trim_whitespace("cell"),
        }
    )


def explode_populated_cells(
    sheet: DataFrame, columns: Sequence[str], *passthrough_columns: Column | str
) -> DataFrame:
    """Return the populated cells from ``explode_sheet_cells``."""
    return explode_sheet_cells(sheet, columns, *passthrough_columns).filter(
        is_populated("text")
    )


def unpivot_sheet(
    sheet: DataFrame, catalog: Catalog, source: str = SHEET_SOURCE
) -> DataFrame:
    """Unpivot wide records to candidate rows, one per attribute, so that they can be processed like any other source."""
    cells_df = catalog.join(
        explode_sheet_cells(sheet, catalog.columns, "company_id"),
        "sr_no",
        *LABEL_COLUMNS,
        on="position",
    )
    return cells_df.select(
        "row_no",
        "sr_no",
        "company_id",
        *aliased_label_columns(),
        null_to_empty("cell").alias("value"),
        F.lit(source).alias("source"),
    )
