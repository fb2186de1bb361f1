"""Column-level and record-level profiling of the flat sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import typed_literal, sql_array
from firmfold.functions.numbers import (
    FULL_NUMBER_PATTERN,
    parse_unscaled_number,
    extract_first_number,
    parse_range_start,
    parse_size,
    extract_unit_multiplier,
)
from firmfold.functions.text import is_missing, is_populated, populated_flags
from firmfold.operators.reshape import (
    get_attribute_columns,
    explode_populated_cells,
    explode_sheet_cells,
)
from firmfold.runtime import checkpoint

# The values of nature_of_company that mark a company as private.
PRIVATE_COMPANY_TYPES = ("Private", "Privately Held", "Subsidiary", "Partnership")

# The columns that hold monetary amounts.
MONEY_COLUMNS = (
    "annual_revenue",
    "annual_profit",
    "valuation",
    "total_capital_raised",
    "burn_rate",
    "tam",
    "sam",
    "som",
)

# A record with fewer populated cells is too sparse to be reliable.
MIN_POPULATED = 20


def is_private() -> Column:
    """Return whether a sheet record belongs to a private company."""
    return F.col("nature_of_company").isin(*PRIVATE_COMPANY_TYPES)


def populated_count(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are populated in a record."""
    return F.size(F.array_remove(populated_flags(columns), False))


def compute_column_completeness(sheet: DataFrame, catalog: Catalog) -> DataFrame:
    """Count null, populated and informative cells per attribute, plus populated cells among private companies."""
    cells_df = explode_sheet_cells(
        sheet, catalog.columns, is_private().alias("private")
    )
    populated = F.col("populated")
    counts_df = (
        cells_df.withColumn("populated", is_populated("text"))
        .groupBy("position")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("cell")).alias("null_count"),
            F.count_if(populated).alias("populated_count"),
            F.count_if(populated & ~is_missing("text")).alias("informative_count"),
            F.count_if("private").alias("private_rows"),
            F.count_if(populated & F.col("private")).alias("private_populated"),
        )
    )
    attributes_df = catalog.frame("position", "column_name", "required")
    return attributes_df.join(counts_df, "position", "left").drop("position").fillna(0)


def compute_record_coverage(sheet: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each record's populated cell count, whether it meets ``MIN_POPULATED``, and its empty required columns."""
    required_columns = [
        attribute.column_name for attribute in catalog.attributes if attribute.required
    ]
    column_names = typed_literal(required_columns, "array<string>")
    missing_required = F.zip_with(
        column_names,
        populated_flags(required_columns),
        lambda name, populated: F.when(~populated, name),
    )
    coverage_df = sheet.select(
        "row_no",
        "company_id",
        populated_count(catalog.columns).alias("populated_count"),
        F.array_compact(missing_required).alias("required_gaps"),
    )
    return coverage_df.selectExpr(
        "row_no",
        "company_id",
        "populated_count",
        f"populated_count >= {MIN_POPULATED} AS sufficient",
        "required_gaps",
    )


def find_extreme_rows(
    sheet: DataFrame, columns: Sequence[str], parse_ranges: bool = False
) -> DataFrame:
    """Return the ``row_no`` with the maximum and minimum unscaled ``figure``, per column and ``direction``.

    A column without numeric values falls back to its first populated row. With ``parse_ranges``, cells
    such as '18 months' are parsed too, and '1000-2000' is parsed as its lower bound.
    """
    numeric_value = (
        F.coalesce(parse_size("cell"), parse_range_start("cell"))
        if parse_ranges
        else parse_unscaled_number("cell")
    )
    values_df = (
        explode_populated_cells(sheet, columns)
        .groupBy("position", "column_name", numeric_value.alias("figure"))
        .agg(F.min("row_no").alias("row_no"))
    )

    def first_by(sort_key: Column) -> Column:
        return F.min(
            F.struct(
                F.isnull("figure").alias("none"),
                sort_key.alias("rank"),
                "row_no",
                "figure",
            )
        )

    keys = ["position", "column_name"]
    extremes_df = values_df.groupBy(*keys).agg(
        first_by(-F.col("figure")).alias("max"), first_by(F.col("figure")).alias("min")
    )
    return extremes_df.unpivot(keys, ["max", "min"], "direction", "end").select(
        *keys, "direction", "end.row_no", "end.figure"
    )


def compute_column_extremes(sheet: DataFrame, parse_ranges: bool = False) -> DataFrame:
    """Run ``find_extreme_rows`` on all attribute columns and add each record's name and cell value.

    The strings are looked up in a second pass, for two rows per column, so that the first pass needs no sort.
    """
    columns = get_attribute_columns(sheet)
    return sheet.join(
        F.broadcast(checkpoint(find_extreme_rows(sheet, columns, parse_ranges))),
        "row_no",
    ).selectExpr(
        "column_name",
        "direction",
        "row_no",
        "name",
        f"{sql_array(columns)}[position] AS cell",
        "figure",
    )


def check_type_conformance(sheet: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each attribute's integer, decimal and text cells, and the cells that violate its declared type."""
    text = F.col("text")
    inferred_type = (
        F.when(~text.rlike(FULL_NUMBER_PATTERN), "text")
        .when(text.contains("."), "decimal")
        .otherwise("integer")
    )
    declared_type = (
        F.when(F.col("wants_integer"), "integer")
        .when(F.col("wants_decimal"), "decimal")
        .otherwise("text")
    )
    type_counts_df = (
        explode_populated_cells(sheet, catalog.columns)
        .groupBy("position", inferred_type.alias("found"))
        .agg(F.count("*").alias("cells"), F.min("row_no").alias("first"))
    )
    type_flags_df = catalog.frame(
        "position", "column_name", "wants_integer", "wants_decimal"
    )
    attributes_df = type_flags_df.withColumn("declared", declared_type)
    is_violation_sql = (
        "found != declared AND NOT (found = 'integer' AND declared = 'decimal')"
    )
    return (
        attributes_df.join(type_counts_df, "position", "left")
        .groupBy("column_name", "declared")
        .agg(
            *(
                F.expr(f"sum(IF(found = '{type_name}', cells, 0)) AS {type_name}_cells")
                for type_name in ("integer", "decimal", "text")
            ),
            F.expr(f"sum(IF({is_violation_sql}, cells, 0)) AS violations"),
            F.expr(f"min(IF({is_violation_sql}, first, NULL)) AS first_violation"),
        )
    )


def parse_amounts(
    sheet: DataFrame, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Parse each populated money cell into its first number, ``figure``, and the ``amount`` scaled by its unit suffix."""
    cells_df = explode_populated_cells(sheet, columns).withColumn(
        "text", F.replace(F.col("text"), F.lit("$"))
    )
    amount = F.col("figure") * extract_unit_multiplier("text")
    return cells_df.withColumn("figure", extract_first_number("text")).select(
        "row_no", "column_name", "figure", amount.alias("amount")
    )


def find_duplicate_records(sheet: DataFrame) -> DataFrame:
    """Find groups of records with identical attribute cells. A SHA-256 hash is shuffled instead of the full record."""
    content_hash = F.sha2(
        F.to_json(F.expr(sql_array(get_attribute_columns(sheet)))), 256
    )
    groups_df = (
        sheet.select("row_no", "company_id", "name", content_hash.alias("content"))
        .groupBy("content", "name")
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("copies"),
            F.count_distinct("company_id").alias("company_ids"),
        )
    )
    return groups_df.filter("copies > 1").select(
        "first_row_no", "last_row_no", "copies", "company_ids", "name"
    )
