"""CSV and JSON exports. Each is a folder of part files, written to a path that must not exist yet."""

from pyspark.sql import DataFrame

from firmfold.catalog import Catalog
from firmfold.functions.text import null_to_empty
from firmfold.model import CORE_COLUMNS
from firmfold.operators.reshape import wide_column_exprs
from firmfold.runtime import run_concurrently
from firmfold.sinks.folder import JSON_OPTIONS, Transaction
from firmfold.sources.csv_files import CSV_OPTIONS, LONG_HEADERS


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV with every field quoted, so values parse unambiguously."""
    df.write.options(**CSV_OPTIONS, quoteAll=True, emptyValue="").csv(path)


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write JSON Lines, one document per row, with an optional ``compression`` codec such as 'gzip'."""
    df.write.options(**JSON_OPTIONS).json(path, compression=compression)


def write_long_csv(df: DataFrame, path: str) -> None:
    """Write ``company_name`` and the six cell columns as long-format CSV, preserving row order. Nulls become ''."""
    write_csv(
        df.select(
            *(
                null_to_empty(name).alias(header)
                for name, header in LONG_HEADERS.items()
            )
        ),
        path,
    )


def write_wide(records_df: DataFrame, catalog: Catalog, txn: Transaction) -> None:
    """Write the 'wide_csv' and 'wide_json' outputs: ``company_id`` followed by one column per attribute."""
    wide_df = records_df.selectExpr("company_id", *wide_column_exprs(catalog))
    csv_path = txn.new_path("wide_csv")
    json_path = txn.new_path("wide_json")
    run_concurrently(
        txn.spark,
        lambda: write_csv(wide_df, csv_path),
        lambda: write_json(wide_df, json_path),
    )


def flat_sheet_columns(catalog: Catalog) -> list[str]:
    """Return the flat sheet's column order: core columns first, then the rest sorted by name."""
    core_columns = [name for name in CORE_COLUMNS if name in catalog.columns]
    return core_columns + sorted(set(catalog.columns) - set(core_columns))


def write_flat_sheet(records_df: DataFrame, catalog: Catalog, path: str) -> None:
    """Write wide records as the flat CSV sheet consumed by the data quality rules."""
    write_csv(
        records_df.selectExpr(*wide_column_exprs(catalog, flat_sheet_columns(catalog))),
        path,
    )
