"""Shared test helpers."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.functions.text import WHITE_SPACE
from firmfold.model import CORE_COLUMNS
from firmfold.sources.tables import SCHEMAS

NOON = datetime(2026, 3, 1, 12)


def make_spec(sr_no: int, column_name: str, **overrides) -> dict:
    """Build an attribute spec with no constraints other than the given overrides."""
    defaults = {
        "parameter": column_name.title(),
        "category": "Basics",
        "ac": "Atomic",
        "data_type": "TEXT",
    }
    return {
        "sr_no": str(sr_no),
        "column_name": column_name,
        "nullability": "",
        "regex_pattern": "",
        **defaults,
        **overrides,
    }


SPECS = [
    make_spec(1, "name", nullability="NOT NULL"),
    make_spec(
        2,
        "incorporation_year",
        data_type="INTEGER",
        regex_pattern="`(19|20)`",
        minimum_element=4,
    ),
    make_spec(10, "countries", ac="Composite", regex_pattern="^(Peru|Chad|Fiji)$"),
]


def make_candidate(
    row_id: int, raw_id: str | None, value: str | None, **overrides
) -> dict:
    """Build a candidate row with valid defaults and the given column overrides."""
    run_metadata = {
        "run_id": 1,
        "company_name": "Acme",
        "provider": "vexlo",
        "generated_at": NOON,
    }
    labels = {
        "category": "Basics",
        "ac": "Atomic",
        "parameter": "Label",
        "source": "site",
    }
    return {
        "row_id": row_id,
        "id": raw_id,
        "value": value,
        **run_metadata,
        **labels,
        **overrides,
    }


def make_answer(
    answer_id: int, sr_no: int, stage: str, text: str | None, **overrides
) -> dict:
    """Build a refill answer row, defaulting to provider vexlo and company Acme."""
    defaults = {
        "company_name": "Acme",
        "provider": "vexlo",
        "sr_no": str(sr_no),
        "answered_at": NOON,
    }
    return {
        "answer_id": answer_id,
        "stage": stage,
        "answer": text,
        **defaults,
        **overrides,
    }


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_data_dir(scale: str) -> str:
    """Return the input table directory for a scale factor such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts, for use in brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts (which may omit columns), given a DDL schema or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_sheet_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Build a flat sheet with the core columns plus any columns in the records, numbering rows from 1."""
    columns = dict.fromkeys(
        [
            *CORE_COLUMNS,
            *(name for record in records for name in record if name != "company_id"),
        ]
    )
    schema = "row_no long, company_id long, " + ", ".join(
        f"`{name}` string" for name in columns
    )
    return frame(
        spark,
        schema,
        [
            {"row_no": i, "company_id": i, **record}
            for i, record in enumerate(records, 1)
        ],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan, which is the final plan if it has been collected."""
    return df._jdf.queryExecution().simpleString()


def get_sanitized_plan(df: DataFrame) -> str:
    """Return ``get_physical_plan`` without the trim character list, whose line breaks would split plan nodes."""
    return get_physical_plan(df).replace(WHITE_SPACE, "")


def capture_write_plans(monkeypatch, method: str) -> list[str]:
    """Patch a DataFrameWriter method such as 'parquet' and return a list that collects each later write's plan."""
    plans = []
    original_write = getattr(DataFrameWriter, method)

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_sanitized_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, method, capture_and_write)
    return plans


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total number of bytes Spark has read from files so far."""
    file_system = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    return sum(
        statistics.getBytesRead() for statistics in file_system.getAllStatistics()
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple((key, _comparable(item)) for key, item in value.items())
    return tuple(map(_comparable, value)) if isinstance(value, list) else value


def diff_against_sql(result: pa.Table, sql: str, data_dir: str) -> dict:
    """Diff a query result against reference SQL run in DuckDB on the same tables; return an empty dict on a match."""
    with duckdb.connect() as connection:
        for table in [*SCHEMAS, "company_sheet"]:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = pa.table(connection.sql(sql))
    if expected.column_names != result.column_names:
        return {"columns": result.column_names, "expected": expected.column_names}
    actual_rows, expected_rows = (
        Counter(_comparable(list(row.values())) for row in table.to_pylist())
        for table in (result, expected)
    )
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    return (
        {
            "counts": (len(extra), len(missing)),
            "surplus": extra[:2],
            "absent": missing[:2],
        }
        if actual_rows != expected_rows
        else {}
    )
