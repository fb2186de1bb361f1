"""Helpers for safely embedding identifiers and literals in expressions.

Expressions that span all attributes are written as SQL strings, because building them through the Column API
takes longer than running them on a small table.
"""

import json
from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so that escaping and variable substitution settings can't alter it."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def sql_array(column_names: Iterable[str]) -> str:
    """Return a SQL expression for an array of the given string columns."""
    return f"CAST(array({', '.join(map(sql_name, column_names))}) AS ARRAY<STRING>)"


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or metrics, that doesn't need a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or UTC datetime to a ``timestamp_ntz`` literal, regardless of session or system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
