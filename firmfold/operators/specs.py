"""Validation that an attribute spec sheet must pass before any job uses it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.functions.text import null_to_empty, trim_sql, trim_whitespace


def has_valid_kind() -> Column:
    """Return whether the ``ac`` column is Atomic or Composite, ignoring case and surrounding whitespace."""
    exact_match = "ac IN ('Atomic', 'Composite')"
    return F.expr(
        f"coalesce({exact_match} OR lower({trim_sql('ac')}) IN ('atomic', 'composite'), false)"
    )


def with_spec_issues(specs: DataFrame, sheet_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``issues``: a record's first validation error, and whether it duplicates an earlier id or name.

    ``record_no`` orders the records and ``sheet_keys`` identify the sheet. A sheet is one small file,
    so no window partition holds more than one file's records.
    """
    name = F.lower(null_to_empty(trim_whitespace("column_name")))
    first_error = (
        F.when(F.coalesce("sr_no", F.lit(0)) <= 0, "sr_no must be > 0")
        .when(name == "", "column_name is required")
        .when(~has_valid_kind(), "ac must be Atomic or Composite")
        .when(
            F.col("minimum_element") > F.col("maximum_element"),
            "minimum_element cannot exceed maximum_element",
        )
    )

    def is_duplicate(key: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*sheet_keys, key).orderBy("record_no")
            )
            > 1
        )

    issues = F.array(
        first_error,
        F.when(is_duplicate(F.col("sr_no")), "duplicate sr_no"),
        F.when(is_duplicate(name), "duplicate column_name"),
    )
    return specs.withColumn("issues", F.array_compact(issues))
