"""Numeric range checks: ratings must be within their scales, and sizes must parse as non-negative numbers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal
from firmfold.functions.numbers import (
    is_rating_between,
    parse_range_start,
    parse_rating,
    parse_size,
)
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.operators.reshape import explode_populated_cells
from firmfold.rules.grading import FAIL, PASS

# Allowed (min, max) values for each rating column.
RATING_SCALES = {
    "website_rating": (0, 10),
    "glassdoor_rating": (1, 5),
    "indeed_rating": (1, 5),
    "google_rating": (1, 5),
}

# Columns that hold a count, a rank or an amount.
SIZE_COLUMNS = (
    "employee_size",
    "hiring_velocity",
    "office_count",
    "website_traffic_rank",
    "social_media_followers",
    "annual_revenue",
    "valuation",
    "total_capital_raised",
    "customer_acquisition_cost",
    "customer_lifetime_value",
    "runway_months",
    "burn_multiplier",
    "r_and_d_investment",
    "training_spend",
    "tam",
    "sam",
    "som",
)


def evaluate_ranges(
    sheet_df: DataFrame,
    scales: Mapping[str, tuple[float, float]] = RATING_SCALES,
    size_columns: Sequence[str] = SIZE_COLUMNS,
) -> DataFrame:
    """Validate each populated rating or size. Returns ``row_no``, ``rule`` (the column name), ``status`` and ``figure``.

    For a size range such as '10-20M', ``figure`` is the lower bound and ``from_range`` is true. Columns missing
    from the sheet are skipped. Reads only the rating and size columns and does not shuffle.
    """
    cells_df = explode_populated_cells(
        sheet_df,
        [
            name
            for name in dict.fromkeys([*scales, *size_columns])
            if name in sheet_df.columns
        ],
    )
    scale = typed_literal(dict(scales), "map<string, array<double>>")[
        F.col("column_name")
    ]
    parsed_df = with_columns_evaluated_once(
        cells_df,
        alone=F.when(scale.isNull(), parse_size("text")).otherwise(
            parse_rating("text")
        ),
        lower_end=F.when(scale.isNull(), parse_range_start("text")),
    ).withColumn("figure", F.coalesce("alone", "lower_end"))
    is_valid = F.when(scale.isNull(), F.col("figure") >= 0).otherwise(
        is_rating_between("text", scale[0], scale[1])
    )
    return parsed_df.select(
        "row_no",
        F.col("column_name").alias("rule"),
        F.when(is_valid, PASS).otherwise(FAIL).alias("status"),
        "figure",
        F.isnotnull("lower_end").alias("from_range"),
    )
