"""Declarative rules and an evaluator that applies any number of them to a sheet in a single pass.

Rule conditions are Spark SQL expressions over these derived columns, available for each cell:

``cell``       the raw cell value
``text``       the trimmed value
``lowered``    the trimmed value in lowercase
``populated``  whether the cell has a value
``number``     the first number in the cell, or null
``numbers``    all numbers in the cell
``years``      all four-digit years in the cell
``url``        the URL derived from the cell
``this_year``  the reference year for date checks

Derived columns that no rule uses are pruned and never computed.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.literals import typed_literal, sql_string_literal
from firmfold.functions.numbers import (
    extract_numbers,
    extract_years,
    extract_first_number,
)
from firmfold.functions.patterns import to_rlike_pattern
from firmfold.functions.text import is_populated
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.operators.links import cell_url
from firmfold.operators.reshape import explode_sheet_cells

PASS = "PASS"
ACCEPTABLE = "ACCEPTABLE"
WARNING = "WARNING"
FAIL = "FAIL"


@dataclass(frozen=True)
class Rule:
    """A data quality rule that assigns a status to each cell of one column.

    ``bands`` maps SQL conditions to statuses. The first true condition determines the status, and null is
    treated as false. ``details`` defines additional named SQL expressions that the conditions can reference.
    """

    column: str
    bands: Mapping[str, str | None]
    otherwise: str = FAIL
    rule_id: str | None = None
    details: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.column if self.rule_id is None else self.rule_id


def require(condition: str, *columns: str) -> list[Rule]:
    """Build one rule per column that passes cells meeting the condition and fails all others."""
    return [Rule(column, {condition: PASS}) for column in columns]


def full_match_sql(pattern: str, input_sql: str = "text") -> str:
    """Return a SQL predicate that is true when ``input_sql`` fully matches the regex."""
    return f"{input_sql} RLIKE {sql_string_literal(to_rlike_pattern(pattern))}"


def _status_sql(rule: Rule) -> str:
    branches = "".join(
        f" WHEN {condition} THEN {sql_string_literal(status) if status else 'NULL'}"
        for condition, status in rule.bands.items()
    )
    return (
        f"CASE{branches} ELSE {sql_string_literal(rule.otherwise)} END"
        if branches
        else sql_string_literal(rule.otherwise)
    )


def _select_by_rule(expressions: Iterable[str], data_type: str) -> Column:
    """Build a CASE expression that selects the expression for each row's rule by ``position``."""
    branches = "".join(
        f" WHEN {position} THEN {sql}" for position, sql in enumerate(expressions)
    )
    return F.expr(f"CASE position{branches} END" if branches else "NULL").cast(
        data_type
    )


def evaluate_rules(
    sheet_df: DataFrame,
    rules: Sequence[Rule],
    detail_types: Mapping[str, str] | None = None,
    every_cell: bool = False,
    this_year: int | None = None,
) -> DataFrame:
    """Return one row per rule and populated cell, with ``row_no``, ``rule``, ``status`` and the derived columns.

    Set ``every_cell`` to include unpopulated cells. ``detail_types`` maps the rules' details to Spark data types.
    Rules on missing columns are skipped. Reads only the columns the rules need and does not shuffle.
    """
    sheet_columns = set(sheet_df.columns)
    rules = [rule for rule in rules if rule.column in sheet_columns]
    cells_df = explode_sheet_cells(
        sheet_df, [rule.column for rule in rules], *sheet_columns & {"name"}
    ).withColumns(
        {
            "rule": typed_literal([rule.name for rule in rules], "array<string>")[
                F.col("position")
            ],
            "populated": is_populated("text"),
            "lowered": F.lower("text"),
            "number": extract_first_number("text"),
            "numbers": extract_numbers("text"),
            "years": extract_years("text"),
            "url": cell_url(),
            "this_year": F.lit(this_year or date.today().year),
        }
    )
    cells_df = cells_df if every_cell else cells_df.filter("populated")
    for name, data_type in (detail_types or {}).items():
        cells_df = cells_df.withColumn(
            name, _select_by_rule((rule.details[name] for rule in rules), data_type)
        )
    return with_columns_evaluated_once(
        cells_df, status=_select_by_rule(map(_status_sql, rules), "string")
    )
