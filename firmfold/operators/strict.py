"""Strict validation of values against their attribute's bounds, regex pattern, type and allowed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import sql_string_literal
from firmfold.functions.numbers import FULL_INTEGER_PATTERN, FULL_NUMBER_PATTERN
from firmfold.functions.patterns import CompiledPattern
from firmfold.functions.text import (
    is_missing,
    count_items,
    items,
    null_to_empty,
    trim_whitespace,
    trim_columns,
)
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.operators.reshape import explode_sheet_cells
from firmfold.operators.row_contract import evaluate_accepted_rows

MAX_WIDE_RECORD_ERRORS = 50

_FIELD_TRAITS = (
    "minimum_element",
    "maximum_element",
    "pattern_no",
    "wants_integer",
    "wants_decimal",
)


def _not_integer_sql(value_sql: str) -> str:
    return f"NOT {value_sql} RLIKE {sql_string_literal(FULL_INTEGER_PATTERN)}"


def _not_decimal_sql(value_sql: str) -> str:
    return (
        f"NOT replace({value_sql}, ',') RLIKE {sql_string_literal(FULL_NUMBER_PATTERN)}"
    )


def _pattern_check_sql(patterns: list[tuple[int, CompiledPattern]]) -> str:
    """Build SQL that binary-searches for the row's ``pattern_no`` and matches ``tested``; null if not found."""
    if len(patterns) < 2:
        return (
            "".join(
                f"IF(pattern_no = {n}, {p.matches('tested')}, NULL)"
                for n, p in patterns
            )
            or "true"
        )
    lower = patterns[: len(patterns) // 2]
    upper = patterns[len(patterns) // 2 :]
    return f"IF(pattern_no < {upper[0][0]}, {_pattern_check_sql(lower)}, {_pattern_check_sql(upper)})"


def _build_field_checks(rows: DataFrame, catalog: Catalog) -> dict[str, str]:
    """Map each field issue's SQL message expression to the SQL predicate that detects it in ``text``.

    Patterns are inlined as literals because a pattern read from a column would be recompiled for every row. They
    are wrapped in a lambda to keep them out of the generated method, which would get too large for the JIT.
    """
    patterns = sorted(catalog.patterns_for(lambda: rows).items())
    jvm_check = _pattern_check_sql(
        [
            (pattern_no, pattern)
            for pattern_no, pattern in patterns
            if not pattern.on_heap
        ]
    )
    on_heap_checks = [
        pattern.matches("text", f"pattern_no = {pattern_no}")
        for pattern_no, pattern in patterns
        if pattern.on_heap
    ]
    matches = f"coalesce({', '.join([*on_heap_checks, f'forall(array(text), tested -> {jvm_check})'])})"
    return {
        "concat('length<', minimum_element)": "minimum_element > length(text)",
        "concat('length>', maximum_element)": "maximum_element < length(text)",
        "'regex mismatch'": f"pattern_no IS NOT NULL AND text != '' AND NOT {matches}",
        "'not integer'": f"wants_integer AND text != '' AND {_not_integer_sql('text')}",
        "'not decimal'": f"wants_decimal AND text != '' AND {_not_decimal_sql('text')}",
    }


def _collect_error_messages(checks: list[tuple[str, str]]) -> Column:
    """Return an array of the messages whose predicate is true."""
    entries = ", ".join(
        f"IF({predicate}, {message}, NULL)" for message, predicate in checks
    )
    return F.expr(f"array_compact(CAST(array({entries}) AS ARRAY<STRING>))")


def find_field_issues(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per length, pattern or type issue in an accepted row.

    Values are checked map-side, so only one bit per check is shuffled.
    """
    known_rows = catalog.known_rows(rows, *_FIELD_TRAITS).withColumn(
        "text", trim_whitespace("value")
    )
    checks = _build_field_checks(known_rows, catalog)
    bitmask = F.expr(
        " + ".join(
            f"IF({predicate}, {1 << bit}, 0)"
            for bit, predicate in enumerate(checks.values())
        )
    )
    flagged = catalog.join(
        evaluate_accepted_rows(known_rows, bitmask).filter("finding > 0"),
        "minimum_element",
        "maximum_element",
    )
    issues = _collect_error_messages(
        [(message, f"getbit(finding, {bit}) = 1") for bit, message in enumerate(checks)]
    )
    return flagged.select(
        "row_id", F.explode(issues).alias("issue"), "company_name", "provider", "sr_no"
    )


def find_enum_issues(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per accepted value or list item that is not among its attribute's allowed values."""
    enum_rows = catalog.known_rows(rows, "composite", "members").filter(
        "members IS NOT NULL"
    )
    text = trim_whitespace("value")
    value_items = F.when(F.col("composite"), items("value")).otherwise(F.array(text))
    invalid_items = F.transform(
        value_items, lambda item: F.when(~F.array_contains("members", item), item)
    )
    findings = evaluate_accepted_rows(
        enum_rows, F.when(~is_missing(text), invalid_items)
    )
    return (
        findings.select(
            "row_id", "sr_no", F.posexplode("finding").alias("index", "item")
        )
        .filter("item IS NOT NULL")
        .selectExpr("row_id", "index + 1 AS item_no", "sr_no", "item")
    )


def find_item_count_issues(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Find list values with too few or too many items, treating the attribute's bounds as item counts."""
    composite_rows = catalog.known_rows(
        rows, "composite", "minimum_element", "maximum_element"
    ).filter("composite")
    text = trim_whitespace("value")
    counted = with_columns_evaluated_once(
        composite_rows, item_count=F.when(~is_missing(text), count_items(text))
    )
    return counted.filter(
        "item_count < minimum_element OR item_count > maximum_element"
    ).selectExpr(
        "row_id",
        "sr_no",
        "item_count",
        "IF(item_count < minimum_element, 'too_few', 'too_many') AS issue",
        "CAST(IF(item_count < minimum_element, minimum_element, maximum_element) AS INT) AS bound",
    )


def with_strict_errors(golden: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``errors`` to consolidated rows: field issues, a missing value, or multiple values in an atomic attribute."""
    text = F.col("text")
    trimmed = golden.withColumn("text", null_to_empty(trim_whitespace("value")))
    joined = catalog.join(trimmed, "required", "composite", *_FIELD_TRAITS)
    field_errors = F.when(
        F.col("required") & (text == ""), F.array(F.lit("required value is empty"))
    ).otherwise(
        _collect_error_messages(list(_build_field_checks(joined, catalog).items()))
    )
    value_errors = F.array(
        F.when(is_missing(text), "empty_or_not_found"),
        F.when(
            ~F.col("composite") & (count_items(text) > 1), "atomic_has_multiple_values"
        ),
    )
    validated = with_columns_evaluated_once(
        joined, errors=F.concat(field_errors, F.array_compact(value_errors))
    )
    return validated.select(*golden.columns, "errors")


def validate_wide_records(
    sheet: DataFrame, catalog: Catalog, max_errors: int = MAX_WIDE_RECORD_ERRORS
) -> DataFrame:
    """Return each wide record's validity, error count and first ``max_errors`` errors, without a shuffle."""
    patterns = catalog.patterns_for(
        lambda: catalog.join(
            explode_sheet_cells(sheet, catalog.columns), "pattern_no", on="position"
        )
    )
    checks = []
    for position, attribute in enumerate(catalog.attributes):
        value_sql = f"texts[{position}]"
        pattern = patterns.get(catalog.pattern_no(attribute))
        attribute_checks = {
            "required value missing": attribute.required and f"{value_sql} IS NULL",
            "required value empty": attribute.required and f"{value_sql} = ''",
            "integer expected": attribute.wants_integer
            and f"{value_sql} != '' AND {_not_integer_sql(value_sql)}",
            "decimal expected": attribute.wants_decimal
            and f"{value_sql} != '' AND {_not_decimal_sql(value_sql)}",
            "regex mismatch": pattern
            and f"{value_sql} != '' AND NOT {pattern.matches(value_sql)}",
        }
        checks += [
            (sql_string_literal(f"{attribute.parameter}: {error}"), predicate)
            for error, predicate in attribute_checks.items()
            if predicate
        ]
    trimmed = sheet.select("row_no", trim_columns(catalog.columns).alias("texts"))
    return with_columns_evaluated_once(
        trimmed, errors=_collect_error_messages(checks)
    ).select(
        "row_no",
        (F.size("errors") == 0).alias("is_valid"),
        F.size("errors").alias("error_count"),
        F.array_join(F.slice("errors", 1, max_errors), "; ").alias("message"),
    )
