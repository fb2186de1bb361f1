"""Run all rule families against one sheet and aggregate the results per rule."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.rules.configured import RuleBook
from firmfold.rules.grading import ACCEPTABLE, FAIL, PASS, WARNING, evaluate_rules
from firmfold.rules.standard import (
    CELL_FAMILIES,
    PRIVATE_COMPANY_RULES,
    RECENT_EVENTS,
    evaluate_private_companies,
    evaluate_recent_events,
)

_STATUS_BY_COUNT_COLUMN = {
    "passed": PASS,
    "acceptable": ACCEPTABLE,
    "warned": WARNING,
    "failed": FAIL,
}


def rule_outcomes(
    rule_book: RuleBook, this_year: int, *group_cols: Column
) -> DataFrame:
    """Return cell counts by status and the first failing record for each family and rule.

    Each family reads only its own columns and is partially aggregated map-side, followed by one small shuffle.
    ``group_cols`` are extra grouping expressions over ``row_no``; each group is counted as a separate sheet.
    """
    results_by_family = {
        "private_company_rules": evaluate_private_companies(rule_book.sheet, this_year),
        **{
            name: evaluate_rules(rule_book.sheet, rules, this_year=this_year)
            for name, rules in CELL_FAMILIES.items()
        },
        "recency_rules": evaluate_recent_events(rule_book.sheet, this_year - 1),
        "url_format_rules": rule_book.url_formats(),
        "list_format_rules": rule_book.list_formats(),
    }
    family_dfs = (
        df.selectExpr(f"'{name}' AS family", "rule", "row_no", "status")
        for name, df in results_by_family.items()
    )
    counts_df = (
        reduce(DataFrame.union, family_dfs)
        .groupBy(*group_cols, "family", "rule")
        .agg(
            F.count("status").alias("checked"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in _STATUS_BY_COUNT_COLUMN.items()
            ),
            F.min(F.when(F.col("status") == FAIL, F.col("row_no"))).alias(
                "first_failed_row"
            ),
        )
    )
    return counts_df.filter("checked > 0")


def skipped_rules(rule_book: RuleBook) -> list[dict[str, str]]:
    """List the rules skipped because a required column is missing, with one entry per rule and missing column."""
    requirements = [
        *(
            ("private_company_rules", rule.name, ("nature_of_company", rule.column))
            for rule in PRIVATE_COMPANY_RULES
        ),
        *(
            (family, rule.name, (rule.column,))
            for family, rules in CELL_FAMILIES.items()
            for rule in rules
        ),
        *(("recency_rules", event.name, event.reads) for event in RECENT_EVENTS),
    ]
    sheet_columns = set(rule_book.sheet.columns)
    skipped = [
        (family, rule, column)
        for family, rule, columns in requirements
        for column in columns
        if column not in sheet_columns
    ]
    for rule_type in ("url", "list"):
        rules_missing_column = (
            rule
            for rule in rule_book.family(rule_type)
            if rule.column_name not in rule_book.columns
        )
        skipped += [
            (f"{rule_type}_format_rules", rule.rule_id, rule.column_name)
            for rule in rules_missing_column
        ]
    return [dict(zip(("family", "rule", "column_name"), entry)) for entry in skipped]
