"""Data quality queries over the flat sheet, for individual rule families and for all families combined."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.operators.links import merge_probes
from firmfold.plans.sheets import report_cases, report_quality, report_uploaded_sheets
from firmfold.queries.exports import write_formatted_sheet
from firmfold.queries.ingest import read_uploads_by_kind
from firmfold.rules import standard
from firmfold.rules.configured import RuleBook
from firmfold.rules.grading import evaluate_rules
from firmfold.rules.ranges import evaluate_ranges
from firmfold.runtime import new_scratch_path
from firmfold.sources.csv_files import read_flat_sheet
from firmfold.sources.tables import (
    read_catalog,
    read_extended_sheet,
    read_sheet,
    read_table,
    read_tables,
    read_repartitioned_sheet,
)

# Reference year for date rules. Pinned so that results do not depend on when the checks run.
REPORTING_YEAR = 2026

_VERDICT_COLUMNS = ("row_no", "rule", "status")


def _load_rule_book(spark: SparkSession, tables: str) -> RuleBook:
    return RuleBook(read_sheet(spark, tables), read_table(spark, tables, "sheet_rules"))


def sheet_quality_report(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return status counts and the first failing record for each rule, across all families."""
    rules_df = read_table(spark, tables, "sheet_rules")
    return report_quality(
        read_sheet(spark, tables), rules_df, new_scratch_path(spark, "quality"), year
    ).table("rule_outcomes")


def export_quality_report(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Convert the long-format export to a flat sheet and return its quality report."""
    sheet_df = read_flat_sheet(
        spark,
        write_formatted_sheet(spark, tables).path("flat_csv"),
        read_catalog(spark, tables),
    )
    rules_df = read_table(spark, tables, "sheet_rules")
    return report_quality(
        sheet_df, rules_df, new_scratch_path(spark, "quality"), year
    ).table("rule_outcomes")


def uploaded_sheet_quality(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the quality report for each uploaded sheet file. Headers may be column names or labels."""
    inputs = read_uploads_by_kind(spark, tables, "sheet"), *read_tables(
        spark, tables, "attribute_specs", "sheet_rules"
    )
    return report_uploaded_sheets(
        *inputs, new_scratch_path(spark, "quality"), year
    ).table("rule_outcomes")


def rule_case_verdicts(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each acceptance case's first matching sample and its verdict: passed, failed or skipped."""
    rules_df, cases_df, probes_df, extra_probes_df = read_tables(
        spark, tables, "sheet_rules", "rule_cases", "url_probes", "extra_probes"
    )
    inputs = (
        read_extended_sheet(spark, tables),
        rules_df,
        cases_df,
        merge_probes(probes_df, extra_probes_df),
    )
    verdicts_df = report_cases(*inputs, new_scratch_path(spark, "cases"), year).table(
        "case_verdicts"
    )
    return verdicts_df.select("case_id", "row_no", "actual", "verdict")


def private_company_rules(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Check that private companies have all required fields and that their optional fields are well formed."""
    return standard.evaluate_private_companies(read_sheet(spark, tables), year).select(
        *_VERDICT_COLUMNS
    )


def sign_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check the sign (negative, zero or positive) of profit, growth, net promoter score and burn rate."""
    results_df = evaluate_rules(read_sheet(spark, tables), standard.SIGN_RULES)
    return results_df.selectExpr(
        *_VERDICT_COLUMNS, "number", f"{standard.ZERO_LIKE} AS zero_like"
    )


def percent_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check that percentages, revenue mixes and scores are within bounds."""
    return evaluate_rules(read_sheet(spark, tables), standard.PERCENT_RULES).select(
        *_VERDICT_COLUMNS
    )


def year_rules(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Check that historical events are dated in the past and planned events in the future."""
    return evaluate_rules(
        read_sheet(spark, tables), standard.YEAR_RULES, this_year=year
    ).select(*_VERDICT_COLUMNS, "years")


def ratio_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Classify acquisition cost ratios, burn multiples and pay splits into status bands."""
    return evaluate_rules(read_sheet(spark, tables), standard.RATIO_BANDS).select(
        *_VERDICT_COLUMNS
    )


def rate_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Classify churn, employee turnover and customer concentration into status bands."""
    return evaluate_rules(read_sheet(spark, tables), standard.RATE_BANDS).select(
        *_VERDICT_COLUMNS, "number"
    )


def margin_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Classify spend, margins and payback periods into status bands, skipping cells without a number."""
    return (
        evaluate_rules(read_sheet(spark, tables), standard.MARGIN_BANDS)
        .select(*_VERDICT_COLUMNS)
        .filter("status IS NOT NULL")
    )


def length_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check that names and free-text fields are within their length limits."""
    return evaluate_rules(read_sheet(spark, tables), standard.LENGTH_RULES).selectExpr(
        *_VERDICT_COLUMNS, "length(cell) AS text_length"
    )


def numeric_range_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check that ratings are within their scales and that sizes, including ranges, parse as non-negative numbers."""
    return evaluate_ranges(read_sheet(spark, tables))


def recency_rules(
    spark: SparkSession, tables: str, year: int = REPORTING_YEAR
) -> DataFrame:
    """Check that records mentioning events from the previous year are complete and well formed."""
    return standard.evaluate_recent_events(
        read_repartitioned_sheet(spark, tables), year - 1
    )


def url_format_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each URL against the pattern configured for its column."""
    return (
        _load_rule_book(spark, tables)
        .url_formats()
        .select(*_VERDICT_COLUMNS, "url", "wrong_kind")
    )


def url_sample_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first valid and the first malformed URL among each rule's first 20 URLs."""
    return _load_rule_book(spark, tables).url_spot_check()


def list_format_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check that list-valued cells meet the minimum item count and that every item has the expected format."""
    return (
        _load_rule_book(spark, tables)
        .list_formats()
        .selectExpr(*_VERDICT_COLUMNS, "size(parts) AS entries")
    )


def namesake_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Check that similarly named companies are distinct records that differ in at least one compared field."""
    return _load_rule_book(spark, tables).namesake_outcomes()


def boundary_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Return the match count and the first matching record for each boundary condition."""
    return _load_rule_book(spark, tables).boundary_samples()


def custom_rule_run(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each user-defined rule against the whole sheet and return its outcome."""
    return _load_rule_book(spark, tables).custom_outcomes()
