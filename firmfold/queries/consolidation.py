"""Queries for the golden record and for provider and attribute statistics over the candidate rows."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.operators import golden, insights, trust
from firmfold.operators.review import audit_picks
from firmfold.operators.strict import with_strict_errors
from firmfold.sources.replies import parse_reviews, picked_rows
from firmfold.sources.tables import read_candidates, read_table


def golden_record(spark: SparkSession, tables: str) -> DataFrame:
    """Return the single best row per company and attribute."""
    return golden.build_golden_record(*read_candidates(spark, tables))


def golden_strict_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the golden rows that fail strict validation, with their errors."""
    candidates, catalog = read_candidates(spark, tables)
    invalid_rows = with_strict_errors(
        golden.build_golden_record(candidates, catalog), catalog
    ).filter("size(errors) > 0")
    return catalog.join(invalid_rows, "column_name").select(
        *golden.COMPANY_ATTRIBUTE_KEYS, "column_name", "value", "errors"
    )


def consolidation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the golden record under relaxed and strict validation."""
    candidates, catalog = read_candidates(spark, tables)
    return golden.summarize_consolidation(
        golden.build_golden_record(candidates, catalog), catalog
    )


def golden_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exported values that a new consolidation would populate, remove or change."""
    candidates, catalog = read_candidates(spark, tables)
    return golden.build_change_report(
        candidates, read_table(spark, tables, "export_rows"), catalog
    )


def review_fabrication_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each row selected by a review matches an existing candidate and that candidate's source."""
    candidates, catalog = read_candidates(spark, tables)
    reviews = read_table(spark, tables, "review_responses").dropDuplicates(
        ["review_id"]
    )
    return audit_picks(picked_rows(parse_reviews(reviews, catalog)), candidates)


def provider_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Return how often each provider answers, is selected, or supplies the only value, per category."""
    return insights.build_provider_scorecard(*read_candidates(spark, tables))


def provider_trust(spark: SparkSession, tables: str) -> DataFrame:
    """Score each provider's reliability per attribute, based on its agreement with reliable providers."""
    return trust.compute_provider_trust(*read_candidates(spark, tables))


def attribute_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the company attributes with conflicting candidates, along with the best-supported value."""
    return insights.find_attribute_conflicts(*read_candidates(spark, tables))


def top_composite_items(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten items of each list attribute by company count."""
    return insights.get_top_items(*read_candidates(spark, tables))


def approx_attribute_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct values and companies among each attribute's candidates."""
    return insights.estimate_attribute_cardinality(*read_candidates(spark, tables))


def approx_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of value length per provider and attribute."""
    return insights.compute_length_quantiles(*read_candidates(spark, tables))


def approx_stock_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Find the values that occur in roughly 0.5% or more of a provider's rows."""
    return insights.find_frequent_values(read_table(spark, tables, "candidate_rows"))
