"""Data profiling queries for the flat sheet: completeness, types, duplicates, links and similar companies."""

from pyspark.sql import DataFrame, SparkSession

from firmfold.operators import clusters, links, profiling, similar_names
from firmfold.operators.strict import validate_wide_records
from firmfold.sources.tables import (
    read_catalog,
    read_sheet,
    read_table,
    read_repartitioned_sheet,
)


def column_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the completeness of each column, overall and for private companies."""
    return profiling.compute_column_completeness(
        read_repartitioned_sheet(spark, tables), read_catalog(spark, tables)
    )


def record_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report each record's populated cells and missing required values."""
    return profiling.compute_record_coverage(
        read_repartitioned_sheet(spark, tables), read_catalog(spark, tables)
    )


def column_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records with each column's maximum and minimum numeric value."""
    return profiling.compute_column_extremes(read_repartitioned_sheet(spark, tables))


def type_conformance(spark: SparkSession, tables: str) -> DataFrame:
    """Check each column's values against its declared type."""
    return profiling.check_type_conformance(
        read_repartitioned_sheet(spark, tables), read_catalog(spark, tables)
    )


def sheet_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse monetary values into comparable numeric amounts."""
    return profiling.parse_amounts(read_sheet(spark, tables))


def duplicate_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of records with the same content."""
    return profiling.find_duplicate_records(read_sheet(spark, tables))


def wide_record_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each record against the required flags, types and patterns of all attributes."""
    return validate_wide_records(
        read_repartitioned_sheet(spark, tables), read_catalog(spark, tables)
    )


def url_probe_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each link in the sheet by its latest probe result."""
    return links.with_probe_flags(
        links.extract_sheet_links(read_sheet(spark, tables)),
        read_table(spark, tables, "url_probes"),
    )


def url_probe_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct URLs that still need to be probed."""
    return links.get_unprobed_urls(
        links.extract_sheet_links(read_sheet(spark, tables)),
        read_table(spark, tables, "url_probes"),
    )


def company_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster companies that are linked by shared contact details."""
    return clusters.cluster_companies(read_sheet(spark, tables))


def similar_company_names(spark: SparkSession, tables: str) -> DataFrame:
    """Find all pairs of near-duplicate company names."""
    return similar_names.find_similar_company_names(read_sheet(spark, tables))
