"""Output contract for long-format exports: every company must have exactly the catalog's attribute ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog, with_sr_no
from firmfold.functions.text import null_to_empty, trim_whitespace
from firmfold.model import CELL_COLUMNS
from firmfold.operators.reshape import normalize_export_rows
from firmfold.runtime import require_columns

MAX_REPORTED_IDS = 10


def _id_count_aggregates(catalog: Catalog) -> list[Column]:
    """Return aggregates that count all ids and known ids over a company's distinct sr_no values."""
    return [
        F.count("sr_no").alias("id_count"),
        F.count_if(catalog.knows()).alias("known_count"),
    ]


def _is_id_set_valid(catalog: Catalog) -> Column:
    return (F.col("id_count") == len(catalog)) & (F.col("known_count") == len(catalog))


def check_id_sets(
    export: DataFrame, catalog: Catalog, max_ids: int = MAX_REPORTED_IDS
) -> DataFrame:
    """Check each company's ids against the catalog and report the lowest ``max_ids`` missing and extra ids."""
    ids = (
        normalize_export_rows(export)
        .filter("sr_no IS NOT NULL")
        .select("company_name", "sr_no")
        .distinct()
    )
    known_ids = F.collect_list(F.when(catalog.knows(), F.col("sr_no")))
    id_counts = ids.groupBy("company_name").agg(
        *_id_count_aggregates(catalog), known_ids.alias("known")
    )
    extra_ids = (
        ids.filter(~catalog.knows())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("company_name").orderBy("sr_no")),
        )
        .filter(F.col("place") <= max_ids)
        .groupBy("company_name")
        .agg(F.sort_array(F.collect_list("sr_no")).alias("extra_ids"))
    )
    return id_counts.join(extra_ids, "company_name", "left").select(
        "company_name",
        "id_count",
        (F.col("id_count") == len(catalog)).alias("count_ok"),
        _is_id_set_valid(catalog).alias("set_ok"),
        F.slice(F.array_except(catalog.all_sr_nos(), "known"), 1, max_ids).alias(
            "missing_ids"
        ),
        F.coalesce("extra_ids", F.array()).alias("extra_ids"),
    )


def validate_company_ids(ids: DataFrame, catalog: Catalog) -> DataFrame:
    """Return a ``passed`` flag per company, given one row per company and sr_no (null for non-numeric ids)."""
    id_counts = ids.groupBy("company_name").agg(
        F.count("*").alias("size"), *_id_count_aggregates(catalog)
    )
    return id_counts.select(
        "company_name",
        (_is_id_set_valid(catalog) & (F.col("size") == len(catalog))).alias("passed"),
    )


def run_export_checks(export: DataFrame, catalog: Catalog) -> DataFrame:
    """Run five export-level checks in a single pass and return the violation count for each."""
    require_columns(export.columns, ["company_name", *CELL_COLUMNS], "the export")
    ids = (
        with_sr_no(export)
        .groupBy(
            null_to_empty(trim_whitespace("company_name")).alias("company_name"),
            "sr_no",
        )
        .count()
    )
    per_company = ids.groupBy("company_name").agg(
        F.sum(F.when(F.isnull("sr_no"), F.col("count"))).alias("not_numeric"),
        *_id_count_aggregates(catalog)
    )
    is_company = (F.col("company_name") != "") & (F.col("id_count") > 0)
    violation_counts = {
        "has_rows": F.count("*") == 0,
        "has_companies": F.count_if(is_company) == 0,
        "numeric_ids": F.coalesce(F.sum("not_numeric"), F.lit(0)),
        "id_count": F.count_if(is_company & (F.col("id_count") != len(catalog))),
        "id_set": F.count_if(is_company & ~_is_id_set_valid(catalog)),
    }
    totals = per_company.agg(
        *(count.cast("bigint").alias(name) for name, count in violation_counts.items())
    )
    return totals.unpivot(
        [], list(violation_counts), "check_name", "offenders"
    ).withColumn("passed", F.col("offenders") == 0)


def gate_verdicts(export: DataFrame, catalog: Catalog) -> dict[str, bool]:
    """Return whether each check in ``run_export_checks`` passed, for use in a job report."""
    return {
        row.check_name: row.passed
        for row in run_export_checks(export, catalog).collect()
    }
