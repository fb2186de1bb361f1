"""Merge parsed payloads per company and check provider coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.providers import payload_path, provider_rank, parse_providers
from firmfold.functions.text import trim_whitespace
from firmfold.model import PROVIDERS
from firmfold.operators.grouping import collect_sorted, skew_safe_join
from firmfold.operators.validation import count_delivery_issues


def get_distinct_companies(company_list: DataFrame) -> DataFrame:
    """Return the distinct non-null company names, without normalizing them."""
    return company_list.select("company_name").dropna().distinct()


def build_expected_calls(
    company_list: DataFrame, providers: str | Sequence[str]
) -> DataFrame:
    """Return one row per listed company and requested provider."""
    return get_distinct_companies(company_list).withColumn(
        "provider", F.explode(F.lit(list(parse_providers(providers))))
    )


def merge_payloads(
    payloads: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Merge the ``providers``, ``rows`` and ``issues`` of each company's payloads, ordered by provider, then path.

    Pass only current payloads, so that a company has one per provider however often it was researched.
    """
    payload_struct = F.struct(
        provider_rank(providers).alias("rank"),
        "path",
        "provider",
        "generated_at",
        "rows",
        "issues",
    )
    return collect_sorted(
        payloads, ["company_name"], payload_struct, "parts"
    ).selectExpr(
        "company_name",
        "array_max(parts.generated_at) AS generated_at",
        "parts.provider AS providers",
        "flatten(parts.rows) AS rows",
        "flatten(parts.issues) AS issues",
    )


def provider_coverage(
    company_list: DataFrame, payloads: DataFrame, providers: str | Sequence[str]
) -> DataFrame:
    """Return the ``status`` of the expected payload file for each listed company and requested provider."""
    expected_df = build_expected_calls(company_list, providers).withColumn(
        "path", payload_path()
    )
    actual_df = payloads.selectExpr(
        "path", "readable", "company_name AS owner", "error", "size(rows) AS size"
    )
    status = (
        F.when(F.isnull("readable"), "absent")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("owner") != trim_whitespace("company_name"), "other_company")
        .when(F.isnotnull("error"), "failed")
        .when(F.col("size") == 0, "empty")
        .otherwise("ok")
    )
    return skew_safe_join(expected_df, actual_df, ["path"]).select(
        "company_name", "provider", "path", status.alias("status")
    )


def recount_payloads(payloads: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare each readable payload file's declared row and issue counts with recomputed counts."""
    declared_df = payloads.filter("readable").selectExpr(
        "path",
        "company_name",
        "provider",
        "row_count AS declared_rows",
        "size(rows) AS actual_rows",
        "issue_count AS declared_issues",
        "rows",
    )
    file_columns = declared_df.drop("rows").columns
    rows_df = declared_df.select(
        *file_columns, F.posexplode_outer("rows").alias("row_id", "row")
    ).select("*", "row.*")
    issue_counts_df = count_delivery_issues(rows_df, catalog, file_columns)
    is_stale_sql = "declared_rows != actual_rows OR declared_issues != issue_count"
    return issue_counts_df.selectExpr(
        *file_columns, "issue_count AS actual_issues", f"{is_stale_sql} AS stale"
    )
