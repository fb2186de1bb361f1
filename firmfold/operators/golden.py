"""Build the golden record by selecting the single best candidate row per company and attribute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import LABEL_COLUMNS, Catalog
from firmfold.functions.text import (
    is_blank,
    is_missing,
    count_items,
    null_to_empty,
    trim_whitespace,
)
from firmfold.model import CONTENT_COLUMNS, NOT_FOUND
from firmfold.operators.grouping import narrowed
from firmfold.operators.reshape import normalize_export_rows, get_latest_export_rows
from firmfold.operators.row_contract import (
    first_cell_fault,
    single_row_issue_count,
    is_required_value_missing,
)
from firmfold.operators.strict import with_strict_errors
from firmfold.runtime import checkpoint

COMPANY_ATTRIBUTE_KEYS = ("company_name", "sr_no")

# How a company's rows were selected: rule-based ranking or LLM review.
METHOD_RULE = "deterministic"
METHOD_REVIEW = "llm"


def with_merit_score(candidates: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter candidates to known attributes and add a ``merit`` score, where higher is better.

    Candidates rank by item count, then value length, then whether they have a source. The three
    criteria are bit-packed into one integer. Missing values score -1.
    """
    text = F.col("text")
    item_count = (
        F.when(F.col("composite"), count_items(text)).otherwise(1).cast("bigint")
    )
    has_source = (~is_blank("source")).cast("bigint")
    score = (
        F.shiftleft(item_count, 32)
        + F.shiftleft(F.length(text).cast("bigint"), 1)
        + has_source
    )
    known_candidates = catalog.known_rows(candidates, "composite").withColumn(
        "text", trim_whitespace("value")
    )
    return known_candidates.withColumn(
        "merit", F.when(is_missing(text), -1).otherwise(score)
    ).drop("composite", "text")


def best_candidate_agg(
    columns: Sequence[str], arrival_order: Sequence[str] = ("row_id",)
) -> Column:
    """Return an aggregate that selects ``columns`` from the highest-scoring row; the earliest arrival wins ties."""
    return F.min(
        F.struct(
            (-F.col("merit")).alias("demerit"),
            *dict.fromkeys([*arrival_order, *columns]),
        )
    ).alias("winner")


def get_candidate_companies(candidates: DataFrame) -> DataFrame:
    """Return each company that has candidates, with its latest ``generated_at``."""
    return candidates.groupBy("company_name").agg(
        F.max("generated_at").alias("generated_at")
    )


def build_golden_record(
    candidates: DataFrame,
    catalog: Catalog,
    companies: DataFrame | None = None,
    arrival_order: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return one row per company and attribute: the best candidate's full row, or a 'Not Found' placeholder.

    The best candidate is selected with an aggregate, so partial aggregation reduces a frequently
    researched company to one row per attribute in each task before the shuffle. ``companies`` defaults
    to the companies with candidates; any extra columns it has are passed through.
    """
    if companies is None:
        companies = candidates.select("company_name").distinct()
    winners = (
        with_merit_score(candidates, catalog)
        .groupBy(*COMPANY_ATTRIBUTE_KEYS)
        .agg(best_candidate_agg([*CONTENT_COLUMNS, "row_id"], arrival_order))
    )
    joined = catalog.join(
        catalog.grid(companies).join(winners, list(COMPANY_ATTRIBUTE_KEYS), "left"),
        *LABEL_COLUMNS,
    )
    labels = [
        F.coalesce(f"winner.{name}", f"spec_{name}").alias(name)
        for name in ("category", "ac", "parameter")
    ]
    return joined.select(
        *companies.columns,
        "sr_no",
        *labels,
        F.when(F.isnull("winner"), NOT_FOUND)
        .otherwise(null_to_empty("winner.value"))
        .alias("value"),
        null_to_empty("winner.source").alias("source"),
        "winner.row_id",
    )


def summarize_consolidation(golden: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize a golden record in two rows, one for relaxed validation and one for strict validation."""
    validated = catalog.join(with_strict_errors(golden, catalog), "required")
    per_company = validated.groupBy("company_name").agg(
        F.count_if(F.size("errors") > 0).alias("errors"),
        F.sum(
            single_row_issue_count(first_cell_fault(), is_required_value_missing())
        ).alias("issues"),
    )
    totals = per_company.selectExpr(
        "count(*) AS records",
        "count_if(errors = 0) AS flawless",
        "coalesce(sum(errors), 0) AS errors",
        "coalesce(sum(issues), 0) AS issues",
    )
    return totals.selectExpr(
        "*", "explode(array(false, true)) AS strict_validation"
    ).selectExpr(
        "strict_validation",
        f"'{METHOD_RULE}' AS consolidation_method",
        f"{len(catalog)}L AS row_count_target",
        "records AS record_count",
        "IF(strict_validation, flawless, records) AS valid_records",
        "IF(strict_validation, errors, 0L) AS total_validation_errors",
        "issues AS row_issues",
    )


def build_change_report(
    candidates: DataFrame, export: DataFrame, catalog: Catalog
) -> DataFrame:
    """Report the values in a long-format export that rerunning consolidation would fill, lose or change."""
    export_rows = normalize_export_rows(export)
    exported_companies = checkpoint(export_rows.select("company_name").distinct())
    candidates = narrowed(candidates, exported_companies, ["company_name"])
    common_companies = (
        candidates.select("company_name")
        .distinct()
        .join(exported_companies, "company_name")
    )
    normalized_value = F.when(
        ~is_missing(trim_whitespace("value")), trim_whitespace("value")
    )
    winners = (
        with_merit_score(candidates, catalog)
        .groupBy(*COMPANY_ATTRIBUTE_KEYS)
        .agg(best_candidate_agg(["value"]))
    )
    new_values = winners.select(*COMPANY_ATTRIBUTE_KEYS, "winner.value").select(
        *COMPANY_ATTRIBUTE_KEYS, normalized_value.alias("new_value")
    )
    old_values = get_latest_export_rows(export_rows).select(
        *COMPANY_ATTRIBUTE_KEYS, normalized_value.alias("old_value")
    )
    change_type = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "lost")
        .otherwise("changed")
    )
    return (
        catalog.grid(common_companies)
        .join(old_values, list(COMPANY_ATTRIBUTE_KEYS), "left")
        .join(new_values, list(COMPANY_ATTRIBUTE_KEYS), "left")
        .filter("NOT old_value <=> new_value")
        .withColumn("change", change_type)
    )
