"""Review-based consolidation: apply and audit an external reviewer's picks among the candidates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.text import parse_id, is_missing, null_to_empty, trim_whitespace
from firmfold.model import CONTENT_COLUMNS
from firmfold.operators.golden import METHOD_REVIEW, METHOD_RULE, COMPANY_ATTRIBUTE_KEYS
from firmfold.operators.grouping import (
    with_columns_evaluated_once,
    latest,
    skew_safe_join,
    narrowed,
)
from firmfold.runtime import checkpoint, stage_as_parquet
from firmfold.sources.replies import parse_reviews


def get_complete_review_picks(reviews: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the first pick per attribute from each company's latest review, if it covers all attributes."""
    latest_reviews = latest(
        reviews.select("company_name", "review_id", "body"),
        ["company_name"],
        "review_id",
    )
    parsed = parse_reviews(latest_reviews, catalog)
    sr_nos = F.col("picks.sr_no")
    complete_reviews = parsed.filter(F.size(F.array_distinct(sr_nos)) == len(catalog))
    picks = complete_reviews.select("company_name", F.inline("picks"))
    return picks.groupBy(*COMPANY_ATTRIBUTE_KEYS).agg(
        F.min_by(F.struct(*CONTENT_COLUMNS), "row_pos").alias("pick")
    )


def apply_review_picks(
    golden: DataFrame, reviews: DataFrame, catalog: Catalog
) -> DataFrame:
    """Override golden record values with picks from complete reviews and add the selection ``method``.

    A complete review has a pick for every attribute, so a company never mixes methods.
    """
    has_pick = F.isnotnull("pick")
    content_cols = {
        name: F.when(has_pick, null_to_empty(f"pick.{name}")).otherwise(F.col(name))
        for name in CONTENT_COLUMNS
    }
    joined = golden.drop("row_id").join(
        get_complete_review_picks(reviews, catalog),
        list(COMPANY_ATTRIBUTE_KEYS),
        "left",
    )
    return joined.withColumns(
        {
            **content_cols,
            "method": F.when(has_pick, METHOD_REVIEW).otherwise(METHOD_RULE),
        }
    ).drop("pick")


def _flag_matching_keys(
    picks: DataFrame, given: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    """Return the distinct ``keys`` present in both ``picks`` and ``given``, with ``flag_col`` set to true."""
    unioned = picks.select(*keys, F.lit(True).alias("picked")).union(
        given.select(*keys, F.lit(False))
    )
    return (
        unioned.groupBy(*keys)
        .agg((F.max("picked") & ~F.min("picked")).alias(flag_col))
        .filter(flag_col)
    )


def audit_picks(picks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Classify each pick against the candidates as 'copied', 'wrong_source', 'placeholder' or 'invented'."""
    normalized_cols = {
        "text": null_to_empty(trim_whitespace("value")),
        "cited": null_to_empty(trim_whitespace("source")),
    }
    value_keys = [*COMPANY_ATTRIBUTE_KEYS, "text"]
    source_keys = [*COMPANY_ATTRIBUTE_KEYS, "text", "cited"]
    audited = stage_as_parquet(
        picks.withColumns(normalized_cols).select("review_id", "row_pos", *source_keys)
    )
    reviewed_candidates = narrowed(
        candidates,
        checkpoint(audited.select("company_name").distinct()),
        ["company_name"],
    )
    normalized_candidates = with_columns_evaluated_once(
        reviewed_candidates, sr_no=parse_id("id"), **normalized_cols
    )
    source_matches = _flag_matching_keys(
        audited, normalized_candidates, source_keys, "copied"
    )
    value_matches = _flag_matching_keys(
        audited, normalized_candidates, value_keys, "offered"
    )
    # The matches grow with the number of picks, so use sort-merge joins to prevent a broadcast.
    audited = skew_safe_join(
        skew_safe_join(audited, source_matches.hint("merge"), source_keys),
        value_matches.hint("merge"),
        value_keys,
    )
    verdict = (
        F.when(F.col("copied"), "copied")
        .when(F.col("offered"), "wrong_source")
        .when(is_missing("text"), "placeholder")
        .otherwise("invented")
    )
    return audited.select(
        "review_id", "row_pos", *COMPANY_ATTRIBUTE_KEYS, verdict.alias("verdict")
    )
