"""Standard data quality rule sets applied to every company sheet."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.functions.text import is_populated, trim_whitespace
from firmfold.operators.grouping import with_columns_evaluated_once
from firmfold.operators.profiling import MIN_POPULATED, is_private, populated_count
from firmfold.operators.reshape import get_attribute_columns
from firmfold.rules.grading import (
    ACCEPTABLE,
    FAIL,
    PASS,
    WARNING,
    Rule,
    evaluate_rules,
    require,
    full_match_sql,
)

_HAS_NUMBER = "number IS NOT NULL"
ZERO_LIKE = "(exists(numbers, n -> n = 0) OR lowered RLIKE 'zero|break-?even')"
INFINITE = "lowered RLIKE '∞|inf'"
NUMBER_SUM = "aggregate(numbers, 0D, (so_far, n) -> so_far + n)"
_PAY_SPLIT = full_match_sql("[0-9]{1,3}:[0-9]{1,3}")
_IS_HTTP_URL = "text RLIKE '^https?://'"

# Required fields for private companies, and format checks for the optional ones.
PRIVATE_COMPANY_RULES = [
    *require(
        "populated",
        "name",
        "category",
        "headquarters_address",
        "employee_size",
        "pain_points_addressed",
        "focus_sectors",
        "offerings_description",
        "core_value_proposition",
        "key_competitors",
        "ceo_name",
        "key_leaders",
        "sales_motion",
        "remote_policy_details",
        "strategic_priorities",
        "go_to_market_strategy",
        "board_members",
    ),
    *require(
        full_match_sql(r"[0-9]+(\.[0-9]+)?")
        + " AND try_cast(split_part(text, '.', 1) AS INT) BETWEEN 1800 AND this_year",
        "incorporation_year",
    ),
    *require("length(text) >= 10", "overview_text"),
    *require(_IS_HTTP_URL, "website_url"),
    *require(
        "text IN ('Profitable', 'Break-even', 'Loss-making')", "profitability_status"
    ),
    *require(f"NOT populated OR {_IS_HTTP_URL}", "linkedin_url", "ceo_linkedin_url"),
    *require(
        "NOT populated OR " + full_match_sql(r"(?s)(High|Medium|Low)\s*([,;].*)?"),
        "decision_maker_access",
    ),
    *require(
        "NOT populated OR " + full_match_sql(r"[^@\s]+@[^@\s]+\.[^@\s]+"),
        "primary_contact_email",
        "contact_person_email",
    ),
]

# Metrics that may be negative. A burn rate of zero is ambiguous and should be left empty.
SIGN_RULES = [
    *require(f"{_HAS_NUMBER} OR {ZERO_LIKE}", "annual_profit"),
    *require(_HAS_NUMBER, "yoy_growth_rate"),
    *require("abs(number) < 101", "net_promoter_score"),
    *require("number != 0", "burn_rate"),
]

# Range checks for percentages and scores.
PERCENT_RULES = [
    *require(
        "number BETWEEN 0 AND 100",
        "market_share_percentage",
        "churn_rate",
        "employee_turnover",
    ),
    *require(_HAS_NUMBER, "yoy_growth_rate"),
    *require("abs(number) <= 100", "net_promoter_score"),
    *require(f"size(numbers) >= 2 AND abs({NUMBER_SUM} - 100) <= 1e-9", "revenue_mix"),
    *require(
        f"lowered IN ('positive', 'neutral', 'negative') OR {full_match_sql('[0-9]{1,3}')} AND number <= 100",
        "brand_sentiment_score",
    ),
]

# Historical fields must not be future-dated, and forward-looking fields must not refer to past years.
YEAR_RULES = [
    *require(
        "get(years, 0) <= this_year",
        "incorporation_year",
        "recent_funding_rounds",
        "event_participation",
        "emergency_preparedness",
        "case_studies",
    ),
    *require(
        "get(years, 0) BETWEEN 1900 AND this_year", "recent_news", "layoff_history"
    ),
    *require("array_min(years) >= this_year", "innovation_roadmap"),
    *require("array_min(years) > this_year", "future_projections"),
    Rule(
        "exit_strategy_history",
        {
            "contains(lowered, 'plan')": PASS,
            "contains(lowered, 'acquir') AND array_min(years) <= this_year": PASS,
            "array_max(years) > this_year": FAIL,
        },
        PASS,
    ),
]

RATIO_BANDS = [
    Rule(
        "cac_ltv_ratio",
        {
            "number = 0 OR number BETWEEN 0.2 AND 0.5": PASS,
            "number BETWEEN 0 AND 1": WARNING,
        },
    ),
    Rule(
        "burn_multiplier",
        {
            "number < 0": FAIL,
            "number = 0": PASS,
            "number <= 1.5": ACCEPTABLE,
            "number < 2": WARNING,
        },
    ),
    Rule(
        "fixed_vs_variable_pay",
        {
            "lowered = 'fixed only'": ACCEPTABLE,
            f"NOT {_PAY_SPLIT} OR {NUMBER_SUM} != 100": FAIL,
            "number = 0": WARNING,
            "number = 100": ACCEPTABLE,
        },
        PASS,
    ),
]

_IS_VALID_RATE = "number >= 0 AND number < 100"
_IS_PLAIN_PERCENT = full_match_sql(
    r"-?[0-9]{1,3}(\.[0-9]{1,2})?%?", "translate(text, '<>', '')"
)
RATE_BANDS = [
    Rule(
        "churn_rate",
        {f"NOT {_IS_PLAIN_PERCENT}": FAIL, "number = 5": WARNING, _IS_VALID_RATE: PASS},
    ),
    Rule("employee_turnover", {"number = 20": WARNING, _IS_VALID_RATE: PASS}),
    Rule("customer_concentration_risk", {"number = 50": WARNING, _IS_VALID_RATE: PASS}),
]

_SKIP_NON_NUMERIC = {"number IS NULL": None}
_SPEND_BANDS = {
    "number IN (0, 100)": WARNING,
    "number > 100": ACCEPTABLE,
    **_SKIP_NON_NUMERIC,
}
_COMMON_MARGIN_BANDS = {
    "number = 0": ACCEPTABLE,
    "abs(number) = 100": WARNING,
    **_SKIP_NON_NUMERIC,
}
MARGIN_BANDS = [
    Rule("r_and_d_investment", {"number < 0": FAIL, **_SPEND_BANDS}, PASS),
    Rule("sales_marketing_spend_pct", _SPEND_BANDS, PASS),
    Rule("operating_margin_pct", _COMMON_MARGIN_BANDS, PASS),
    Rule("net_margin_pct", _COMMON_MARGIN_BANDS, PASS),
    Rule(
        "ebitda_margin_pct",
        {
            "number = 0": ACCEPTABLE,
            "number = -100 OR number > 100": WARNING,
            **_SKIP_NON_NUMERIC,
        },
        PASS,
    ),
    Rule(
        "customer_payback_period",
        {
            INFINITE: FAIL,
            "number = 0 OR number >= 24": WARNING,
            "number = 12": ACCEPTABLE,
            **_SKIP_NON_NUMERIC,
        },
        PASS,
    ),
]

# Length limits, measured in code points of the raw cell value.
LENGTH_RULES = [
    *require("length(cell) <= 50", "short_name"),
    *require("length(cell) BETWEEN 200 AND 500", "overview_text"),
    *require("length(cell) <= 500", "mission_statement"),
    *require(
        "length(cell) <= 2000",
        "core_value_proposition",
        "sustainability_csr",
        "crisis_behavior",
    ),
]

# Rule sets that validate every populated cell in their columns, keyed by the name used in reports.
CELL_FAMILIES = {
    "sign_rules": SIGN_RULES,
    "percent_rules": PERCENT_RULES,
    "year_rules": YEAR_RULES,
    "ratio_bands": RATIO_BANDS,
    "rate_bands": RATE_BANDS,
    "margin_bands": MARGIN_BANDS,
    "length_rules": LENGTH_RULES,
}


def filter_private_companies(sheet_df: DataFrame, name: str | None = None) -> DataFrame:
    """Return private companies, optionally filtered by exact ``name``; empty if ``nature_of_company`` is missing."""
    private_df = sheet_df.filter(
        is_private() if "nature_of_company" in sheet_df.columns else F.lit(False)
    )
    return private_df if name is None else private_df.filter(F.col("name") == name)


def evaluate_private_companies(
    sheet_df: DataFrame, this_year: int | None = None
) -> DataFrame:
    """Evaluate ``PRIVATE_COMPANY_RULES`` on every private company record, including unpopulated cells."""
    return evaluate_rules(
        filter_private_companies(sheet_df),
        PRIVATE_COMPANY_RULES,
        every_cell=True,
        this_year=this_year,
    )


class RecentEvent(NamedTuple):
    """A rule for records that mention an event in ``recent_year`` and have values in all ``populated`` columns."""

    name: str
    reads: Sequence[str]
    mention: str
    populated: Sequence[str] = ()
    demand: str = "true"


RECENT_EVENTS = [
    RecentEvent(
        "leadership",
        ("recent_news", "ceo_name", "ceo_linkedin_url"),
        "contains(recent_news, recent_year)",
        ("ceo_name", "ceo_linkedin_url"),
        full_match_sql(r"[A-Za-z\s.'-]+", "ceo_name")
        + " AND "
        + full_match_sql(
            r"https?://(www\.)?pronet\.example/in/[A-Za-z0-9_-]+/?", "ceo_linkedin_url"
        ),
    ),
    RecentEvent(
        "funding",
        ("recent_funding_rounds", "valuation"),
        "contains(recent_funding_rounds, recent_year)",
        ("valuation",),
    ),
    RecentEvent(
        "launch",
        ("recent_news", "product_pipeline", "innovation_roadmap"),
        "contains(recent_news, recent_year)"
        " AND (contains(product_pipeline, recent_year) OR contains(innovation_roadmap, recent_year))",
    ),
    RecentEvent(
        "exit",
        ("exit_strategy_history",),
        "contains(exit_strategy_history, recent_year) AND lower(exit_strategy_history) RLIKE 'acquir|ipo'",
        demand="has_name",
    ),
]


def evaluate_recent_events(
    sheet_df: DataFrame, recent_year: int, *passthrough_cols: Column
) -> DataFrame:
    """Return a status per record and matching event, based on record completeness and the event's ``demand``."""
    available_columns = set(sheet_df.columns)
    result_exprs = []
    for event in RECENT_EVENTS:
        if available_columns.issuperset(event.reads):
            matches_event = F.expr(event.mention)
            for name in event.populated:
                matches_event &= is_populated(trim_whitespace(name))
            result_exprs.append(
                F.when(
                    matches_event,
                    F.struct(
                        F.lit(event.name).alias("rule"),
                        F.expr(event.demand).alias("met"),
                    ),
                )
            )
    enriched_df = sheet_df.withColumns(
        {
            "recent_year": F.lit(str(recent_year)),
            "has_name": is_populated(trim_whitespace("name")),
        }
    )
    events = F.array_compact(
        F.array(*result_exprs).cast("array<struct<rule: string, met: boolean>>")
    )
    matched_df = with_columns_evaluated_once(enriched_df, events=events).filter(
        "size(events) > 0"
    )
    counts_df = matched_df.select(
        "row_no",
        *passthrough_cols,
        populated_count(get_attribute_columns(sheet_df)).alias("cells"),
        "events",
    )
    status = F.when(F.col("met") & (F.col("cells") >= MIN_POPULATED), PASS).otherwise(
        FAIL
    )
    return (
        counts_df.select("*", F.inline("events"))
        .withColumn("status", status)
        .drop("cells", "events", "met")
    )
