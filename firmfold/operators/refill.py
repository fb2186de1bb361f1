"""Retry attributes that failed validation and upsert the answers into the existing rows.

A *slot* is one attribute of one delivery. A slot's outcome depends only on the same attribute
in the company's other deliveries, so retries process the few open slots rather than all rows.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import LABEL_COLUMNS, Catalog, aliased_label_columns
from firmfold.functions.providers import api_source, provider_key
from firmfold.functions.text import (
    parse_id,
    is_blank,
    trim_whitespace,
    strip_code_fence,
)
from firmfold.model import (
    CONTENT_COLUMNS,
    DELIVERY_KEYS,
    NOT_FOUND,
    PROVIDERS,
    SLOT_KEYS,
)
from firmfold.operators.grouping import skew_safe_join
from firmfold.operators.layout import NO_ID, SlotLayout
from firmfold.operators.row_contract import (
    EMPTY_FIELD,
    REQUIRED_MISSING,
    first_cell_fault,
    single_row_issue_count,
    is_required_value_missing,
)
from firmfold.operators.validation import (
    count_attribute_issues,
    issue_order,
    row_issues,
)
from firmfold.runtime import checkpoint

# Recorded answers, or a callable that fetches them given a stage and its questions. A question is a row of
# company_name, provider, sr_no and own_issues.
AnswerSource = DataFrame | Callable[[str, DataFrame], DataFrame]

ANSWER_KEYS = ("company_name", "asked", "sr_no")

REPAIR_STAGE = "consolidate"

_RUN_COMPANY_KEYS = ["run_id", "company_name"]


def retry_stage_name(number: int) -> str:
    """Return the stage name under which a retry's answers are recorded."""
    return f"round{number}"


def cleaned_answer() -> Column:
    """Strip whitespace and any code fence from the ``answer`` column, defaulting to 'Not Found' if it is empty."""
    return F.coalesce(
        F.nullif(strip_code_fence("answer", "text", "json"), F.lit("")),
        F.lit(NOT_FOUND),
    )


def get_latest_answers(
    answers: AnswerSource, stage: str, build_questions: Callable[[], DataFrame]
) -> DataFrame:
    """Return a stage's latest answer per company, ``asked`` provider and attribute, even if its text is null.

    ``build_questions`` is called only if ``answers`` is a callable. Rows that record the
    ``error`` of a failed call are ignored.
    """
    answers_df = (
        answers if isinstance(answers, DataFrame) else answers(stage, build_questions())
    )
    if "error" in answers_df.columns:
        answers_df = answers_df.filter("error IS NULL")
    return (
        answers_df.filter(F.col("stage") == stage)
        .groupBy(
            "company_name",
            F.col("provider").alias("asked"),
            parse_id("sr_no").alias("sr_no"),
        )
        .agg(F.max_by("answer", "answer_id").alias("answer"))
    )


def get_refill_values(
    answers: AnswerSource, stage: str, build_questions: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of ``get_latest_answers`` with each answer cleaned into a ``new_value``."""
    return get_latest_answers(answers, stage, build_questions).select(
        *ANSWER_KEYS, cleaned_answer().alias("new_value")
    )


def _expand_company_failures(
    failures: DataFrame, deliveries: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row per delivery and attribute that fails in any delivery of the same company."""
    failed_attributes_df = (
        failures.filter(catalog.knows())
        .groupBy(*_RUN_COMPANY_KEYS)
        .agg(F.collect_set("sr_no").alias("sr_nos"))
    )
    return deliveries.join(failed_attributes_df, _RUN_COMPANY_KEYS).select(
        *DELIVERY_KEYS, F.explode("sr_nos").alias("sr_no")
    )


def worklist(
    rows: DataFrame, catalog: Catalog, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Build the retry requests. An attribute that fails for any provider is sent to all of the company's providers."""
    sorted_issues = F.sort_array(
        F.collect_list(F.struct(issue_order().alias("place"), "issue"))
    )["issue"]
    issues_df = row_issues(rows, catalog, list_deliveries=True)
    failures_df = checkpoint(
        issues_df.groupBy(*SLOT_KEYS).agg(
            F.array_join(sorted_issues, "; ").alias("own_issues")
        )
    )
    deliveries_df = failures_df.filter(
        F.isnull("sr_no") & provider_key().isin(*providers)
    ).select(*DELIVERY_KEYS)
    requests_df = _expand_company_failures(failures_df, deliveries_df, catalog).join(
        failures_df, list(SLOT_KEYS), "left"
    )
    return catalog.join(requests_df, "spec_parameter", "data_type").selectExpr(
        *SLOT_KEYS,
        "spec_parameter AS parameter",
        "data_type",
        "coalesce(own_issues, 'N/A') AS own_issues",
    )


def find_open_slots(
    layout: SlotLayout, catalog: Catalog, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Return the initial state of the slots that have issues or will be retried.

    ``asked`` is the provider to query, or null for a delivery that retries never modify.
    """
    present_df = layout.apply(
        lambda rows, keys: count_attribute_issues(
            rows.filter(F.col("sr_no") != NO_ID), catalog, keys
        )
    )
    absent_df = layout.outline.selectExpr(
        *DELIVERY_KEYS,
        "explode(absent) AS sr_no",
        "1L AS issues",
        "1 AS issues_if_kept",
    )
    failures_df = checkpoint(
        present_df.unionByName(absent_df, allowMissingColumns=True)
    )
    retry_provider = F.when(provider_key().isin(*providers), provider_key())
    requests_df = _expand_company_failures(
        failures_df, layout.outline.filter(retry_provider.isNotNull()), catalog
    )
    slots = failures_df.join(requests_df, list(SLOT_KEYS), "full").fillna(
        0, ["issues", "issues_if_kept"]
    )
    return slots.withColumns(
        {
            "asked": retry_provider,
            "issues_before": F.col("issues"),
            "failed_in": F.lit(0),
            "refilled_in": F.lit(0),
            "value": F.lit(None).cast("string"),
        }
    )


def _apply_retry(
    slots: DataFrame, answers: AnswerSource, catalog: Catalog, number: int
) -> DataFrame:
    """Apply one retry. ``failed_in`` and ``refilled_in`` hold the last retry in which a slot failed or was refilled."""
    is_failing = (
        F.max("issues").over(Window.partitionBy(*_RUN_COMPANY_KEYS, "sr_no")) > 0
    )
    flagged_df = slots.withColumn("failing", is_failing)

    def build_questions() -> DataFrame:
        pending_df = flagged_df.filter("failing AND asked IS NOT NULL")
        return pending_df.selectExpr(
            "company_name", "asked AS provider", "sr_no", "string(NULL) AS own_issues"
        )

    joined_df = skew_safe_join(
        flagged_df,
        get_refill_values(answers, retry_stage_name(number), build_questions),
        ANSWER_KEYS,
    )
    should_refill = F.col("failing") & F.isnotnull("new_value")
    refilled_df = catalog.join(
        joined_df, "required", "spec_parameter", how="left"
    ).withColumns(
        {
            "value": F.when(should_refill, F.col("new_value")).otherwise(
                F.col("value")
            ),
            "refilled_in": F.when(should_refill, number).otherwise(
                F.col("refilled_in")
            ),
            "failed_in": F.when(F.col("issues") > 0, number).otherwise(
                F.col("failed_in")
            ),
        }
    )
    answer_issue_count = single_row_issue_count(
        F.when(is_blank("spec_parameter"), EMPTY_FIELD), is_required_value_missing()
    )
    issue_count = (
        F.when(F.isnull("asked"), F.col("issues"))
        .when(F.col("refilled_in") > 0, answer_issue_count)
        .otherwise(F.col("issues_if_kept"))
    )
    return refilled_df.withColumn("issues", issue_count).select(*slots.columns)


class RetryResult(NamedTuple):
    """The slots after one retry, with their initial and remaining issue totals."""

    number: int
    slots: DataFrame
    issues_before: int
    issues_left: int


def run_retries(
    slots: DataFrame, answers: AnswerSource, catalog: Catalog, limit: int
) -> Iterator[RetryResult]:
    """Apply each retry stage's answers in order until no issues remain or ``limit`` is reached.

    If there are no initial issues, nothing is retried and a single result with number 0 is yielded.
    """
    for number in range(1, max(limit, 1) + 1):
        slots = checkpoint(_apply_retry(slots, answers, catalog, number))
        issues_before, issues_left = slots.selectExpr(
            "coalesce(sum(issues_before), 0)", "coalesce(sum(issues), 0)"
        ).first()
        yield RetryResult(
            number if issues_before else 0, slots, issues_before, issues_left
        )
        if not issues_left:
            return


def summarize_retries(slots: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's issue counts before and after retries, its company's retry count, and its refill count."""
    summary_df = (
        slots.unionByName(deliveries.select(*DELIVERY_KEYS), allowMissingColumns=True)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            F.sum("issues_before").alias("issues_before"),
            F.sum("issues").alias("issues_after"),
            F.max("failed_in").alias("rounds"),
            F.count_if(F.col("refilled_in") > 0).alias("refilled"),
        )
    )
    company_rounds = F.max("rounds").over(Window.partitionBy(*_RUN_COMPANY_KEYS))
    return summary_df.withColumn("rounds", company_rounds).fillna(
        0, ["issues_before", "issues_after", "rounds"]
    )


def build_answer_rows(
    answered_slots: DataFrame, catalog: Catalog, keys: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Build full rows for the slots that received a ``value`` from their ``asked`` provider."""
    return catalog.join(answered_slots, *LABEL_COLUMNS).select(
        *keys,
        "sr_no",
        F.lit(True).alias("refilled"),
        F.lit(None).cast("bigint").alias("row_id"),
        F.col("sr_no").cast("string").alias("id"),
        *aliased_label_columns(),
        "value",
        api_source(F.col("asked")).alias("source"),
    )


def find_failing_deliveries(deliveries: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the deliveries of companies that had an issue in their run before any retry."""
    return deliveries.join(
        slots.select(*_RUN_COMPANY_KEYS).distinct(), _RUN_COMPANY_KEYS, "left_semi"
    )


def apply_retry_patch(
    layout: SlotLayout,
    patch: DataFrame,
    slots: DataFrame,
    deliveries_to_clean: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Upsert the first retry's ``patch`` into the layout's rows, given the ``slots`` after that retry.

    Each of ``deliveries_to_clean`` is deduplicated to one row per attribute, the patch row or else its own last
    row, and loses any rows without a known id. Rows are neither shuffled nor sorted: the slots identify
    the rows to drop, and that list is bucketed the same way as the rows.
    """
    drop_all_rows = (F.col("refilled_in") > 0) | ~catalog.knows()
    changed_slots_df = slots.filter(
        F.isnotnull("asked") & (drop_all_rows | F.isnotnull("last_row_id"))
    )
    slots_to_drop_df = changed_slots_df.select(
        *SLOT_KEYS, F.when(~drop_all_rows, F.col("last_row_id")).alias("spared")
    ).unionByName(
        deliveries_to_clean.select(*DELIVERY_KEYS, F.lit(NO_ID).alias("sr_no")),
        allowMissingColumns=True,
    )
    retained_df = layout.without(slots_to_drop_df).withColumns(
        {"sr_no": F.nullif("sr_no", F.lit(NO_ID)), "refilled": F.lit(False)}
    )
    return retained_df.select(*patch.columns).unionByName(patch)


def provider_error() -> Column:
    """Format a failed call's ``error`` as an issue message."""
    return F.concat(F.lit("provider_error: "), "error")


def build_placeholder_rows(failed_calls: DataFrame, catalog: Catalog) -> DataFrame:
    """Build one 'Not Found' row per failed call and attribute, preserving the call's columns."""
    return catalog.join(catalog.grid(failed_calls), *LABEL_COLUMNS).select(
        *failed_calls.columns,
        "sr_no",
        *aliased_label_columns(),
        F.lit(NOT_FOUND).alias("value"),
    )


def _with_row_issue_count(consolidated_rows: DataFrame, catalog: Catalog) -> DataFrame:
    issue = F.coalesce(
        first_cell_fault(), F.when(is_required_value_missing(), REQUIRED_MISSING)
    )
    return catalog.join(consolidated_rows, "required", *LABEL_COLUMNS).withColumn(
        "own_issues", issue
    )


def repair_questions(
    consolidated_rows: DataFrame, catalog: Catalog, provider: str
) -> DataFrame:
    """Return the consolidated rows that violate the row contract, as questions for ``provider``."""
    return (
        _with_row_issue_count(consolidated_rows, catalog)
        .filter("own_issues IS NOT NULL")
        .withColumn("provider", F.lit(provider))
    )


def repair_invalid_rows(
    consolidated_rows: DataFrame,
    answers: AnswerSource,
    catalog: Catalog,
    provider: str = PROVIDERS[0],
) -> DataFrame:
    """Replace consolidated rows that violate the row contract with ``provider``'s ``REPAIR_STAGE`` answers."""
    validated_df = _with_row_issue_count(consolidated_rows, catalog)
    build_questions = partial(repair_questions, consolidated_rows, catalog, provider)
    answers_df = (
        get_latest_answers(answers, REPAIR_STAGE, build_questions)
        .filter(F.col("asked") == provider)
        .select(
            "company_name",
            "sr_no",
            F.when(is_blank("answer"), NOT_FOUND)
            .otherwise(trim_whitespace("answer"))
            .alias("answer"),
        )
    )
    joined_df = validated_df.join(answers_df, ["company_name", "sr_no"], "left")
    flagged_df = joined_df.withColumn(
        "repaired", F.isnotnull("answer") & F.isnotnull("own_issues")
    )
    replacements = dict(
        zip(
            CONTENT_COLUMNS,
            [*map(F.col, LABEL_COLUMNS), F.col("answer"), api_source(F.lit(provider))],
        )
    )
    updated_columns = {
        name: F.when(F.col("repaired"), new_value).otherwise(F.col(name))
        for name, new_value in replacements.items()
    }
    return flagged_df.withColumns(updated_columns).select(
        *consolidated_rows.columns, "repaired"
    )
