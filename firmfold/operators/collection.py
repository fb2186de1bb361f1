"""Parse, validate and refill raw provider replies, one call at a time.

A *call* is one request to one provider for one company. Only its latest reply is used, so all of its
rows come from a single document. They are nested in a ``rows`` array with at most one entry per
attribute, so validation and refilling never shuffle individual rows. Replies are partitioned by company
before parsing, and every later step operates per company, so calls that are bucketed by
``COMPANY_KEYS`` are never shuffled again.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.providers import api_source, parse_providers
from firmfold.model import CONTENT_COLUMNS
from firmfold.operators.grouping import (
    with_columns_evaluated_once,
    collect_sorted,
    latest,
    narrowed,
)
from firmfold.operators.payloads import build_expected_calls
from firmfold.operators.refill import (
    AnswerSource,
    build_answer_rows,
    build_placeholder_rows,
    get_refill_values,
    retry_stage_name,
)
from firmfold.operators.reshape import nest_rows, nested_row_struct
from firmfold.operators.row_contract import nested_issue_messages
from firmfold.runtime import stage_as_bucketed_table, checkpoint
from firmfold.sources.replies import parse_markdown_rows

CALL_KEYS = ("company_name", "provider")
NO_RESPONSE = "no response"

COMPANY_KEYS = ("company_name",)

# Each call holds one row per attribute, so keep the number of calls per task low.
CALLS_PER_BUCKET = 1500

# Row origins: parsed from the reply, refilled from a later answer, or a placeholder for a failed call.
PARSED = "parsed"
REFILLED = "refill"
FAILED = "failed"

_VALID_IDS_SQL = "filter(rows, row -> row.fault IS NULL AND NOT row.gap).sr_no"


def estimate_call_buckets(company_list: DataFrame, providers: Sequence[str]) -> int:
    """Estimate a bucket count for the expected calls that uses all cores and keeps tasks small."""
    spark = company_list.sparkSession
    num_calls = build_expected_calls(company_list, providers).count()
    num_cores = spark.sparkContext.defaultParallelism
    target_buckets = num_cores * math.ceil(num_calls / (num_cores * CALLS_PER_BUCKET))
    return max(
        2,
        min(
            target_buckets,
            num_calls,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        ),
    )


def _left_join_calls(calls: DataFrame, other: DataFrame) -> DataFrame:
    """Left join ``other`` to ``calls`` on company and provider.

    Providers are compared with a range predicate because Spark would shuffle both sides by every equi-join key.
    """
    right = other.withColumnsRenamed({name: f"_{name}" for name in CALL_KEYS})
    provider = F.col("_provider")
    join_condition = (F.col("company_name") == F.col("_company_name")) & F.col(
        "provider"
    ).between(provider, provider)
    return calls.join(right.hint("merge"), join_condition, "left").drop(
        "_company_name", "_provider"
    )


def _parse_reply_rows(replies: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse each reply into ``rows`` (the last row per known id) and ``repeated`` (the duplicated ids)."""
    parsed_rows = catalog.known_rows(
        parse_markdown_rows(replies), "required"
    ).withColumns({"source": api_source(F.col("provider")), "origin": F.lit(PARSED)})
    grouped = collect_sorted(
        parsed_rows,
        CALL_KEYS,
        F.struct("sr_no", "row_pos", nested_row_struct("origin").alias("row")),
        "lines",
    )
    is_superseded = "line.sr_no <=> get(lines, at + 1).sr_no"
    return grouped.selectExpr(
        *CALL_KEYS,
        f"filter(lines, (line, at) -> NOT {is_superseded}).row AS rows",
        f"filter(lines, (line, at) -> {is_superseded}).sr_no AS repeated",
    )


def _apply_refill_answers(
    calls: DataFrame, answers: AnswerSource, stage: str, catalog: Catalog
) -> DataFrame:
    """Upsert a stage's answers into each call's ``rows`` for the attributes listed in ``failing``.

    Failing attributes with no answer are listed in a new ``unanswered`` column.
    """

    def build_questions() -> DataFrame:
        issues_sql = "array_join(filter(issues, issue -> startswith(issue, concat('ID ', sr_no, ':'))), '; ')"
        failing_attributes = _with_call_issues(calls, catalog).withColumn(
            "sr_no", F.explode("failing")
        )
        return failing_attributes.selectExpr(
            *CALL_KEYS, "sr_no", f"nullif({issues_sql}, '') AS own_issues"
        )

    values = get_refill_values(answers, stage, build_questions).selectExpr(
        "*", "asked AS provider", "new_value AS value"
    )
    answer_rows = build_answer_rows(values, catalog, CALL_KEYS).withColumn(
        "origin", F.lit(REFILLED)
    )
    nested_answers = nest_rows(
        answer_rows, CALL_KEYS, catalog, ["origin"]
    ).withColumnRenamed("rows", "offers")
    joined = _left_join_calls(calls, nested_answers)
    with_refill_ids = with_columns_evaluated_once(
        joined,
        taken=F.coalesce(F.array_intersect("offers.sr_no", "failing"), F.array()),
    )
    unchanged_rows = F.filter(
        "rows", lambda row: ~F.array_contains("taken", row["sr_no"])
    )
    refilled_rows = F.filter(
        "offers", lambda row: F.array_contains("taken", row["sr_no"])
    )
    merged_rows = F.when(
        F.size("taken") > 0, F.sort_array(F.concat(unchanged_rows, refilled_rows))
    ).otherwise(F.col("rows"))
    unanswered_ids = F.array_except("failing", "taken")
    return with_refill_ids.withColumns(
        {"rows": merged_rows, "unanswered": unanswered_ids}
    ).drop("offers", "taken")


def _with_call_issues(calls: DataFrame, catalog: Catalog) -> DataFrame:
    return with_columns_evaluated_once(
        calls.drop("issues"), issues=nested_issue_messages(F.col("rows"), catalog)
    )


def collect_calls(
    company_list: DataFrame,
    responses: DataFrame,
    answers: AnswerSource,
    catalog: Catalog,
    providers: Sequence[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Build one row per listed company and provider, with ``generated_at``, ``error``, ``rows`` and ``issues``.

    Attributes that fail validation are refilled from the 'collect' stage's answers, and failed calls get
    placeholder rows. ``outages`` stays empty until a retry goes unanswered. The result is partitioned by
    company into ``num_buckets`` partitions.
    """
    expected_calls = build_expected_calls(company_list, providers)
    num_buckets = num_buckets or estimate_call_buckets(company_list, providers)
    latest_responses = latest(
        responses.select(*CALL_KEYS, "response_id", "received_at", "error"),
        CALL_KEYS,
        "response_id",
    )
    call_responses = checkpoint(
        expected_calls.join(latest_responses, list(CALL_KEYS), "left")
    )
    error = F.when(F.isnull("response_id"), NO_RESPONSE).otherwise(F.col("error"))
    calls = call_responses.select(
        *CALL_KEYS, F.col("received_at").alias("generated_at"), error.alias("error")
    )

    successful_ids = call_responses.filter(
        "error IS NULL AND response_id IS NOT NULL"
    ).select("response_id")
    bodies = narrowed(
        responses.select(*CALL_KEYS, "response_id", "body"),
        successful_ids,
        ["response_id"],
    )
    replies = bodies.join(successful_ids, "response_id", "left_semi").repartition(
        num_buckets, *COMPANY_KEYS
    )
    # Duplicate replies land in the same company partition. Deduplicating there also leaves them sorted by call.
    parsed = _parse_reply_rows(
        replies.dropDuplicates([*CALL_KEYS, "response_id"]), catalog
    )
    is_failed = F.isnotnull("error")
    valid_ids = F.coalesce(
        F.array_except(F.expr(_VALID_IDS_SQL), "repeated"), F.array()
    )
    failing_ids = F.when(is_failed, F.array()).otherwise(
        F.array_except(catalog.all_sr_nos(), valid_ids)
    )
    validated = _left_join_calls(
        calls.repartition(num_buckets, *COMPANY_KEYS), parsed
    ).withColumns({"rows": F.coalesce("rows", F.array()), "failing": failing_ids})
    if not isinstance(answers, DataFrame):
        # Refill questions are also derived from these rows, so materialize them to avoid parsing replies twice.
        validated = stage_as_bucketed_table(validated, COMPANY_KEYS, num_buckets)

    provider_df = catalog.spark.range(1).select(
        F.explode(F.lit(list(parse_providers(providers)))).alias("provider")
    )
    placeholders = build_placeholder_rows(provider_df, catalog).withColumns(
        {"source": api_source(F.col("provider")), "origin": F.lit(FAILED)}
    )
    nested_placeholders = nest_rows(
        placeholders, ["provider"], catalog, ["origin"]
    ).withColumnRenamed("rows", "stand_ins")
    refilled = _apply_refill_answers(validated, answers, "collect", catalog).join(
        F.broadcast(nested_placeholders), "provider"
    )
    collected = refilled.select(
        *calls.columns,
        F.when(is_failed, F.col("stand_ins")).otherwise(F.col("rows")).alias("rows"),
    )
    return _with_call_issues(collected, catalog).withColumn(
        "outages", F.array().cast("array<string>")
    )


def _is_outage() -> Column:
    return F.expr("size(failing) > 0 AND size(unanswered) = size(failing)")


def retry_calls(
    calls: DataFrame, answers: AnswerSource, catalog: Catalog, round_no: int
) -> DataFrame:
    """Run one retry round: an attribute that fails for any of a company's providers is refilled for all of them.

    Adds ``failing``, ``unanswered`` and ``issues_before`` to each call. If the provider returned no
    answers at all, the call's rows are unchanged and a message is appended to ``outages``.
    """
    stage = retry_stage_name(round_no)
    call_failing_ids = F.array_except(catalog.all_sr_nos(), F.expr(_VALID_IDS_SQL))
    company_failing_ids = F.flatten(
        F.collect_list(call_failing_ids).over(Window.partitionBy(*COMPANY_KEYS))
    )
    calls_to_retry = calls.drop("failing").withColumns(
        {
            "issues_before": F.size("issues"),
            "failing": F.sort_array(F.array_distinct(company_failing_ids)),
        }
    )
    updated_outages = F.array_append(
        "outages", f"regeneration_error: no answer in {stage}"
    )
    retried = _with_call_issues(
        _apply_refill_answers(calls_to_retry, answers, stage, catalog), catalog
    )
    return retried.withColumn(
        "outages", F.when(_is_outage(), updated_outages).otherwise(F.col("outages"))
    )


def retry_log(retried: DataFrame, round_no: int) -> DataFrame:
    """Summarize a retry round for each call whose company had an issue at the start of the round."""
    return retried.filter("size(failing) > 0").select(
        F.lit(round_no).alias("round_no"),
        *CALL_KEYS,
        F.col("failing").alias("failing_ids"),
        F.col("unanswered").alias("unanswered_ids"),
        _is_outage().alias("outage"),
        F.col("issues_before").cast("bigint"),
        F.size("issues").cast("bigint").alias("issues_after"),
    )


def explode_call_rows(calls: DataFrame) -> DataFrame:
    """Explode the nested rows of collected calls into long format, including each row's ``origin``."""
    return calls.select(*CALL_KEYS, F.inline("rows")).select(
        *CALL_KEYS, "sr_no", *CONTENT_COLUMNS, "origin"
    )
