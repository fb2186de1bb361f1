"""Predict whether re-querying a provider for an attribute returns a non-missing value.

The failure probability is modelled as the overall failure rate times a provider factor and an attribute
factor. Each factor is the ratio of observed to expected failures, shrunk toward 1. A provider-attribute pair's
own failure rate outweighs the model as its sample grows. Everything is computed from one table of counts.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import timestamp_ntz_literal
from firmfold.functions.text import parse_id, is_missing
from firmfold.operators.refill import cleaned_answer
from firmfold.runtime import checkpoint
from firmfold.sinks.folder import OutputFolder

# Pseudo-counts: failures that shrink each factor toward 1, and answers that shrink each pair toward the model.
FACTOR_PRIOR = 1.0
PAIR_PRIOR = 40.0

_PROVIDER_ATTRIBUTE_KEY = ["provider", "sr_no"]


def _count_outcomes(
    answers: DataFrame, catalog: Catalog, cutoff: datetime
) -> DataFrame:
    """Count answers and failures before and since ``cutoff`` per provider and attribute, including unqueried pairs."""
    outcomes_df = answers.select(
        "answer_id",
        "provider",
        parse_id("sr_no").alias("sr_no"),
        (F.col("answered_at") < timestamp_ntz_literal(cutoff)).alias("earlier"),
        is_missing(cleaned_answer()).alias("failure"),
    ).distinct()
    counts_df = outcomes_df.groupBy(*_PROVIDER_ATTRIBUTE_KEY).agg(
        F.expr("count_if(earlier) AS asked"),
        F.expr("count_if(earlier AND failure) AS failed"),
        F.expr("count_if(NOT earlier) AS asked_later"),
        F.expr("count_if(NOT earlier AND failure) AS failed_later"),
    )
    return (
        catalog.grid(answers.select("provider").distinct())
        .join(counts_df, _PROVIDER_ATTRIBUTE_KEY, "left")
        .fillna(0)
    )


def train_yield_model(
    answers: DataFrame, catalog: Catalog, output_path: str, cutoff: datetime
) -> OutputFolder:
    """Train on the answers before ``cutoff`` and write 'yields': success ``probability`` per provider and attribute.

    The report gives the mean squared error on later answers, with the overall rate as a baseline.
    """
    counts_df = checkpoint(_count_outcomes(answers, catalog, cutoff))
    base_failure_rate = counts_df.selectExpr(
        "coalesce(try_divide(sum(failed), sum(asked)), 0.5D)"
    ).first()[0]
    fitted_df = counts_df.withColumn("risk", F.lit(base_failure_rate))
    for key in _PROVIDER_ATTRIBUTE_KEY:
        window = Window.partitionBy(key)
        expected_failures = F.sum(F.col("asked") * F.col("risk")).over(window)
        factor = (F.sum("failed").over(window) + FACTOR_PRIOR) / (
            expected_failures + FACTOR_PRIOR
        )
        fitted_df = fitted_df.withColumn(
            "risk", F.least(F.col("risk") * factor, F.lit(1.0))
        )
    failure_prob = (F.col("failed") + PAIR_PRIOR * F.col("risk")) / (
        F.col("asked") + PAIR_PRIOR
    )

    def build_mse_sql(prob_sql: str) -> str:
        sse_sql = f"sum(failed_later * pow({prob_sql}, 2) + (asked_later - failed_later) * pow(1 - {prob_sql}, 2))"
        return f"try_divide({sse_sql}, sum(asked_later))"

    folder = OutputFolder(answers.sparkSession, output_path)
    with folder.commit() as txn:
        txn.replace(
            "yields", fitted_df.withColumn("probability", 1 - failure_prob).drop("risk")
        )
        metrics_df = txn.table("yields").selectExpr(
            "coalesce(sum(asked_later), 0) AS test_cases",
            f"{build_mse_sql('probability')} AS error",
            f"{build_mse_sql(f'{1 - base_failure_rate}D')} AS baseline_error",
        )
        txn.report.update(metrics_df.first().asDict())
    return folder
