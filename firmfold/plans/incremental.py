"""Incremental table updates. Each batch is a single commit, so an interrupted job can resume.

Rows can arrive months late, so each commit records the arrival ranges applied for each month. A later
run over the same source with more rows applies only those outside the recorded ranges.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import sql_array, sql_name
from firmfold.functions.text import trim_sql
from firmfold.operators.golden import (
    COMPANY_ATTRIBUTE_KEYS,
    best_candidate_agg,
    with_merit_score,
)
from firmfold.operators.grouping import latest
from firmfold.operators.reshape import get_attribute_columns
from firmfold.plans.publish import WIDE_TABLE, upsert_payloads
from firmfold.runtime import stage_as_parquet
from firmfold.sinks.folder import Transaction, OutputFolder
from firmfold.sources.tables import LONG_SPLIT_BYTES

BEST_ROWS_TABLE = "best_rows"
_BEST_ROWS_SCHEMA = (
    "company_name string, sr_no bigint, merit bigint, row_id bigint, value string, source string,"
    " versions int, changed_in date"
)


class Batch(NamedTuple):
    """The rows of one month whose ``arrival`` column is between ``first`` and ``last``, inclusive."""

    month: date
    rows: DataFrame
    arrival: str
    first: int
    last: int


Batches = Iterable[Batch]


def iter_monthly_batches(
    df: DataFrame, time_column: str, arrival_column: str | None = None
) -> Iterator[Batch]:
    """Yield one batch per calendar month, oldest first. An empty input yields a single empty batch.

    ``arrival_column`` is an integer column that increases in arrival order and defaults to the first column.
    Rows are partitioned by month in one pass, so each batch scans only its own rows, and read back in small splits.
    """
    arrival_column = arrival_column or df.columns[0]
    month = F.trunc(F.col(time_column).cast("date"), "month")
    staged_df = stage_as_parquet(
        df.withColumn("batch_month", month),
        partition_by=["batch_month"],
        split_bytes=LONG_SPLIT_BYTES,
    )
    spans = sorted(
        staged_df.groupBy("batch_month")
        .agg(F.min(arrival_column), F.max(arrival_column))
        .collect()
    )
    for month_start, *span in spans or [(date(1970, 1, 1), 0, -1)]:
        yield Batch(
            month_start,
            staged_df.filter(F.col("batch_month") == month_start).drop("batch_month"),
            arrival_column,
            *span,
        )


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """Merge overlapping and adjacent arrival ranges."""
    merged = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _apply_batches(
    spark: SparkSession,
    batches: Batches,
    target: str,
    apply_batch: Callable[[Transaction, DataFrame, date, bool], None],
) -> OutputFolder:
    """Commit the rows of each batch that have not yet been applied to ``target``.

    The last argument to ``apply_batch`` is true if a later month has already been applied.
    """
    folder = OutputFolder(spark, target)
    folder.attach()
    for month, batch_df, arrival_column, first, last in batches:
        applied_arrivals = folder.report.get("applied_arrivals", {})
        spans = applied_arrivals.get(month.isoformat(), [])
        if any(low <= first and last <= high for low, high in spans):
            continue
        for low, high in spans:
            if low <= last and first <= high:
                batch_df = batch_df.filter(~F.col(arrival_column).between(low, high))
        with folder.commit() as txn:
            apply_batch(
                txn,
                batch_df,
                month,
                month.isoformat() < max(applied_arrivals, default=""),
            )
            txn.report["applied_arrivals"] = applied_arrivals | {
                month.isoformat(): _merge_spans([*spans, [first, last]])
            }
    return folder


def upsert_payload_batches(
    spark: SparkSession, batches: Batches, target: str
) -> OutputFolder:
    """Upsert the latest payload per company and provider, ordered by month and then by file_id."""

    def apply_batch(
        txn: Transaction, files_df: DataFrame, batch_date: date, is_late: bool
    ) -> None:
        upsert_payloads(txn, files_df, "file_id", batch_date, is_late)

    return _apply_batches(spark, batches, target, apply_batch)


def upsert_sheet_batches(
    spark: SparkSession, batches: Batches, target: str
) -> OutputFolder:
    """Upsert the latest sheet record per company_id, ordered by month and then by row_no, replacing the whole record."""

    def apply_batch(
        txn: Transaction, sheet_df: DataFrame, batch_date: date, is_late: bool
    ) -> None:
        attribute_columns = get_attribute_columns(sheet_df)
        packed_df = sheet_df.selectExpr(
            "company_id", "row_no", "name", f"{sql_array(attribute_columns)} AS cells"
        )
        select_exprs = [
            f"coalesce({trim_sql('name')}, '') AS source_company_name",
            *(
                f"coalesce(cells[{index}], '') AS {sql_name(name)}"
                for index, name in enumerate(attribute_columns)
            ),
        ]
        latest_df = latest(packed_df, ["company_id"], "row_no").selectExpr(
            "company_id", *select_exprs
        )
        txn.upsert_stamped(WIDE_TABLE, latest_df, ["company_id"], batch_date, is_late)

    return _apply_batches(spark, batches, target, apply_batch)


def merge_candidate_batches(
    batches: Batches, catalog: Catalog, target: str
) -> OutputFolder:
    """Maintain the best row per company and attribute, writing only rows that are new or outrank the stored row."""
    candidate_columns = ["merit", "row_id", "value", "source"]

    def apply_batch(
        txn: Transaction, candidates_df: DataFrame, batch_date: date, _is_late: bool
    ) -> None:
        def select_updates(joined_df: DataFrame) -> DataFrame:
            improved_df = joined_df.filter(
                "stored IS NULL OR (-winner.merit, winner.row_id) < (-stored.merit, stored.row_id)"
            )
            audit_exprs = [
                "coalesce(stored.versions, 0) + 1 AS versions",
                f"DATE '{batch_date.isoformat()}' AS changed_in",
            ]
            updates_df = improved_df.selectExpr(
                *COMPANY_ATTRIBUTE_KEYS,
                *(f"winner.{name}" for name in candidate_columns),
                *audit_exprs,
            )
            # Co-locate each company's rows so that later batches can read them from a single row group.
            return updates_df.hint("rebalance", "company_name")

        txn.create(
            BEST_ROWS_TABLE, _BEST_ROWS_SCHEMA, COMPANY_ATTRIBUTE_KEYS, searchable=True
        )
        best_candidates_df = (
            with_merit_score(candidates_df, catalog)
            .groupBy(*COMPANY_ATTRIBUTE_KEYS)
            .agg(best_candidate_agg(candidate_columns))
        )
        txn.merge(
            BEST_ROWS_TABLE,
            best_candidates_df,
            select_updates,
            "merit",
            "row_id",
            "versions",
        )

    return _apply_batches(catalog.spark, batches, target, apply_batch)
