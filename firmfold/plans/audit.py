"""Publish tables under SQL table names and audit the data as read through those names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.operators.backing import count_payload_support
from firmfold.operators.refill import AnswerSource
from firmfold.plans.incremental import iter_monthly_batches, upsert_payload_batches
from firmfold.plans.publish import register_published_tables
from firmfold.plans.refresh import publish_export, refresh_published
from firmfold.sinks.folder import OutputFolder

_COUNT_COLUMNS = ("backed", "contradicted", "unsourced", "fillable", "unfilled")


def audit_published(
    catalog: Catalog, payload_table: str, wide_table: str, output: str
) -> OutputFolder:
    """Reconcile wide records against stored payloads, reading both by SQL table name, and write the 'audit' table."""
    spark = catalog.spark
    folder = OutputFolder(spark, output)
    with folder.commit() as txn:
        txn.replace(
            "audit",
            count_payload_support(
                spark.table(wide_table), spark.table(payload_table), catalog
            ),
        )
        totals = (
            txn.table("audit")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .fillna(0)
        )
        txn.report["audited_values"] = totals.first().asDict()
    return folder


def publish_and_audit(
    specs: DataFrame,
    payload_files: DataFrame,
    export: DataFrame,
    candidates: DataFrame,
    answers: AnswerSource | None,
    target: str,
    payload_table: str,
    wide_table: str,
    output: str,
) -> OutputFolder:
    """Load both published tables at ``target`` under the given SQL names, and write their audit to ``output``.

    Payloads are upserted in monthly batches. The wide table is seeded from the export if it is still empty,
    then updated with the consolidated candidates. The registered tables reflect each committed batch,
    and a rerun resumes an interrupted run.
    """
    catalog = Catalog.checked(specs)
    register_published_tables(catalog, target, payload_table, wide_table)
    upsert_payload_batches(
        catalog.spark,
        iter_monthly_batches(payload_files, "written_at", "file_id"),
        target,
    )
    publish_export(specs, export, target)
    refresh_published(specs, candidates, output, target, answers, exports=())
    return audit_published(catalog, payload_table, wide_table, output)
