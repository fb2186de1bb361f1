"""Jobs that refresh a published wide table while keeping company ids stable across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.functions.literals import create_literal_df, sql_array
from firmfold.operators.golden import get_candidate_companies, build_golden_record
from firmfold.operators.refill import AnswerSource, repair_invalid_rows
from firmfold.operators.reshape import build_wide_records, wide_values
from firmfold.plans.consolidate import (
    ALL_EXPORTS,
    export_profiles,
    assign_company_ids,
    read_profiles,
)
from firmfold.plans.publish import WIDE_TABLE, publish
from firmfold.runtime import checkpoint
from firmfold.sinks.folder import OutputFolder, Snapshot

ACTIONS = ("inserted", "updated", "unchanged", "kept")

_RECORD_SCHEMA = (
    "company_id: bigint, company_name: string, attribute_values: array<string>"
)


def publish_export(specs: DataFrame, export_df: DataFrame, target: str) -> OutputFolder:
    """Initialize the published wide table from a long export. Do nothing if the table has already been written to."""
    catalog = Catalog.checked(specs)
    published = OutputFolder(catalog.spark, target)
    if WIDE_TABLE in published and published.paths(WIDE_TABLE):
        return published
    return publish(build_wide_records(export_df, catalog), None, catalog, target)


def read_published_records(published: Snapshot, catalog: Catalog) -> DataFrame:
    """Return the ``company_id``, ``company_name`` and ``attribute_values`` of each published record, if any."""
    if WIDE_TABLE not in published:
        return create_literal_df(catalog.spark, [], _RECORD_SCHEMA)
    values_expr = f"{sql_array(catalog.columns)} AS attribute_values"
    return published.table(WIDE_TABLE).selectExpr(
        "company_id", "company_name", values_expr
    )


def diff_records(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the upsert action (one of ``ACTIONS``) and changed cell count for each company_id in either input."""
    old, new = F.col("old"), F.col("new")
    joined_df = stored_df.selectExpr("company_id", "attribute_values AS old").join(
        incoming_df.selectExpr("company_id", "attribute_values AS new"),
        "company_id",
        "full",
    )
    changed_cell_count = F.array_size(
        F.array_remove(
            F.zip_with(old, new, lambda before, after: before != after), False
        )
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )
    return joined_df.select(
        "company_id",
        action.otherwise("updated").alias("action"),
        F.coalesce(changed_cell_count, F.lit(0)).alias("changed_cells"),
    )


def refresh_published(
    specs: DataFrame,
    candidates: DataFrame,
    output: str,
    target: str,
    answers: AnswerSource | None = None,
    exports: Sequence[str] = ALL_EXPORTS,
) -> OutputFolder:
    """Consolidate candidates into ``output`` and upsert their records into the wide table at ``target``.

    Existing companies are matched by exact name and keep their id and ``created_at``; the rest of the record
    is overwritten. New ids continue from the highest existing id and no company is deleted, so the job is
    idempotent. The 'changes' table lists the action taken for each record, and the report counts them.
    """
    catalog = Catalog.checked(specs)
    stored_df = read_published_records(OutputFolder(catalog.spark, target), catalog)
    existing_ids_df = stored_df.groupBy("company_name").agg(
        F.min("company_id").alias("company_id")
    )
    companies_df = checkpoint(
        get_candidate_companies(candidates).join(
            existing_ids_df, "company_name", "left"
        )
    )
    max_company_id = stored_df.agg(F.max("company_id")).first()[0] or 0
    new_companies_df = assign_company_ids(
        companies_df.filter("company_id IS NULL").drop("company_id"), max_company_id + 1
    )
    selected_df = build_golden_record(
        candidates,
        catalog,
        companies_df.filter("company_id IS NOT NULL").unionByName(new_companies_df),
    )

    folder = OutputFolder(catalog.spark, output)
    with folder.commit() as txn:
        repaired_df = (
            selected_df
            if answers is None
            else repair_invalid_rows(selected_df, answers, catalog)
        )
        export_profiles(txn, repaired_df, catalog, exports=exports)
        incoming_df = txn.table("profiles").withColumn(
            "attribute_values", wide_values(catalog)
        )
        txn.replace("changes", diff_records(stored_df, incoming_df))
        action_counts = dict(txn.table("changes").groupBy("action").count().collect())
        txn.report["records"] = {
            action: action_counts.get(action, 0) for action in ACTIONS
        }
    publish(read_profiles(folder), None, catalog, target)
    return folder
