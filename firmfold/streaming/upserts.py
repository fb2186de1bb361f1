"""Streaming queries that incrementally update the golden, payload and candidate tables.

The current best record for each key is held in Spark's state store. Each micro-batch looks up its keys there and
writes the updated rows without reading the target table, so its cost doesn't grow with the history. Stored rows
are read only when the output's small files are compacted, once every few dozen batches. Passing
``sql_table_name`` to an upsert makes its table queryable with plain SQL under that name.

None of the streams has a watermark, because rows can arrive months late and must still be included. Records are
selected by order-independent aggregates, so the results don't depend on micro-batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmfold.catalog import Catalog, with_sr_no
from firmfold.functions.providers import source_label
from firmfold.operators.golden import (
    COMPANY_ATTRIBUTE_KEYS,
    best_candidate_agg,
    with_merit_score,
)
from firmfold.plans.publish import PAYLOAD_KEY
from firmfold.runtime import cached, run_concurrently
from firmfold.sinks.folder import Transaction
from firmfold.sources.payloads import parse_payloads
from firmfold.sources.replies import parse_markdown_rows
from firmfold.streaming.batches import commit_batches


def _start_upsert_stream(
    updates: DataFrame,
    name: str,
    keys: Sequence[str],
    output_dir: str,
    trigger_interval: str | None,
    sql_table_name: str | None,
) -> StreamingQuery:
    """Upsert each update's ``current`` struct into the named table and append its ``rejected`` to 'quarantine'."""

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            run_concurrently(
                txn.spark,
                lambda: txn.upsert(
                    name,
                    cached_batch.filter("current IS NOT NULL").select("current.*"),
                    keys,
                ),
                lambda: txn.append(
                    "quarantine",
                    cached_batch.filter("rejected IS NOT NULL").select("rejected.*"),
                ),
            )
        if sql_table_name:
            txn.expose(name, sql_table_name)

    return commit_batches(updates, output_dir, write_batch, trigger_interval, "update")


def upsert_golden(
    candidates: DataFrame,
    catalog: Catalog,
    output_dir: str,
    trigger_interval: str | None = None,
    sql_table_name: str | None = None,
) -> StreamingQuery:
    """Upsert the best row and the candidate count per company and attribute into 'golden'.

    Rows without a known id go to 'quarantine'. The state store holds one row per company and attribute.
    """
    best_columns = ["merit", "row_id", "value", "source"]
    best_candidates = (
        with_merit_score(candidates, catalog)
        .groupBy(*COMPANY_ATTRIBUTE_KEYS)
        .agg(best_candidate_agg(best_columns), F.count("*").alias("candidates"))
    )
    current = F.struct(
        *COMPANY_ATTRIBUTE_KEYS,
        *(F.col("winner")[name].alias(name) for name in best_columns),
        "candidates"
    )
    rejected_rows = (
        with_sr_no(candidates)
        .filter(~catalog.knows())
        .select(F.struct(*candidates.columns).alias("rejected"))
    )
    updates = best_candidates.select(current.alias("current")).unionByName(
        rejected_rows, allowMissingColumns=True
    )
    return _start_upsert_stream(
        updates,
        "golden",
        COMPANY_ATTRIBUTE_KEYS,
        output_dir,
        trigger_interval,
        sql_table_name,
    )


def upsert_payloads(
    files: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    sql_table_name: str | None = None,
) -> StreamingQuery:
    """Upsert the file with the highest file_id per company and provider into 'payloads'.

    Unreadable files go to 'quarantine'. The state store holds the ids seen, to deduplicate replayed files, and
    the latest file per key. Each unreadable file gets its own grouping key, so every file is parsed only once.
    """
    file_columns = [
        "file_id",
        "source_file",
        "generated_at",
        "row_count",
        "issue_count",
        "payload",
    ]
    parsed = parse_payloads(files.dropDuplicates(["file_id"]))
    renamed = parsed.withColumnsRenamed({"path": "source_file", "content": "payload"})
    latest_files = renamed.groupBy(
        *PAYLOAD_KEY, F.when(~F.col("readable"), F.col("file_id")).alias("unreadable")
    ).agg(
        F.max_by(F.struct(*file_columns), "file_id").alias("file"),
        F.count("*").alias("versions"),
        F.min("written_at").alias("created_at"),
    )
    rejected = F.struct(
        "file_id", "source_file", F.col("created_at").alias("written_at"), "payload"
    )
    updates = latest_files.select("*", "file.*").select(
        F.when(
            F.isnull("unreadable"),
            F.struct(*PAYLOAD_KEY, *file_columns, "versions", "created_at"),
        ).alias("current"),
        F.when(F.isnotnull("unreadable"), rejected).alias("rejected"),
    )
    return _start_upsert_stream(
        updates, "payloads", PAYLOAD_KEY, output_dir, trigger_interval, sql_table_name
    )


def ingest_responses(
    responses: DataFrame,
    catalog: Catalog,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate responses and append their parsed rows with a known id to 'rows'.

    Responses that failed or produced no such rows go to 'fruitless', with the reason.
    """
    response_columns = ["response_id", "company_name", "provider", "received_at"]

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch) as cached_batch:
            parsed = parse_markdown_rows(
                cached_batch.filter("error IS NULL").select(*response_columns, "body")
            )
            txn.append(
                "rows", catalog.known_rows(parsed).withColumn("source", source_label())
            )
            ingested_ids = txn.last_added("rows").select("response_id").distinct()
            rejected_responses = cached_batch.join(
                ingested_ids, "response_id", "left_anti"
            )
            txn.append(
                "fruitless",
                rejected_responses.selectExpr(
                    *response_columns, "coalesce(error, 'no rows') AS reason"
                ),
            )

    return commit_batches(
        responses.dropDuplicates(["response_id"]),
        output_dir,
        write_batch,
        trigger_interval,
    )
