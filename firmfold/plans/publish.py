"""Published tables: provider payloads keyed by company and provider, and wide records keyed by company_id.

Upserts do not read existing data, so their cost is independent of table size.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.errors import InputError
from firmfold.functions.literals import sql_name
from firmfold.operators.grouping import latest
from firmfold.operators.reshape import wide_column_exprs, wide_values
from firmfold.runtime import cached, run_concurrently
from firmfold.sinks.documents import file_rows
from firmfold.sinks.folder import Transaction, OutputFolder
from firmfold.sources.payloads import parse_payloads

PAYLOAD_TABLE = "provider_payloads"
WIDE_TABLE = "company_profiles"
UNREADABLE_TABLE = "unreadable_files"

PAYLOAD_KEY = ("company_name", "provider")


def register_published_tables(
    catalog: Catalog, target: str, payload_table: str, wide_table: str
) -> OutputFolder:
    """Create both tables at ``target`` if they do not exist, and expose them to SQL under the given names."""
    timestamp_ddl = "created_at timestamp_ntz, updated_at timestamp_ntz"
    payload_ddl = "generated_at timestamp_ntz, row_count int, source_file string, payload string, validation string"
    record_ddl = "source_company_name string, generated_at timestamp_ntz, raw_payload string, ready_record string"
    attribute_ddl = ", ".join(
        f"{sql_name(column)} string" for column in catalog.columns
    )
    table_definitions = [
        (
            PAYLOAD_TABLE,
            payload_table,
            PAYLOAD_KEY,
            f"company_name string, provider string, {payload_ddl}",
        ),
        (
            WIDE_TABLE,
            wide_table,
            ["company_id"],
            f"company_id bigint, company_name string, {record_ddl}, {attribute_ddl}",
        ),
    ]
    if payload_table.lower() == wide_table.lower():
        raise InputError("the two tables need different names")
    folder = OutputFolder(catalog.spark, target)
    with folder.commit() as txn:
        for name, exposed_name, key_columns, columns_ddl in table_definitions:
            txn.create(
                name, f"{columns_ddl}, {timestamp_ddl}", key_columns, searchable=True
            )
            txn.expose(name, exposed_name)
    return folder


def upsert_payloads(
    txn: Transaction,
    files_df: DataFrame,
    order: Column | str,
    now: date,
    is_late: bool = False,
) -> None:
    """Upsert the latest payload file per key according to ``order``, and quarantine unreadable files."""
    parsed_columns = [
        "readable",
        *PAYLOAD_KEY,
        "generated_at",
        "row_count",
        "validation",
    ]
    select_exprs = [
        "generated_at",
        "row_count",
        "path AS source_file",
        "content AS payload",
        "validation",
    ]
    with cached(
        parse_payloads(files_df, with_rows=False).select(
            *files_df.columns, *parsed_columns
        )
    ) as parsed_df:
        latest_df = latest(parsed_df.filter("readable"), PAYLOAD_KEY, order).selectExpr(
            *PAYLOAD_KEY, *select_exprs
        )
        unreadable_df = latest(
            parsed_df.filter("NOT readable"), ["path"], order
        ).select("path", "content")
        run_concurrently(
            txn.spark,
            lambda: txn.upsert_stamped(
                PAYLOAD_TABLE, latest_df, PAYLOAD_KEY, now, is_late
            ),
            lambda: txn.upsert(UNREADABLE_TABLE, unreadable_df, ["path"]),
        )


def upsert_profiles(
    txn: Transaction, profiles_df: DataFrame, catalog: Catalog, now: date
) -> None:
    """Upsert profiles by company_id as wide records, including JSON copies of the nested rows and the record itself.

    Records with only ``attribute_values``, such as those from an export, get a null ``generated_at`` and ``raw_payload``.
    """
    if "rows" in profiles_df.columns:
        raw_payload = F.to_json(
            F.struct("company_name", file_rows("rows").alias("rows"))
        )
        derived_columns = {
            "raw_payload": raw_payload,
            "attribute_values": wide_values(catalog),
        }
    else:
        derived_columns = {
            "raw_payload": F.lit(None).cast("string"),
            "generated_at": F.lit(None).cast("timestamp_ntz"),
        }
    packed_df = profiles_df.withColumns(derived_columns).select(
        "company_id", "company_name", "generated_at", "raw_payload", "attribute_values"
    )
    attribute_exprs = wide_column_exprs(catalog)
    name_expr = (
        f"attribute_values[{catalog.columns.index('name')}]"
        if "name" in catalog.columns
        else "company_name"
    )
    ready_record_expr = (
        f"to_json(struct(company_id, {', '.join(attribute_exprs)})) AS ready_record"
    )
    select_exprs = [
        "company_name",
        f"{name_expr} AS source_company_name",
        "generated_at",
        "raw_payload",
        ready_record_expr,
        *attribute_exprs,
    ]
    txn.upsert_stamped(
        WIDE_TABLE,
        packed_df.selectExpr("company_id", *select_exprs),
        ["company_id"],
        now,
    )


def publish(
    profiles_df: DataFrame,
    payload_files: DataFrame | None,
    catalog: Catalog,
    target: str,
    now: datetime | None = None,
) -> OutputFolder:
    """Upsert profiles, including invalid ones, and the current payload files in a single atomic commit.

    If a company and provider have several files, the one whose path sorts last is used.
    """
    now = now or datetime.now(UTC).replace(tzinfo=None)
    folder = OutputFolder(profiles_df.sparkSession, target)
    with folder.commit() as txn:

        def write_profiles() -> int:
            upsert_profiles(txn, profiles_df, catalog, now)
            return txn.last_added(WIDE_TABLE).count()

        def write_payloads() -> int:
            if payload_files is None:
                return 0
            upsert_payloads(
                txn, payload_files, F.struct("path", F.xxhash64("content")), now
            )
            return txn.last_added(PAYLOAD_TABLE).count()

        row_counts = run_concurrently(folder.spark, write_profiles, write_payloads)
        txn.report["rows_upserted"] = dict(zip((WIDE_TABLE, PAYLOAD_TABLE), row_counts))
    return folder
