"""Document ingestion jobs. Each parses its input once, stores valid records and lists invalid ones in 'rejected'."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.catalog import Catalog
from firmfold.runtime import cached, run_concurrently
from firmfold.sinks.folder import OutputFolder
from firmfold.sources.payloads import parse_payloads, explode_payload_rows
from firmfold.sources.replies import parse_reviews, picked_rows
from firmfold.sources.uploads import parse_company_lists, parse_spec_files, spec_records

RowSelector = Callable[[DataFrame], DataFrame]


def _write_valid_and_rejected(
    parsed_df: DataFrame,
    output: str,
    name: str,
    select_valid: RowSelector,
    select_rejected: RowSelector,
) -> OutputFolder:
    folder = OutputFolder(parsed_df.sparkSession, output)
    with folder.commit() as txn, cached(parsed_df) as documents_df:
        run_concurrently(
            folder.spark,
            lambda: txn.replace(name, select_valid(documents_df)),
            lambda: txn.replace("rejected", select_rejected(documents_df)),
        )
    return folder


def load_attribute_sheets(uploads_df: DataFrame, output: str) -> OutputFolder:
    """Write the records of uploaded attribute sheets to the 'specs' table."""
    return _write_valid_and_rejected(
        parse_spec_files(uploads_df),
        output,
        "specs",
        spec_records,
        lambda df: df.filter("problem IS NOT NULL AND record_no = 1").select(
            "upload_id", "path", "problem"
        ),
    )


def load_company_lists(uploads_df: DataFrame, output: str) -> OutputFolder:
    """Write the entries of uploaded company lists to the 'companies' table."""
    return _write_valid_and_rejected(
        parse_company_lists(uploads_df),
        output,
        "companies",
        lambda df: df.filter("problem IS NULL").select(
            "upload_id", "entry_no", "company_name"
        ),
        lambda df: df.filter("problem IS NOT NULL").drop("company_name"),
    )


def load_payload_rows(files_df: DataFrame, output: str) -> OutputFolder:
    """Write payload rows to the 'rows' table in long format, in a single pass without caching.

    For an unreadable file, only its path is written, to the 'rejected' partition. All other rows go to 'usable'.
    """
    is_readable = F.col("readable")
    classified_df = parse_payloads(files_df).withColumns(
        {
            "verdict": F.when(is_readable, "usable").otherwise("rejected"),
            "rows": F.when(is_readable, F.col("rows")).otherwise(F.array(F.lit(None))),
        }
    )
    folder = OutputFolder(files_df.sparkSession, output)
    with folder.commit() as txn:
        txn.replace(
            "rows",
            explode_payload_rows(classified_df, "verdict"),
            partition_by=["verdict"],
        )
        txn.replace(
            "rejected", txn.table("rows").filter("verdict = 'rejected'").select("path")
        )
    return folder


def load_reviews(reviews_df: DataFrame, catalog: Catalog, output: str) -> OutputFolder:
    """Deduplicate reviews by review_id and write the rows they selected to the 'picks' table."""
    parsed_df = parse_reviews(reviews_df.dropDuplicates(["review_id"]), catalog)
    return _write_valid_and_rejected(
        parsed_df,
        output,
        "picks",
        picked_rows,
        lambda df: df.filter("picks IS NULL").drop("picks"),
    )
