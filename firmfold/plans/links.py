"""Link audit job: fetch the sheet's unprobed URLs and report link health for each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmfold.operators.grouping import skew_safe_join
from firmfold.operators.links import (
    LINK_COLUMNS,
    with_probe_flags,
    get_unprobed_urls,
    extract_sheet_links,
)
from firmfold.sinks.folder import OutputFolder, Snapshot
from firmfold.sources.fetching import fetch_on_host
from firmfold.sources.probes import CALLS_PER_HOST, Fetcher, probe_urls
from firmfold.sources.tables import SCHEMAS

AUDITED_COLUMNS = (*LINK_COLUMNS, "registry_url", "press_kit_url")
PROBE_TABLE = "probes"

_COUNTED_FLAGS = ("fetched", "reachable", "redirected", "timed_out", "restricted")


def _union_probe_history(store: Snapshot, history: DataFrame | None) -> DataFrame:
    stored_df = store.table(PROBE_TABLE)
    return (
        stored_df
        if history is None
        else stored_df.unionByName(history.select(*stored_df.columns))
    )


def link_health(sheet: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return each sheet record's number of ``links``, count per flag, ``broken_columns`` and ``has_feed``."""
    counts_df = classified_df.groupBy("row_no").agg(
        F.count("*").cast("int").alias("links"),
        *(F.count_if(flag).cast("int").alias(flag) for flag in _COUNTED_FLAGS),
        F.sort_array(
            F.collect_list(F.when(F.col("broken"), F.col("column_name")))
        ).alias("broken_columns"),
        F.bool_or("has_feed").alias("has_feed"),
    )
    joined_df = sheet.select("row_no", "company_id").join(counts_df, "row_no", "left")
    filled_df = joined_df.fillna(0, ["links", *_COUNTED_FLAGS]).fillna(False)
    return filled_df.withColumn(
        "broken_columns", F.coalesce("broken_columns", F.array())
    )


def audit_links(
    sheet: DataFrame,
    store: str,
    output: str,
    fetch: Fetcher | DataFrame = fetch_on_host,
    history: DataFrame | None = None,
    columns: Sequence[str] = AUDITED_COLUMNS,
    calls_per_host: int = CALLS_PER_HOST,
) -> OutputFolder:
    """Probe URLs missing from ``store``, then write per-link flags to 'links' and per-record totals to 'link_health'.

    The store is an output folder whose 'probes' table extends ``history``. A URL found in either is never
    fetched again, even if its probe failed. Fetches are journaled in the store and committed before any other
    output is written, so an interrupted run can resume. Any ``columns`` missing from the sheet are skipped.
    """
    links_df = extract_sheet_links(
        sheet, [name for name in columns if name in sheet.columns]
    )
    probe_store = OutputFolder(sheet.sparkSession, store)
    folder = OutputFolder(sheet.sparkSession, output)
    with probe_store.commit() as txn:
        txn.create(PROBE_TABLE, SCHEMAS["url_probes"])
        existing_probes_df = _union_probe_history(txn, history)
        unprobed_df = get_unprobed_urls(links_df, existing_probes_df)
        max_probe_id = existing_probes_df.agg(F.max("probe_id")).first()[0]
        journal_path = f"{txn.root}/fetching/{txn.version}"
        txn.append(
            PROBE_TABLE,
            probe_urls(
                unprobed_df,
                fetch,
                max_probe_id,
                calls_per_host,
                replayed_bytes=None,
                journal=journal_path,
            ),
        )
        fetched_df = txn.last_added(PROBE_TABLE).select(
            "url", F.lit(True).alias("fetched")
        )
    with folder.commit() as txn:
        classified_df = skew_safe_join(
            with_probe_flags(links_df, _union_probe_history(probe_store, history)),
            fetched_df,
            ["url"],
        )
        txn.replace("links", classified_df.fillna(False, ["fetched"]))
        txn.replace("link_health", link_health(sheet, txn.table("links")))
        totals_df = txn.table("links").selectExpr(
            "count(*) AS links", "count_if(broken) AS broken_links"
        )
        txn.report.update(totals_df.first().asDict(), urls_fetched=fetched_df.count())
    return folder
