"""Probe URLs from the executors with a per-host concurrency limit.

Each host's URLs are distributed round-robin over a few queues. A queue is processed by one thread in one task,
so concurrent requests to a host never exceed its number of queues. Hosts with many URLs are processed in
sequential batches (*waves*), which keeps task and queue sizes bounded.

Many URLs may redirect to the same host, as with parked domains and URL shorteners. A URL that redirects to another
host is therefore requeued under that host with its remaining timeout. Time spent in a queue doesn't count against it.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from firmfold.errors import InputError
from firmfold.functions.literals import timestamp_ntz_literal
from firmfold.operators.grouping import (
    collect_sorted,
    latest,
    skew_safe_join,
    number_rows,
)
from firmfold.operators.links import is_web_url
from firmfold.runtime import ensure_folder, new_scratch_path, stage_as_parquet
from firmfold.sources.fetching import PROBE_BYTES, Outcome, Redirect, fetch_on_host
from firmfold.sources.journal import JOURNAL_WRITE_OPTIONS, generate_start_id
from firmfold.sources.pacing import CALLS_PER_TASK
from firmfold.sources.tables import SCHEMAS

# A fetcher takes a URL. If it returns a Redirect, it is later called with the redirect's URL and remaining timeout.
Fetcher = Callable[..., Outcome | Redirect]

CALLS_PER_HOST = 4
# A URL with more cross-host redirects is treated as a redirect loop, and fails with its last redirect's status.
MAX_HOST_CHANGES = 10

_FETCH_RESULT_SCHEMA = f"{SCHEMAS['url_probes']}, target string, seconds double"


def _extract_host(url_column: str) -> Column:
    """Extract the lowercase hostname from a URL column, without scheme, user info, port or trailing dots."""
    host = F.regexp_extract(
        url_column, r"\Ahttps?://(?:[^/?#]*@)?+(\[[^\]]*+\]|[^/?#:]*+)", 1
    )
    return F.rtrim(F.lower(host), F.lit("."))


def _utc_now() -> Column:
    return timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))


def _replay_probes(
    urls: DataFrame, recorded_probes: DataFrame, max_body_bytes: int | None
) -> DataFrame:
    """Return each URL's latest recorded probe with the current timestamp. Unrecorded URLs get a network error."""
    if max_body_bytes is not None:
        prefix = F.make_valid_utf8(
            F.substring(F.col("body").cast("binary"), 1, max_body_bytes).cast("string")
        )
        truncated = F.when(
            F.octet_length("body") > max_body_bytes,
            F.regexp_replace(prefix, r"\ufffd\z", ""),
        )
        recorded_probes = recorded_probes.withColumn(
            "body", truncated.otherwise(F.col("body"))
        )
    latest_probes = latest(
        recorded_probes, ["url"], F.struct("probed_at", "probe_id")
    ).drop("probe_id")
    error = F.when(F.isnull("probed_at"), "network").otherwise(F.col("error"))
    return urls.join(latest_probes, "url", "left").withColumns(
        {"error": error, "probed_at": _utc_now()}
    )


def _fetch_targets(
    pending: DataFrame,
    fetch: Fetcher,
    journal: str,
    calls_per_host: int,
    calls_per_task: int,
    threads: int,
) -> DataFrame:
    """Fetch each ``target`` and journal the results. Redirects return the next target and the ``seconds`` remaining.

    ``turn`` must be consecutive within each ``host``.
    """
    spark = pending.sparkSession
    schema = StructType.fromDDL(_FETCH_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def fetch_link(link: dict) -> tuple:
        probe_id, url, target, timeout = link.values()
        try:
            outcome = fetch(target) if timeout is None else fetch(target, timeout)
        except Exception:
            outcome = None, url, None, "", "network"
        probe_fields = probe_id, url, datetime.now(UTC).replace(tzinfo=None)
        if isinstance(outcome, Redirect):
            return (
                *probe_fields,
                outcome.status,
                url,
                None,
                "",
                "http",
                outcome.url,
                outcome.seconds,
            )
        status, final_url, *content_fields, error = outcome
        return (
            *probe_fields,
            status,
            url if error and final_url == target else final_url,
            *content_fields,
            error,
            None,
            None,
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                queue_results = pool.map(
                    lambda queue: list(map(fetch_link, queue)),
                    batch["links"].to_pylist(),
                )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(chain.from_iterable(queue_results)), arrow_type)
                )

    host_offsets = pending.groupBy("host").agg(F.min("turn").alias("first_turn"))
    schedule_exprs = (
        f"(turn - first_turn) % {calls_per_host} AS queue",
        f"(turn - first_turn) DIV {calls_per_host * calls_per_task} AS wave",
    )
    scheduled = stage_as_parquet(
        skew_safe_join(pending, host_offsets, ["host"]).selectExpr(
            "*", *schedule_exprs
        ),
        partition_by=["wave"],
    )
    folder = ensure_folder(spark, f"{journal}/{uuid.uuid4().hex}")
    link_struct = F.struct("probe_id", "url", "target", "seconds")
    for wave, num_links in sorted(scheduled.groupBy("wave").count().collect()):
        queues = collect_sorted(
            scheduled.where(F.col("wave") == wave),
            ["host", "queue"],
            link_struct,
            "links",
        )
        num_tasks = max(
            math.ceil(num_links / calls_per_task),
            min(spark.sparkContext.defaultParallelism, math.ceil(num_links / threads)),
        )
        results = queues.repartition(num_tasks, "host", "queue").mapInArrow(
            fetch_partition, schema
        )
        results.write.options(**JOURNAL_WRITE_OPTIONS).parquet(folder, "append")
    return spark.read.schema(schema).parquet(folder)


def _follow_redirects(
    urls: DataFrame, fetch_targets: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Fetch URLs, following one cross-host redirect per round, and return the final journaled results.

    ``probe_id`` must be consecutive within each ``host``.
    """
    pending = urls.selectExpr(
        "*", "url AS target", "double(NULL) AS seconds", "probe_id AS turn"
    )
    results, completed = fetch_targets(pending), []
    for _ in range(MAX_HOST_CHANGES):
        redirected = results.where("target IS NOT NULL").select(
            "probe_id", "url", "target", "seconds"
        )
        if redirected.isEmpty():
            break
        completed.append(results.where("target IS NULL"))
        results = fetch_targets(
            number_rows(
                redirected.withColumn("host", _extract_host("target")),
                ["host", "probe_id"],
                "turn",
            )
        )
    return reduce(lambda acc, df: acc.union(df), completed, results).drop(
        "target", "seconds"
    )


def _read_journaled_probes(
    urls: DataFrame, journal: str, above_id: int | None
) -> DataFrame:
    """Snapshot the journal's latest completed probe for each of ``urls``, considering only ids above ``above_id``."""
    entries = urls.sparkSession.read.schema(_FETCH_RESULT_SCHEMA).parquet(
        journal, recursiveFileLookup=True
    )
    completed = entries.where(
        F.isnull("target") & (F.col("probe_id") > (above_id or 0))
    ).drop("target", "seconds")
    return stage_as_parquet(
        latest(completed, ["url"], "probe_id").join(urls, "url", "left_semi")
    )


def probe_urls(
    urls: DataFrame,
    fetch: Fetcher | DataFrame = fetch_on_host,
    above_id: int | None = None,
    calls_per_host: int = CALLS_PER_HOST,
    calls_per_task: int = CALLS_PER_TASK,
    threads: int = 32,
    replayed_bytes: int | None = PROBE_BYTES,
    journal: str | None = None,
) -> DataFrame:
    """Fetch each distinct ``url`` once and return the results as probes with ids greater than ``above_id``.

    ``fetch`` is a ``Fetcher``, or a DataFrame of recorded probes to replay with bodies truncated to
    ``replayed_bytes``. Either is used only for http and https URLs. At most ``calls_per_host`` fetches run
    concurrently per host across the cluster, including those that reach the host through a ``Redirect``.
    If the fetcher raises, the URL gets a network error. Each task commits its results to the ``journal``, so an
    interrupted run can resume; only URLs that were in flight or partway through a redirect chain are fetched again.
    """
    if min(calls_per_host, calls_per_task, threads) < 1:
        raise InputError(
            "calls per host, calls per task and threads must be above zero"
        )
    distinct_urls = (
        urls.select("url").dropna().distinct().withColumn("host", _extract_host("url"))
    )
    assign_ids = partial(
        number_rows,
        order=["host", is_web_url(), "url"],
        name="probe_id",
        start=generate_start_id(above_id),
    )
    if isinstance(fetch, DataFrame):
        numbered = assign_ids(distinct_urls)
        probes = _replay_probes(numbered.where(is_web_url()), fetch, replayed_bytes)
    else:
        folder = ensure_folder(
            urls.sparkSession, journal or new_scratch_path(urls.sparkSession, "probes")
        )
        journaled = _read_journaled_probes(distinct_urls, folder, above_id)
        limits = (calls_per_host, calls_per_task, threads)
        numbered = assign_ids(distinct_urls.join(journaled, "url", "left_anti"))
        fetched = _follow_redirects(
            numbered.where(is_web_url()),
            lambda pending: _fetch_targets(pending, fetch, folder, *limits),
        )
        probes = fetched.unionByName(journaled)
    invalid_urls = numbered.where(~is_web_url()).withColumns(
        {
            "probed_at": _utc_now(),
            "final_url": F.col("url"),
            "body": F.lit(""),
            "error": F.lit("invalid-scheme"),
        }
    )
    return probes.unionByName(invalid_urls, allowMissingColumns=True).to(
        StructType.fromDDL(SCHEMAS["url_probes"])
    )
