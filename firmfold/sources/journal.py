"""Send provider requests and journal the responses, so that none is lost or paid for twice.

A journal is an append-only folder of Parquet files with one row per call. Requests are sent in batches (*waves*)
of concurrent tasks, and each task commits its file to the journal as soon as it finishes. A run can therefore
be interrupted at any time: the next run sends only the requests that are not journaled as answered.
Only one run at a time may use a journal, and ``spark.speculation`` should be off because it duplicates calls.
"""

import math
import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Event

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from firmfold.errors import CallsAbortedError, InputError
from firmfold.functions.text import parse_id
from firmfold.operators.collection import CALL_KEYS, NO_RESPONSE
from firmfold.operators.grouping import latest, number_rows
from firmfold.runtime import ensure_folder, new_scratch_path, stage_as_parquet
from firmfold.sources.pacing import (
    LaneRateLimiter,
    PauseAccumulatorParam,
    RateLimits,
    build_rate_limits,
)

PROFILE_STAGE = "profile"
ANSWERED = "answered"
FAILED = "error"
UNANSWERED = "unanswered"

_REPLY_SCHEMA = "outcome string, recorded_id bigint, body string, error string, received_at timestamp_ntz"
_WORKING_COLUMNS = (
    "call_key",
    "call_id",
    "lane",
    "wave",
    "recorded",
    "reply",
    "reused",
)

# Commit each file when its task finishes, rather than all files when the job finishes.
JOURNAL_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "compression": "zstd",
}


@dataclass(frozen=True)
class Recording:
    """A client that replays recorded provider ``responses`` and refill ``answers``.

    If a call has several recordings, the one with the highest id is used. If it has none, it stays unanswered.
    """

    responses: DataFrame
    answers: DataFrame

    def replies_to(self, requests: DataFrame, stage: str) -> DataFrame:
        """Left-join a stage's requests to their latest ``recorded`` reply, which is null if there is none."""
        if stage == PROFILE_STAGE:
            join_keys = CALL_KEYS
            reply_exprs = ["response_id AS recorded_id", "body", "error"]
            recorded = self.responses
        else:
            join_keys = (*CALL_KEYS, "sr_no")
            reply_exprs = [
                "answer_id AS recorded_id",
                "answer AS body",
                "string(NULL) AS error",
            ]
            recorded = self.answers.where(F.col("stage") == stage).withColumn(
                "sr_no", parse_id("sr_no")
            )
        latest_replies = latest(
            recorded.selectExpr(*join_keys, *reply_exprs), join_keys, "recorded_id"
        )
        return requests.join(
            latest_replies.selectExpr(
                *join_keys, "struct(recorded_id, body, error) AS recorded"
            ),
            [*join_keys],
            "left",
        )


# A live client takes a provider name and a request, and returns the reply or raises. If the exception has a
# numeric ``retry_after``, the current task and all later waves pause calls to that provider for that many
# seconds. Raising SystemExit, e.g. when a budget is exhausted, aborts the run after the current wave.
Client = Callable[[str, str], str | None] | Recording

# Expands the short placeholder in each call's ``request`` into the full prompt. Must not shuffle the calls.
RequestBuilder = Callable[[DataFrame], DataFrame]


def _make_caller(
    client: Client, limits: RateLimits
) -> Callable[[LaneRateLimiter, dict], tuple]:
    """Build a function that makes one rate-limited call and returns its outcome, recorded id, body and error."""

    def replay(limiter: LaneRateLimiter, call: dict) -> tuple:
        limiter.wait_for_turn()
        if (recorded := call["recorded"]) is None:
            return UNANSWERED, None, None, NO_RESPONSE
        recorded_id, body, error = recorded.values()
        return (
            (ANSWERED, recorded_id, body, None)
            if error is None
            else (FAILED, recorded_id, None, error)
        )

    def send_with_retries(limiter: LaneRateLimiter, call: dict) -> tuple:
        for attempt in range(limits.attempts):
            limiter.wait_for_turn()
            try:
                reply = client(call["provider"], call["request"])
                return (
                    ANSWERED,
                    None,
                    None if reply is None else reply.encode(errors="replace"),
                    None,
                )
            except Exception as exc:
                error, retry_after = str(exc) or type(exc).__name__, getattr(
                    exc, "retry_after", None
                )
            if isinstance(retry_after, int | float):
                limiter.back_off(retry_after)
            elif attempt + 1 < limits.attempts:
                limiter.back_off(limits.backoff_seconds * 2**attempt)
        return FAILED, None, None, error.encode(errors="replace")

    return replay if isinstance(client, Recording) else send_with_retries


def _send_batch(
    wave_df: DataFrame,
    num_lanes: int,
    client: Client,
    limits: RateLimits,
    pauses: Accumulator,
    columns: list[str],
    folder: str,
) -> None:
    """Send one wave of calls and append the results to the journal.

    Each partition is one ``lane``, with a thread pool per provider so that providers don't block each other.
    """
    make_call = _make_caller(client, limits)
    reply_type = StructType.fromDDL(_REPLY_SCHEMA)
    arrow_type = to_arrow_type(reply_type)
    abort_count = wave_df.sparkSession.sparkContext.accumulator(0)
    paused_until = defaultdict(float, pauses.value)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aborted = Event()

        def call_with_timestamp(limiter: LaneRateLimiter, call: dict) -> tuple | None:
            try:
                return (
                    None
                    if aborted.is_set()
                    else (
                        *make_call(limiter, call),
                        datetime.now(UTC).replace(tzinfo=None),
                    )
                )
            except (SystemExit, KeyboardInterrupt):
                aborted.set()
                return None

        with ExitStack() as stack:
            pools = defaultdict(
                lambda: stack.enter_context(ThreadPoolExecutor(limits.threads))
            )
            limiters = {}
            for batch in batches:
                futures = []
                for call in batch.to_pylist():
                    if (provider := call["provider"]) not in limiters:
                        limiters[provider] = LaneRateLimiter(
                            limits.rate_of(provider),
                            call["lane"],
                            num_lanes,
                            paused_until[provider],
                        )
                    futures.append(
                        pools[provider].submit(
                            call_with_timestamp, limiters[provider], call
                        )
                    )
                yield batch.append_column(
                    "reply",
                    pa.array([future.result() for future in futures], arrow_type),
                )
        abort_count.add(int(aborted.is_set()))
        pauses.add(
            {
                provider: limiter.paused_until
                for provider, limiter in limiters.items()
                if limiter.paused_until
            }
        )

    output_schema = StructType(list(wave_df.schema)).add("reply", reply_type)
    results = wave_df.mapInArrow(send_partition, output_schema)
    entries = results.where("reply IS NOT NULL").select("*", "reply.*").select(*columns)
    entries.write.options(**JOURNAL_WRITE_OPTIONS).parquet(folder, "append")
    if abort_count.value:
        raise CallsAbortedError(
            f"the client ended the run; the replies so far are in {folder}"
        )


def _iter_batches(
    calls: DataFrame, num_calls: int, first_id: int, limits: RateLimits
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each wave of calls, partitioned by ``lane``, with its lane count. Call ids must be consecutive."""
    num_lanes = limits.tasks or calls.sparkSession.sparkContext.defaultParallelism
    calls_per_task = min(
        limits.calls_per_task, max(limits.threads, math.ceil(num_calls / num_lanes))
    )
    task_expr = f"(call_id - {first_id}) DIV {calls_per_task}"
    num_tasks = math.ceil(num_calls / calls_per_task)
    scheduled = calls.selectExpr(
        "*",
        f"int({task_expr} % {num_lanes}) AS lane",
        f"{task_expr} DIV {num_lanes} AS wave",
    )
    if num_tasks > num_lanes:
        scheduled = stage_as_parquet(
            scheduled.hint("rebalance", "wave"), partition_by=["wave"]
        )
    for wave, first_task in enumerate(range(0, num_tasks, num_lanes)):
        active_lanes = min(num_lanes, num_tasks - first_task)
        yield scheduled.where(F.col("wave") == wave).repartitionById(
            active_lanes, "lane"
        ), active_lanes


def send_requests(
    requests: DataFrame,
    client: Client,
    journal: str | None = None,
    stage: str = PROFILE_STAGE,
    wording: RequestBuilder | None = None,
    **limits,
) -> DataFrame:
    """Eagerly send each ``request`` to its ``provider``, skipping those the ``journal`` has answered for ``stage``.

    Requests are deduplicated on all columns except ``request``. Each call is returned with its ``call_id``,
    ``outcome``, ``recorded_id``, ``body`` or ``error``, ``received_at`` and a ``reused`` flag. Ids are assigned
    in key order and exceed those of earlier runs. A failed call never stops the others, and is retried by the
    next run. ``limits`` are the fields of ``RateLimits``. Without a journal, replies are written to a new
    folder under ``spark.checkpoint.dir`` that later runs do not reuse.

    If ``wording`` is given, it builds the full prompts inside the tasks that send them, which avoids sorting
    or shuffling the long text beforehand.
    """
    spark = requests.sparkSession
    limits = build_rate_limits(**limits)
    keys = requests.drop("request").columns
    if conflicts := sorted(
        {*_WORKING_COLUMNS, *StructType.fromDDL(_REPLY_SCHEMA).names}
        & set(map(str.lower, keys))
    ):
        raise InputError(f"requests can't have the columns: {', '.join(conflicts)}")
    folder = ensure_folder(
        spark, f"{journal or new_scratch_path(spark, 'journal')}/stage={stage}"
    )
    call_key = F.sha2(F.to_json(F.struct(*sorted(keys))), 256).alias("call_key")
    deduplicated = stage_as_parquet(requests.dropDuplicates(keys)).select(
        *keys, "request", call_key
    )
    schema = StructType(
        [*deduplicated.schema, *StructType.fromDDL(f"call_id bigint, {_REPLY_SCHEMA}")]
    )

    journaled = spark.read.schema(schema).parquet(folder)
    last_id = journaled.agg(F.max("call_id")).first()[0]
    first_id = generate_start_id(last_id)
    is_answered = F.col("outcome") == ANSWERED
    pending = (
        deduplicated
        if last_id is None
        else deduplicated.join(journaled.where(is_answered), "call_key", "left_anti")
    )
    calls = number_rows(pending.drop("call_key"), keys, "call_id", first_id)
    num_calls = calls.count()
    if isinstance(client, Recording):
        calls = client.replies_to(calls, stage)
    pauses = spark.sparkContext.accumulator({}, PauseAccumulatorParam())
    for wave_df, num_lanes in _iter_batches(calls, num_calls, first_id, limits):
        with_prompts = wording(wave_df) if wording else wave_df
        _send_batch(
            with_prompts.select("*", call_key),
            num_lanes,
            client,
            limits,
            pauses,
            schema.names,
            folder,
        )

    # Every call now has an entry, so filtering and deduplication are needed only if entries outnumber calls.
    entries = spark.read.schema(schema).parquet(folder)
    if entries.count() > deduplicated.count():
        matching_entries = entries.join(deduplicated, "call_key", "left_semi")
        entries = stage_as_parquet(
            latest(
                matching_entries,
                ["call_key"],
                F.struct(is_answered, "call_id", "received_at"),
            )
        )
    return entries.drop("call_key").withColumn("reused", F.col("call_id") < first_id)


def generate_start_id(last_id: int | None = None) -> int:
    """Return a run's first id: the current time in microseconds, or ``last_id + 1`` if that is greater.

    The clock advances faster than any run consumes ids, so the id ranges of successive runs don't overlap.
    """
    return max(time.time_ns() // 1000, (last_id or 0) + 1)
