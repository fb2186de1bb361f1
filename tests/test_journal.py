"""Tests for rate limiting and journaling of provider calls. Clients and responses are fake; no requests are sent."""

import os
import time
from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import pytest

from firmfold.errors import CallsAbortedError, InputError
from firmfold.plans.calls import journal_entries_path, run_provider_calls
from firmfold.plans.consolidate import read_profile_rows
from firmfold.plans.research import research
from firmfold.queries import expected_sql, jobs
from firmfold.sources.calls import make_answer_fetcher, fetch_responses
from firmfold.sources.journal import Recording, send_requests
from firmfold.sources.tables import SCHEMAS
from tests.support import (
    NOON,
    SPECS,
    make_answer,
    get_data_dir,
    frame,
    collect_sorted_rows,
    read_table_rows,
)


def with_call_logging(log_path: Path, client):
    """Wrap a client to log the timestamp, provider and last line of the request before each call."""

    def logging_client(provider, request):
        with log_path.open("a") as file:
            file.write(f"{time.time()}\t{provider}\t{request.splitlines()[-1]}\n")
        return client(provider, request)

    return logging_client


def read_call_log(log_path: Path) -> list[tuple[float, str, str]]:
    lines = (
        (line.split("\t", 2) for line in log_path.read_text().splitlines())
        if log_path.exists()
        else ()
    )
    return sorted(
        (float(timestamp), provider, request) for timestamp, provider, request in lines
    )


def make_requests_df(spark, count: int, providers: str = "'vexlo'"):
    return spark.range(count).selectExpr(
        "id", f"explode(array({providers})) AS provider", "string(id) AS request"
    )


def test_rerun_after_mid_batch_crash_sends_only_unanswered_requests(
    spark, tmp_path, output
):
    def crashing_client(provider, request):
        if request == "21":
            while len(list(Path(output).glob("*/*.parquet"))) < 5:
                time.sleep(0.05)
            os._exit(1)
        if request == "2":
            raise ConnectionError("down")
        return None if request == "3" else f"first {request}"

    requests_df = make_requests_df(spark, 30)
    limits = {"tasks": 3, "threads": 1, "calls_per_task": 4}
    with pytest.raises(Exception, match="exited unexpectedly"):
        send_requests(requests_df, crashing_client, output, **limits)
    responses_df = send_requests(
        requests_df,
        with_call_logging(tmp_path / "second", lambda _, request: f"second {request}"),
        output,
        **limits,
    )
    sent_ids = [2, *range(20, 30)]
    assert (
        sorted(int(request) for *_, request in read_call_log(tmp_path / "second"))
        == sent_ids
    )
    expected = [
        (
            n,
            f"second {n}" if n in sent_ids else None if n == 3 else f"first {n}",
            n not in sent_ids,
        )
        for n in range(30)
    ]
    assert collect_sorted_rows(responses_df, "id", "body", "reused") == expected

    rerun_df = send_requests(
        requests_df.filter("id < 25"),
        with_call_logging(tmp_path / "third", crashing_client),
        output,
        **limits,
    )
    assert collect_sorted_rows(rerun_df.drop("reused")) == collect_sorted_rows(
        responses_df.filter("id < 25").drop("reused")
    )
    assert not read_call_log(tmp_path / "third")


def test_client_can_abort_run_without_losing_responses(spark, tmp_path, output):
    def aborting_client(provider, request):
        if request == "5":
            raise SystemExit("out of budget")
        return "fine"

    requests_df = make_requests_df(spark, 24)
    limits = {"tasks": 2, "threads": 1, "calls_per_task": 8}
    with pytest.raises(CallsAbortedError):
        send_requests(requests_df, aborting_client, output, **limits)
    assert (
        send_requests(
            requests_df,
            with_call_logging(tmp_path / "second", lambda *_: "fine"),
            output,
            **limits,
        ).count()
        == 24
    )
    assert sorted(
        int(request) for *_, request in read_call_log(tmp_path / "second")
    ) == [5, 6, 7, *range(16, 24)]


def test_provider_rate_limits_apply_across_tasks_and_batches(spark, tmp_path):
    rate_limits = {"vexlo": 10, "morqa": 40}
    log_path = tmp_path / "asked"
    requests_df = make_requests_df(spark, 30, "'vexlo', 'morqa', 'dunik'")
    send_requests(
        requests_df,
        with_call_logging(log_path, lambda *_: "fine"),
        calls_per_second=rate_limits,
        tasks=3,
        calls_per_task=15,
    )
    for provider, rate in rate_limits.items():
        call_times = [
            timestamp
            for timestamp, logged_provider, _ in read_call_log(log_path)
            if logged_provider == provider
        ]
        # A thread may wake up late, so check the rate limit over a sliding window of calls.
        assert len(call_times) == 30 and all(
            later - earlier > 10 / rate
            for earlier, later in zip(call_times, call_times[14:])
        )
    unthrottled_times = [
        timestamp
        for timestamp, logged_provider, _ in read_call_log(log_path)
        if logged_provider == "dunik"
    ]
    assert (
        min(
            later - earlier
            for earlier, later in zip(unthrottled_times, unthrottled_times[4:])
        )
        < 4 / rate_limits["morqa"]
    )


def test_failed_calls_are_retried_with_exponential_backoff_or_retry_after(
    spark, tmp_path
):
    log_path = tmp_path / "asked"

    def client(provider, request):
        if provider == "morqa" and log_path.read_text().count("morqa") > 1:
            return "at last"
        error = ConnectionError("busy")
        error.retry_after = 0.7 if provider == "morqa" else None
        raise error

    requests_df = make_requests_df(spark, 1, "'vexlo', 'morqa'")
    responses_df = send_requests(
        requests_df,
        with_call_logging(log_path, client),
        attempts=3,
        backoff_seconds=0.2,
    )
    assert collect_sorted_rows(
        responses_df, "provider", "outcome", "body", "error"
    ) == [("morqa", "answered", "at last", None), ("vexlo", "error", None, "busy")]
    for provider, delays in {"vexlo": [0.2, 0.4], "morqa": [0.7]}.items():
        call_times = [
            timestamp
            for timestamp, logged_provider, _ in read_call_log(log_path)
            if logged_provider == provider
        ]
        assert all(
            b - a >= delay
            for (a, b), delay in zip(pairwise(call_times), delays, strict=True)
        )
    with pytest.raises(InputError):
        send_requests(make_requests_df(spark, 1), client, calls_per_second={"vexlo": 0})


def test_retry_after_delays_all_tasks_in_later_batches_for_that_provider_only(
    spark, tmp_path
):
    def client(provider, request):
        if (provider, request) == ("vexlo", "0"):
            error = ConnectionError("busy")
            error.retry_after = 6
            raise error

    log_path = tmp_path / "asked"
    requests_df = make_requests_df(spark, 4, "'vexlo', 'morqa'")
    send_requests(
        requests_df,
        with_call_logging(log_path, client),
        tasks=2,
        threads=1,
        calls_per_task=2,
    )
    start_times = {
        (provider, int(request)): timestamp
        for timestamp, provider, request in read_call_log(log_path)
    }
    assert (
        min(start_times["vexlo", 2], start_times["vexlo", 3])
        >= start_times["vexlo", 0] + 6
        > start_times["morqa", 3]
    )


def test_calls_depend_on_earlier_responses_and_are_reused_by_rerun_and_research_job(
    spark, specs, catalog, tmp_path
):
    markdown_table = "| ID | A/C | Parameter | Research Output / Data |\n| 1 | Atomic | p | Acme |\n| 2 | Atomic | p | 1999 |"
    responses = [
        (1, "Acme", "vexlo", NOON, "old", None),
        *[(2, "Acme", "vexlo", NOON, markdown_table, None)] * 2,
    ]
    responses.append((3, "Acme", "morqa", NOON, "partial", "timeout"))
    answers = [
        make_answer(7, 1, "round1", "older"),
        make_answer(8, 1, "round1", None),
        make_answer(9, 1, "consolidate", "Acme Ltd"),
    ]
    replay_client = Recording(
        frame(spark, "provider_responses", responses),
        frame(spark, "refill_answers", answers),
    )
    companies_df = frame(spark, "company_list", [(1, "Acme"), (2, None)])
    providers = "vexlo,morqa"
    journal_dir = f"{tmp_path}/j"
    with pytest.raises(InputError):
        run_provider_calls(
            frame(spark, "attribute_specs", SPECS * 2),
            companies_df,
            journal_dir,
            replay_client,
        )
    assert not Path(journal_dir).exists()

    for reused_count in (0, 1):
        folder = run_provider_calls(
            specs, companies_df, journal_dir, replay_client, providers
        )
        assert collect_sorted_rows(
            folder.table("calls"),
            "stage",
            "provider",
            "sr_no",
            "outcome",
            "recorded_id",
            "reply",
        ) == [
            ("collect", "vexlo", 10, "unanswered", None, None),
            ("consolidate", "vexlo", 1, "answered", 9, "Acme Ltd"),
            ("profile", "morqa", 0, "error", 3, None),
            ("profile", "vexlo", 0, "answered", 2, markdown_table),
            ("round1", "morqa", 1, "unanswered", None, None),
            ("round1", "morqa", 10, "unanswered", None, None),
            ("round1", "vexlo", 1, "answered", 8, None),
            ("round1", "vexlo", 10, "unanswered", None, None),
        ]
        assert folder.report["calls"]["round1"] == {
            "vexlo": {"sent": 2 - reused_count, "reused": reused_count},
            "morqa": {"sent": 2, "reused": 0},
        }

    failing_client = with_call_logging(tmp_path / "asked", lambda *_: 1 / 0)
    entries_path = journal_entries_path(journal_dir)
    responses_df = fetch_responses(
        failing_client, companies_df, catalog, providers, entries_path
    )
    answer_fetcher = make_answer_fetcher(failing_client, catalog, journal=entries_path)
    result = research(
        specs,
        companies_df,
        responses_df,
        answer_fetcher,
        str(tmp_path / "run"),
        providers=providers,
    )
    assert collect_sorted_rows(read_profile_rows(result), "sr_no", "value") == [
        (1, "Acme Ltd"),
        (2, "1999"),
        (10, "Not Found"),
    ]
    assert Counter(
        provider for _, provider, _ in read_call_log(tmp_path / "asked")
    ) == {"morqa": 3, "vexlo": 2}


def test_full_run_calls_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    calls = jobs.provider_call_journal(spark, data_dir).collect()
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = Counter(connection.sql(expected_sql("provider_calls")).fetchall())
    assert Counter((*call[:4], *call[5:]) for call in calls) == expected
    labels = {
        int(row["sr_no"]): row["parameter"]
        for row in read_table_rows(data_dir, "attribute_specs")
    }
    for call in calls:
        requested_ids = [call.sr_no] if call.sr_no else labels
        assert all(
            str(text) in call.request
            for text in (
                call.company_name,
                *requested_ids,
                *map(labels.get, requested_ids),
            )
        )
