"""Tests for provider calls and link probes. Clients, responses and pages are fakes, so no network is used."""

import time
from collections import Counter

from pyspark import TaskContext

from firmfold import OutputFolder
from firmfold.operators.refill import worklist
from firmfold.plans.consolidate import consolidate, read_profile_rows
from firmfold.plans.links import audit_links
from firmfold.plans.refill import run_refills
from firmfold.plans.research import research
from firmfold.sources import calls
from firmfold.sources.journal import send_requests
from firmfold.sources.probes import probe_urls
from firmfold.sources.replies import parse_markdown_rows
from tests.support import (
    NOON,
    make_candidate,
    frame,
    collect_sorted_rows,
    make_sheet_df,
)


def test_sends_one_request_per_company_and_provider_and_records_failures(
    spark, catalog
):
    def client(provider, request):
        if provider == "morqa":
            raise TimeoutError()
        return f"| ID | Source |\n| {request.splitlines()[-1].split()[0]} | {request.splitlines()[0]} |"

    companies_df = frame(spark, "company_list", [(1, "Acme"), (2, "Acme"), (3, None)])
    responses_df = send_requests(
        calls.build_profile_requests(companies_df, catalog, "Vexlo, morqa"),
        client,
        calls_per_task=1,
    )
    assert collect_sorted_rows(responses_df, "company_name", "provider", "error") == [
        ("Acme", "morqa", "TimeoutError"),
        ("Acme", "vexlo", None),
    ]
    assert collect_sorted_rows(parse_markdown_rows(responses_df), "id", "source") == [
        ("10", "Profile this company: Acme")
    ]


def test_refill_request_includes_attribute_and_issues(spark, catalog):
    candidates_df = frame(
        spark,
        "candidate_rows",
        [make_candidate(1, "1", "Acme"), make_candidate(2, "10", "Peru")],
    )
    requests_df = calls.build_refill_requests(worklist(candidates_df, catalog), catalog)
    [response] = send_requests(requests_df, lambda _, request: request).collect()
    assert response.sr_no == 2
    assert {
        "Company: Acme",
        "Minimum: 4",
        "Issues with your last answer: missing row",
    } <= set(response.body.splitlines())
    assert "Maximum" not in response.body


def test_live_run_requests_only_failing_attributes_at_each_stage(
    spark, specs, catalog, tmp_path, output
):
    request_log = tmp_path / "asked"

    def client(provider, request):
        if request.startswith("Profile"):
            year_row = "| 2 | Atomic | Year | 1999 |" if provider == "vexlo" else ""
            return f"| ID | A/C | Parameter | Research Output / Data |\n| 1 | Atomic | Name | Acme |\n{year_row}"
        attribute = request.partition("Attribute: ")[2].splitlines()[0]
        with request_log.open("a") as file:
            file.write(f"{provider} {attribute}\n")
        if attribute == "Countries" and "field cannot be empty" not in request:
            raise TimeoutError()
        return "Peru" if attribute == "Countries" else "c. 1999"

    companies_df = frame(spark, "company_list", [(1, "Acme")])
    providers = ["vexlo", "morqa"]
    responses_df = calls.fetch_responses(client, companies_df, catalog, providers)
    folder = research(
        specs,
        companies_df,
        responses_df,
        calls.make_answer_fetcher(client, catalog),
        output,
        providers=providers,
    )
    actual = collect_sorted_rows(
        read_profile_rows(folder), "sr_no", "value", "repaired"
    )
    assert actual == [(1, "Acme", False), (2, "c. 1999", False), (10, "Peru", True)]
    assert Counter(request_log.read_text().splitlines()) == {
        "morqa Incorporation_Year": 1,
        "morqa Countries": 2,
        "vexlo Countries": 3,
    }


def test_live_refills_and_reviews_of_stored_candidates(spark, specs, catalog, tmp_path):
    id_value_pairs = [("1", "Acme"), ("2", "1999"), ("1", "Acme Limited")]
    candidates_df = frame(
        spark,
        "candidate_rows",
        [make_candidate(i, *pair) for i, pair in enumerate(id_value_pairs)],
    )
    refill_folder = run_refills(
        candidates_df,
        calls.make_answer_fetcher(lambda *_: "asked", catalog),
        catalog,
        str(tmp_path / "refilled"),
    )
    assert collect_sorted_rows(refill_folder.table("rows"), "sr_no", "value") == [
        (1, "asked"),
        (2, "1999"),
        (10, "asked"),
    ]

    complete_df = candidates_df.union(
        frame(spark, "candidate_rows", [make_candidate(9, "10", "Peru")])
    )
    reviews_df = calls.fetch_reviews(
        lambda _, request: request.splitlines()[-1], complete_df, "vexlo"
    )
    review_folder = consolidate(
        specs,
        complete_df,
        str(tmp_path / "reviewed"),
        reviews=reviews_df,
        method="llm",
        exports=[],
    )
    assert collect_sorted_rows(
        read_profile_rows(review_folder).filter("sr_no = 1"), "value", "method"
    ) == [("Acme", "llm")]


def test_probe_urls_deduplicates_urls_and_skips_non_http_schemes(spark, tmp_path):
    fetch_log = tmp_path / "fetched"

    def fetch(url):
        with fetch_log.open("a") as file:
            file.write(url + "\n")
        return 200, url + "/home", "text/html", "hello", None

    urls_df = frame(
        spark,
        "url string",
        [("https://a.example",), ("https://a.example",), ("file:///x",), (None,)],
    )
    probes = collect_sorted_rows(
        probe_urls(urls_df, fetch, calls_per_task=1), "url", "status", "error"
    )
    assert probes == [
        ("file:///x", None, "invalid-scheme"),
        ("https://a.example", 200, None),
    ]
    assert fetch_log.read_text() == "https://a.example\n"


def test_calls_have_increasing_ids_individual_timestamps_and_bounded_task_size(spark):
    def client(provider, request):
        time.sleep(0.002)
        return str(TaskContext.get().taskAttemptId())

    requests_df = spark.range(60).selectExpr(
        "id", "'vexlo' AS provider", "'the same' AS request"
    )
    first_run, second_run = (
        send_requests(requests_df, client, calls_per_task=3, threads=1).collect()
        for _ in range(2)
    )
    assert max(row.call_id for row in first_run) < min(
        row.call_id for row in second_run
    )
    assert (
        len({row.call_id for row in first_run})
        == len({(row.body, row.received_at) for row in first_run})
        == 60
    )
    assert set(Counter(row.body for row in first_run).values()) == {3}


def test_failed_refill_calls_are_recorded_and_leave_rows_unchanged(
    spark, catalog, tmp_path, output
):
    def client(provider, request):
        raise ConnectionError("down")

    answer_fetcher = calls.make_answer_fetcher(
        client, catalog, record=str(tmp_path / "calls")
    )
    refill_folder = run_refills(
        frame(spark, "candidate_rows", [make_candidate(1, "1", "Acme")]),
        answer_fetcher,
        catalog,
        output,
    )
    assert collect_sorted_rows(refill_folder.table("rows"), "value") == [("Acme",)]
    calls_folder = OutputFolder(spark, str(tmp_path / "calls"))
    assert collect_sorted_rows(
        calls_folder.table("refill_calls"), "sr_no", "error"
    ) == [("10", "down"), ("2", "down")]
    assert calls_folder.report == {"failed_calls": 2}


def test_link_audit_fetches_only_new_urls_and_none_on_rerun(spark, tmp_path, output):
    fetch_log = tmp_path / "fetched"

    def fetch(url):
        with fetch_log.open("a") as file:
            file.write(url + "\n")
        return (
            (200, url + "#", "text/html", "Login", None)
            if url.endswith(("/", "rss"))
            else (404, url, None, "", "http")
        )

    records = [
        {
            "website_url": "https://a.example/",
            "logo_url": "https://old.example",
            "registry_url": "none.example",
        },
        {},
    ]
    history_df = frame(
        spark,
        "url_probes",
        [
            {
                "probe_id": 2**62,
                "url": "https://old.example",
                "probed_at": NOON,
                "error": "network",
            }
        ],
    )
    for expected_fetched in (1, 0):
        folder = audit_links(
            make_sheet_df(spark, records),
            str(tmp_path / "store"),
            output,
            fetch,
            history_df,
        )
        assert collect_sorted_rows(folder.table("link_health")) == [
            (1, 1, 3, expected_fetched, 1, 1, 1, 1, ["logo_url", "registry_url"], True),
            (2, 2, 0, 0, 0, 0, 0, 0, [], False),
        ]
    assert sorted(fetch_log.read_text().split()) == [
        "https://a.example/",
        "https://a.example/feed",
        "https://a.example/rss",
    ]
    probes_df = OutputFolder(spark, str(tmp_path / "store")).table("probes")
    assert collect_sorted_rows(probes_df, "probe_id", "status") == [
        (2**62 + 1, 200),
        (2**62 + 2, 404),
        (2**62 + 3, 200),
    ]
