"""Tests for URL probe concurrency and fetch limits. Hosts, pages and sockets are fake; no network access is needed."""

import io
import os
import socket
import time
from collections import Counter
from itertools import accumulate

import pytest
from firmfold.sources.probes import probe_urls
from tests.support import NOON, frame, collect_sorted_rows

HTTP_OK_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def make_redirect_response(url: str) -> bytes:
    return (
        f"HTTP/1.1 302 Found\r\nLocation: {url}\r\nContent-Length: 0\r\n\r\n".encode()
    )


class FakeSocket(io.RawIOBase):
    """Socket stub that returns a response in chunks, each after a delay."""

    def __init__(self, chunks: list[bytes], delay: float):
        self.pieces = list(chunks)
        self.delay = delay
        self.timeout = None

    def sendall(self, data): ...

    def setsockopt(self, *args): ...

    def close(self): ...

    def settimeout(self, seconds):
        self.timeout = seconds

    def makefile(self, *args, **kwargs):
        return self

    def readinto(self, buffer):
        time.sleep(min(self.delay, self.timeout))
        if self.delay > self.timeout:
            raise TimeoutError()
        chunk = self.pieces.pop(0)[: len(buffer)] if self.pieces else b""
        buffer[: len(chunk)] = chunk
        return len(chunk)


@pytest.fixture
def hosts(monkeypatch):
    """Stub out socket connections and return a mutable mapping of host to (response chunks, delay)."""
    responses_by_host = {}
    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "getaddrinfo", lambda *address, **_: [(address,)])
    monkeypatch.setattr(
        socket,
        "create_connection",
        lambda address, *_: FakeSocket(*responses_by_host[address[0]]),
    )
    return responses_by_host


def test_per_host_concurrency_limit_does_not_block_other_hosts(spark, tmp_path):
    log_path = tmp_path / "fetched"

    def fetch(url):
        start_time = time.time()
        time.sleep(0.05)
        with log_path.open("a") as file:
            file.write(f"{start_time} {time.time()} {url}\n")
        if url.endswith("/7"):
            raise RuntimeError("a fault in the fetcher")
        return 200, url, None, "", None

    host_variants = [
        "https://busy.example",
        "http://BUSY.example.:8080",
        "https://user@busy.example",
    ]
    urls = [f"{host_variants[n % 3]}/{n}" for n in range(60)] + [
        f"https://{n}.example" for n in range(40)
    ]
    probes_df = probe_urls(
        frame(spark, "url string", [(url,) for url in urls * 2]),
        fetch,
        calls_per_host=3,
        calls_per_task=8,
    )
    assert collect_sorted_rows(probes_df, "url", "error") == sorted(
        (url, "network" if url.endswith("/7") else None) for url in urls
    )

    calls = [line.split() for line in log_path.read_text().splitlines()]
    assert Counter(url for *_, url in calls) == Counter(urls)

    def get_peak_concurrency(is_busy_host: bool) -> int:
        matching_calls = [
            call for call in calls if ("busy" in call[2].lower()) == is_busy_host
        ]
        events = sorted(
            (float(call[is_end]), 1 - 2 * is_end)
            for call in matching_calls
            for is_end in (0, 1)
        )
        return max(accumulate(delta for _, delta in events))

    assert (
        get_peak_concurrency(is_busy_host=True)
        <= 3
        < get_peak_concurrency(is_busy_host=False)
    )


def test_replayed_body_is_truncated_like_fetched_body(spark):
    rows = [
        {
            "probe_id": 1,
            "url": "https://a.example",
            "probed_at": NOON,
            "body": "x" + "é" * 3000,
        }
    ]
    recorded_df = frame(spark, "url_probes", rows)
    assert collect_sorted_rows(probe_urls(recorded_df, recorded_df), "body") == [
        ("x" + "é" * 2047,)
    ]
