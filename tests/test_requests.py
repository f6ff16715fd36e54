"""Tests for per-host rate limiting and retries in crawls, using fake responses and no network."""

import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from threading import Event

import pytest
from pyspark.errors import PythonException

from notecast import schemas
from notecast.kernels import lanes
from notecast.kernels.download import Response
from notecast.plans.crawl import run_crawl
from notecast.sources.requests import Manners
from notecast.sources.web import fetch_pages, request_pages
from tests.support.compare import assert_same_rows

NO_DELAY_POLICY = Manners(pause=0, backoff=0)


def make_fake_transport(seconds: float = 0, journal=None, broken: str | None = None):
    """Return a fake transport that reads each attempt's outcome from the URL's query string.

    For example, ``http://a/1?503,timeout`` returns a 503, then times out, then succeeds with
    the URL as the response body.
    """

    def transport(request) -> Response:
        if journal:
            with journal.open("a") as log_file:
                log_file.write(f"{request.url} {request.attempt}\n")
        if f"{request.url} {request.attempt}" == broken:
            raise RuntimeError("the executor is lost")
        time.sleep(seconds)
        match request.url.partition("?")[2].split(",")[request.attempt - 1 :]:
            case [] | [""]:
                return Response(None, request.url, len(request.url), None, 200)
            case ["rest", *_]:
                return Response("http_429", http_status=429, retry_after=3600)
            case ["moved", *_]:
                redirect_url = f"http://new/{request.url.removeprefix('http://')}"
                return Response("http_301", http_status=301, location=redirect_url)
            case [status, *_] if status.isdigit():
                return Response(f"http_{status}", http_status=int(status))
            case [error, *_]:
                return Response(error)

    return transport


@pytest.fixture
def listed(spark):
    def make_sources(urls: list[str]):
        return spark.createDataFrame(
            [(n, "a", url) for n, url in enumerate(urls)], schemas.SOURCES
        )

    return make_sources


def waits(log: list, column: str) -> list[tuple]:
    """Group requests by ``column`` and pair each with the delay until the next in its group."""
    groups = defaultdict(list)
    for request in sorted(log, key=lambda request: request.started_at):
        groups[request[column]].append(request)
    return [
        (a, b.started_at - a.ended_at)
        for group in groups.values()
        for a, b in pairwise(group)
    ]


def test_lanes_preserve_order_per_key_with_bounded_backlog(monkeypatch):
    monkeypatch.setattr(lanes, "BACKLOG", 20)
    jobs = [("hot" if n % 2 else n % 7, n) for n in range(300)]
    consumed = []
    completed = []
    for result in lanes.run_in_lanes(
        ((consumed.append(job) or job[0], job) for job in jobs), tuple, 4
    ):
        assert len(consumed) - len(completed) <= 20
        completed.append(result)
    assert sorted(completed, key=lambda job: str(job[0])) == sorted(
        jobs, key=lambda job: str(job[0])
    )


def test_slow_lane_does_not_block_other_lanes():
    last_job_done = Event()
    slow_job = ("slow", lambda: last_job_done.wait(20))
    last_job = ("last", last_job_done.set)
    jobs = [slow_job, slow_job, *((lane, list) for lane in range(100)), last_job]
    assert list(lanes.run_in_lanes(jobs, lambda job: job(), 3)).count(True) == 2


def test_only_transient_failures_are_retried(listed):
    outcomes = {
        "": ["fetched"],
        "timeout,429,500": ["retried"] * 3 + ["fetched"],
        "599,503,503,503,503": ["retried"] * 3 + ["gave_up"],
        "503,404": ["retried", "failed"],
        **dict.fromkeys(["403", "600", "unreachable"], ["failed"]),
    }
    log = request_pages(
        listed([f"http://a/?{key}" for key in outcomes]),
        NO_DELAY_POLICY,
        make_fake_transport(),
    )
    expected = [
        (f"http://a/?{k}", *attempt)
        for k, v in outcomes.items()
        for attempt in enumerate(v, 1)
    ]
    assert_same_rows(log.select("url", "attempt", "outcome"), expected)


def test_hosts_are_rate_limited_and_crawled_concurrently(listed):
    urls = [f"http://{'Hot' if n % 2 else 'hot'}/{n}" for n in range(20)]
    urls += [f"https://h{n % 10}/{n}?{'503,' * (n % 4)}" for n in range(40)]
    policy = Manners(pause=0.03, backoff=0.4, tasks=2, wave_urls=8)
    log = request_pages(listed(urls), policy, make_fake_transport(0.02)).collect()

    assert sorted(
        request.url for request in log if request.outcome == "fetched"
    ) == sorted(urls)
    assert min(wait for _, wait in waits(log, "host")) >= timedelta(seconds=0.03)
    for request, wait in waits(log, "url"):
        assert wait >= timedelta(seconds=0.4 * 2 ** (request.attempt - 1))
    peak_concurrency = max(
        sum(b.started_at <= a.started_at < b.ended_at for b in log) for a in log
    )
    assert peak_concurrency > policy.tasks


def test_retry_after_is_respected_up_to_max_delay(listed):
    policy = Manners(pause=0, backoff=0, longest_pause=0.5)
    urls = [f"http://a/{n}?rest" for n in range(3)]
    log = request_pages(listed(urls), policy, make_fake_transport()).collect()
    delays = [
        wait for request, wait in waits(log, "host") if request.http_status == 429
    ]
    assert len(delays) == 3 and timedelta(seconds=0.5) <= min(delays) < timedelta(
        seconds=5
    )


def test_redirects_are_rate_limited_by_target_host_and_do_not_consume_retries(listed):
    outcomes = {
        f"http://h{n}/?moved,503": ["redirected", "retried", "fetched"]
        for n in range(4)
    }
    outcomes["http://loop/?moved,moved,moved"] = ["redirected", "redirected", "failed"]
    policy = Manners(pause=0.02, backoff=0, attempts=2, redirects=2)
    log = request_pages(listed(list(outcomes)), policy, make_fake_transport()).collect()
    expected = [
        (url, *step) for url, steps in outcomes.items() for step in enumerate(steps, 1)
    ]
    assert_same_rows(
        [(request.url, request.attempt, request.outcome) for request in log], expected
    )
    assert all((request.host == "new") == (request.attempt > 1) for request in log)
    assert min(wait for _, wait in waits(log, "host")) >= timedelta(seconds=0.02)


def test_host_with_many_urls_is_split_across_batches(listed, tmp_path):
    urls = [f"http://hot/{n}" for n in range(300)] + [f"http://h{n}" for n in range(20)]
    policy = Manners(pause=0, wave_urls=100)
    log = request_pages(listed(urls), policy, make_fake_transport(), str(tmp_path))
    rows_per_file = log.groupBy("_metadata.file_path").count().collect()
    assert (
        sum(n for _, n in rows_per_file) == 320
        and max(n for _, n in rows_per_file) < 150
    )


def test_resumed_crawl_reruns_only_incomplete_batch(listed, warehouse, tmp_path):
    sources_df = listed(["http://a", "http://b?503,503"])
    log_path = tmp_path / "journal"

    def crawl(**transport_kwargs):
        transport = make_fake_transport(journal=log_path, **transport_kwargs)
        return run_crawl(
            sources_df, warehouse, NO_DELAY_POLICY, transport, str(tmp_path / "state")
        )

    with pytest.raises(PythonException):
        crawl(broken="http://b?503,503 2")
    assert not warehouse.is_whole("pages")
    for _ in range(2):
        assert crawl()["requests"].count() == 4
    request_counts = Counter(log_path.read_text().splitlines())
    assert request_counts.pop("http://b?503,503 2") == 2 and list(
        request_counts.values()
    ) == [1, 1, 1]


def test_urls_are_deduplicated_and_each_source_gets_a_page_row(listed, warehouse):
    urls = [" http://a/?503\n", "http://a/?503", "http://A/?404", "no host"]
    outputs = run_crawl(listed(urls), warehouse, NO_DELAY_POLICY, make_fake_transport())
    bodies = [urls[1], urls[1], None, "no host"]
    expected = [
        (n, "a", url.strip(), body) for n, (url, body) in enumerate(zip(urls, bodies))
    ]
    assert_same_rows(outputs["pages"].select(*schemas.PAGES.names), expected)
    hosts_df = outputs["hosts"].drop("first_at", "last_at")
    assert_same_rows(hosts_df, [("a", 3, 1, 1, 0, 0, 1, 13), ("", 1, 1, 0, 0, 0, 0, 7)])


def test_empty_source_list_returns_no_pages(listed):
    assert (
        fetch_pages(listed([]), NO_DELAY_POLICY, make_fake_transport()).collect() == []
    )


@pytest.mark.parametrize("setting", [{"pause": -1}, {"timeout": 0}, {"attempts": 0}])
def test_crawl_policy_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Manners(**setting)
