"""Distributed URL crawling with per-host rate limiting.

URLs are partitioned by host and processed in per-host queues (*lanes*): one request at a time, with
a delay after each. A task runs many lanes concurrently. The crawl proceeds in batches (*waves*),
each checkpointed before the next begins. A batch contains a bounded number of URLs per host, plus
the retries and redirects from the previous batch. As a result, retries never block a lane, task
size does not grow with a host's URL count, and little has to be refetched after executor loss.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from notecast.functions.text import url_host
from notecast.kernels.download import Response
from notecast.kernels.groups import batch_by_size
from notecast.kernels.lanes import run_in_lanes
from notecast.schemas import INT, LONG, STRING, TIMESTAMP, struct
from notecast.session import estimate_partition_count
from notecast.sources.files import CommitLog, new_intermediate_path, materialize

# ``url`` is the original URL; ``address`` and ``host`` are the current target after any redirects.
REQUEST = struct(url=STRING, attempt=INT, redirects=INT, address=STRING, host=STRING)
RESPONSE = struct(error=STRING, html=STRING, n_bytes=LONG, sha256=STRING)
REQUEST_RESPONSE = struct(
    REQUEST,
    RESPONSE,
    http_status=INT,
    location=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)
REQUEST_LOG = struct(REQUEST_RESPONSE, outcome=STRING)
# Responses are flushed to Spark when either limit is reached, which bounds a task's memory.
ROWS_PER_GROUP = 256
CHARS_PER_GROUP = 2 << 20
# A few thousand URLs per task, so that a failed task has little to refetch.
LIST_BYTES_PER_TASK = 128 << 10


@dataclass(frozen=True)
class Manners:
    """Rate limit, retry and concurrency settings for a crawl. Durations are in seconds.

    ``pause`` is the delay between requests to a host; Retry-After can extend it up to
    ``longest_pause``. Each URL gets up to ``attempts`` requests, plus up to ``redirects``
    redirects. Retries use exponential backoff, starting at ``backoff`` and doubling each time.
    Each of ``tasks`` tasks (by default at least one per core) handles up to ``lanes`` hosts
    concurrently. A batch contains about ``wave_urls`` URLs per input host.
    """

    pause: float = 1.0
    longest_pause: float = 120.0
    attempts: int = 4
    redirects: int = 10
    backoff: float = 10.0
    timeout: float = 30.0
    lanes: int = 16
    tasks: int | None = None
    wave_urls: int = 2000

    def __post_init__(self):
        if min(self.pause, self.longest_pause, self.backoff) < 0 or self.timeout <= 0:
            raise ValueError("waits must not be negative, and timeout must be positive")
        if min(self.attempts, self.lanes, self.wave_urls) < 1:
            raise ValueError("attempts, lanes and wave_urls must be at least 1")

    def pause_after(self, response: Response) -> float:
        """Return the per-host delay after ``response``. Invalid URLs reach no host, so need none."""
        retry_after = min(response.retry_after or 0, self.longest_pause)
        return 0 if response.error == "bad_url" else max(self.pause, retry_after)


class Request(NamedTuple):
    """A single request for a URL. ``attempt`` starts at 1, and ``seconds`` is the timeout."""

    url: str | None
    attempt: int
    seconds: float


# A transport runs in multiple threads on the executors and returns errors instead of raising them.
Transport = Callable[[Request], Response]


def _classify_outcome(policy: Manners) -> Column:
    status = col("http_status")
    is_retryable = (
        (col("error") == "timeout") | (status == 429) | status.between(500, 599)
    )
    return (
        when(col("html").isNotNull(), "fetched")
        .when(
            isnotnull("location") & (col("redirects") < policy.redirects), "redirected"
        )
        .when(
            is_retryable & (col("attempt") - col("redirects") < policy.attempts),
            "retried",
        )
        .when(is_retryable, "gave_up")
        .otherwise("failed")
    )


def _needs_follow_up() -> Column:
    return col("outcome").isin("retried", "redirected")


def _build_follow_up_requests(log_df: DataFrame) -> DataFrame:
    """Build the next request for each URL with a pending retry or redirect."""
    address = coalesce("location", "address")
    redirects = col("redirects") + isnotnull("location").cast("int")
    request_cols = "url", col("attempt") + 1, redirects, address, url_host(address)
    return log_df.where(_needs_follow_up()).select(*request_cols).toDF(*REQUEST.names)


def _send_requests(
    requests_df: DataFrame, transport: Transport, policy: Manners
) -> DataFrame:
    """Build the ``REQUEST_LOG`` for one batch. Requests are sent when the result is evaluated."""

    def fetch(row: dict) -> dict:
        started_at = time.time_ns() // 1000
        response = transport(Request(row["address"], row["attempt"], policy.timeout))
        timestamps = {"started_at": started_at, "ended_at": time.time_ns() // 1000}
        # Hold the lane while sleeping, so that the delay also applies between batches.
        time.sleep(policy.pause_after(response))
        return row | response._asdict() | timestamps

    def estimate_row_size(row: dict) -> int:
        return max(len(row["html"] or ""), CHARS_PER_GROUP // ROWS_PER_GROUP)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().attemptNumber():
            time.sleep(policy.pause)
        host_requests = (
            (row["host"], row) for batch in batches for row in batch.to_pylist()
        )
        responses = run_in_lanes(host_requests, fetch, policy.lanes)
        for group in batch_by_size(responses, estimate_row_size, CHARS_PER_GROUP):
            yield pa.RecordBatch.from_pylist(group, arrow_schema)

    arrow_schema = to_arrow_schema(REQUEST_RESPONSE)
    return (
        requests_df.repartition(
            policy.tasks or estimate_partition_count(requests_df, LIST_BYTES_PER_TASK),
            "host",
        )
        # Interleave the hosts so that all lanes get work from the start.
        .sortWithinPartitions(xxhash64("url"))
        .mapInArrow(fetch_partition, REQUEST_RESPONSE)
        .withColumn("outcome", _classify_outcome(policy))
    )


def _plan_request_batches(urls_df: DataFrame, urls_per_host: int) -> DataFrame:
    """Build the initial request for each distinct URL, with its batch number in ``wave``."""
    requests_df = (
        urls_df.select("url")
        .distinct()
        .select("url", lit(1), lit(0), "url", url_host("url"))
    )
    requests_df = requests_df.toDF(*REQUEST.names)
    batch_counts_df = requests_df.groupBy("host").agg(
        ceil(count("*") / urls_per_host).alias("waves")
    )
    joined_df = requests_df.join(
        materialize(batch_counts_df.where("waves > 1")), "host", "left"
    )
    batch_id = zeroifnull(pmod(F.hash("url"), "waves")).cast("int")
    return joined_df.select(*REQUEST.names, batch_id.alias("wave"))


def _write_with_stats(
    df: DataFrame, folder: str, metric: Column, *partition_by: str
) -> dict:
    """Write to a new subfolder; return its ``name`` and the maximum ``metric`` as ``greatest``."""
    name = uuid.uuid4().hex
    observation = Observation()
    df = df.observe(observation, F.max(metric).alias("greatest"))
    df.write.parquet(f"{folder}/{name}", partitionBy=list(partition_by))
    return {"name": name, **observation.get}


def crawl_urls(
    urls_df: DataFrame,
    transport: Transport,
    policy: Manners,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Fetch each distinct ``url``, with retries and redirects; return the stored ``REQUEST_LOG``.

    ``outcome`` is ``fetched`` if the response has a body. A timeout, HTTP 429 or 5xx is
    ``retried``, or ``gave_up`` on the last attempt. A followed redirect is ``redirected``, and
    anything else is ``failed``. Timestamps are in UTC.

    Batches are persisted in ``checkpoint_dir``, if given. Rerunning with the same directory resumes
    an interrupted crawl after its last committed batch, using the original URL list. Rerunning a
    completed crawl sends no requests.
    """
    spark = urls_df.sparkSession
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise ValueError(
            "turn spark.speculation off: a second copy of a task doubles its requests"
        )
    checkpoint_dir = checkpoint_dir or new_intermediate_path(spark)
    commit_log = CommitLog(spark, f"{checkpoint_dir}/_waves")
    if not commit_log.latest()[0]:
        planned_df = _plan_request_batches(urls_df, policy.wave_urls).hint(
            "rebalance", "wave"
        )
        commit_log.append(
            _write_with_stats(planned_df, checkpoint_dir, col("wave"), "wave")
        )
    plan, *batches = (
        commit_log.read(number + 1)[1] for number in range(commit_log.latest()[0])
    )

    def read_request_log(commits: list[dict]) -> DataFrame:
        return spark.read.schema(REQUEST_LOG).parquet(
            *(f"{checkpoint_dir}/{c['name']}" for c in commits)
        )

    planned_df = spark.read.schema(struct(REQUEST, wave=INT)).parquet(
        f"{checkpoint_dir}/{plan['name']}"
    )
    failure_count = expr("if(outcome = 'retried', attempt - redirects, 0)")
    while (
        len(batches) <= (plan["greatest"] or 0) or batches[-1]["greatest"] is not None
    ):
        pending_df = planned_df.where(col("wave") == len(batches)).drop("wave")
        if batches:
            pending_df = pending_df.union(
                _build_follow_up_requests(read_request_log(batches[-1:]))
            )
            if max_failures := batches[-1]["greatest"]:
                time.sleep(policy.backoff * 2 ** (max_failures - 1))
        log_df = _send_requests(pending_df, transport, policy)
        batches.append(
            _write_with_stats(
                log_df, checkpoint_dir, when(_needs_follow_up(), failure_count)
            )
        )
        commit_log.append(batches[-1])
    return read_request_log(batches)


def get_final_responses(log_df: DataFrame) -> DataFrame:
    """Return the final ``RESPONSE`` for each ``url`` in a request log."""
    return log_df.where(~_needs_follow_up()).select("url", *RESPONSE.names)


def summarize_by_host(log_df: DataFrame) -> DataFrame:
    """Aggregate a request log by host: request counts by outcome, total bytes and time range."""
    outcomes = "fetched", "retried", "redirected", "gave_up", "failed"
    return log_df.groupBy("host").agg(
        count("*").alias("requests"),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes),
        zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        F.min("started_at").alias("first_at"),
        F.max("ended_at").alias("last_at"),
    )
