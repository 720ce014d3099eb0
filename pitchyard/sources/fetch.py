"""The rate-limited feed fetcher, run on executors.

Policy: at most ``max_attempts`` attempts per request.  An HTTP 429 answer
at attempt ``n`` waits ``base_delay * 2**n`` seconds and tries again; after
the last consecutive 429 the request fails as rate limited.  Any other
answer ends the request: 200 succeeds, anything else fails at once.

The transport (``path, attempt -> (status, body)``) and the sleep function
are parameters, so tests replay scripted answers and never touch a network.
Fetching runs in ``mapInPandas`` over a manifest repartitioned to a small
number of partitions, which caps concurrent requests against the shared rate
limit.  Payloads must be landed before anything reads them: every action on
a lazy fetch would call the API again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

MAX_ATTEMPTS = 5
BASE_DELAY = 2

Transport = Callable[[str, int], "tuple[int | None, str | None]"]

FETCH_SCHEMA = (
    "run_ts TIMESTAMP, path STRING, attempts INT, final_status INT, outcome STRING, "
    "wait_seconds BIGINT, body STRING"
)


@dataclass(frozen=True)
class FetchResult:
    attempts: int
    final_status: int | None
    outcome: str
    wait_seconds: int
    body: str | None


def fetch_with_retry(
    path: str,
    transport: Transport,
    sleep: Callable[[float], None] = time.sleep,
    max_attempts: int = MAX_ATTEMPTS,
    base_delay: int = BASE_DELAY,
) -> FetchResult:
    """Fetch one path under the retry policy.

    ``transport`` returns ``(None, None)`` when it has no answer for an
    attempt (a replayed script that ended); the outcome is then
    ``incomplete``.
    """
    waited = 0
    last_status: int | None = None
    for attempt in range(max_attempts):
        status, body = transport(path, attempt)
        if status is None:
            return FetchResult(attempt, last_status, "incomplete", waited, None)
        last_status = status
        if status == 429:
            delay = base_delay * 2**attempt
            sleep(delay)
            waited += delay
            continue
        if status == 200:
            return FetchResult(attempt + 1, status, "ok", waited, body)
        return FetchResult(attempt + 1, status, "error", waited, None)
    return FetchResult(max_attempts, last_status, "rate_limited", waited, None)


def http_transport(base_url: str, headers: dict[str, str] | None = None, timeout: float = 60) -> Transport:
    """A transport that asks ``base_url`` and sends ``headers``, such as the authorization the source asks for."""

    def get(path: str, attempt: int) -> tuple[int, str | None]:
        request = urllib.request.Request(base_url.rstrip("/") + path, headers=headers or {})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as refused:
            return refused.code, None

    return get


def fetch_partitions(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    sleep: Callable[[float], None] = time.sleep,
    concurrency: int = 1,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Fetch every (run_ts, path) request on executors.

    ``transport_factory`` builds the transport inside each task (clients and
    credentials are not serialized with the plan).  ``concurrency`` is the
    number of partitions, hence of requests in flight.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for run_ts, path in zip(batch["run_ts"], batch["path"]):
                r = fetch_with_retry(path, transport, sleep, max_attempts)
                out.append((run_ts, path, r.attempts, r.final_status, r.outcome, r.wait_seconds, r.body))
            yield pd.DataFrame(
                out, columns=["run_ts", "path", "attempts", "final_status", "outcome", "wait_seconds", "body"]
            ).astype({"attempts": "int32", "final_status": "Int32", "wait_seconds": "int64"})

    return requests.select("run_ts", "path").repartition(concurrency).mapInPandas(run, FETCH_SCHEMA)
