"""Fetch a table of requests over HTTP: the one operator that runs Python per row.

Each task builds one transport and walks its requests with bounded retries
and doubling waits: HTTP 429, 5xx, other error statuses and transport
failures are retried; a body that is not JSON is not. The outcome of every
request is a row (``body, status, attempts, error, fetched_at``), never an
exception, so one bad request cannot fail the job.

Fetching is a side effect under lazy evaluation: every action on the result
would fetch again. Callers write the result once (see
:func:`solarlake.plans.fetch.fetch_and_store`) and read it back. Task
retries make fetching at-least-once; the store keeps the first copy.
Concurrency against the upstream API is capped by the partition count.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_FIELDS = [
    T.StructField("body", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]

REQUESTS_PER_TASK = 50
MOST_IN_FLIGHT = 16
#: Response bodies that a task holds before it passes them on.
BODIES_HELD = 20


class Transport(Protocol):
    def get(self, request: Mapping[str, Any]) -> tuple[int, str]:
        """Send one request row (``url`` and JSON ``params`` at least); return status and body text."""


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 5
    initial_backoff_s: float = 1.0

    def waits(self) -> list[float]:
        """Seconds to wait before each attempt: none at first, then doubling."""
        return [0.0, *(self.initial_backoff_s * 2**k for k in range(self.max_attempts - 1))]


@dataclass(frozen=True)
class Answer:
    """What one attempt brought: a body, or the reason that there is none."""

    body: str | None = None
    status: int | None = None
    error: str | None = None
    worth_retrying: bool = False


class UrllibTransport:
    """Plain HTTPS GET with the request's parameters as the query string."""

    def __init__(self, timeout_s: float = 30.0) -> None:
        self.timeout_s = timeout_s

    def get(self, request: Mapping[str, Any]) -> tuple[int, str]:
        params = json.loads(request["params"] or "{}")
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        url = f"{request['url']}?{query}" if query else request["url"]
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")


def ask(transport: Transport, request: Mapping[str, Any]) -> Answer:
    """Send a request once and classify what comes back."""
    try:
        status, text = transport.get(request)
    except Exception as failure:
        return Answer(error=f"no response: {failure}", worth_retrying=True)
    if status >= 400:
        return Answer(status=status, error=f"HTTP {status}", worth_retrying=True)
    try:
        json.loads(text)
    except ValueError:
        return Answer(status=status, error="body is not JSON")
    return Answer(text, status)


def ask_patiently(
    transport: Transport, request: Mapping[str, Any], policy: RetryPolicy, sleep: Callable[[float], None]
) -> tuple[Answer, int]:
    """The last answer under the retry policy and the number of attempts made."""
    answer, attempts = Answer(), 0
    for wait in policy.waits():
        if attempts:
            sleep(wait)
        answer, attempts = ask(transport, request), attempts + 1
        if not answer.worth_retrying:
            break
    return answer, attempts


def _ship_by_value(*objects: object) -> None:
    """Pickle this module and the callers' transport code by value.

    Python workers then run the fetch loop without the package being
    installed on executors, and nothing has to be copied to them by hand.
    """
    modules = {__name__} | {getattr(o, "__module__", None) or "" for o in objects}
    for name in modules:
        module = sys.modules.get(name)
        if module is None or name in ("__main__", "builtins", "time") or name.startswith("pyspark"):
            continue
        cloudpickle.register_pickle_by_value(module)


def fetch_requests(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    policy: RetryPolicy = RetryPolicy(),
    partitions: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetch every request row; the result adds ``body, status, attempts, error, fetched_at``.

    ``transport_factory`` is called once per task (it must be picklable);
    ``partitions`` caps how many requests are in flight at once. Without it,
    there is a task for every ``REQUESTS_PER_TASK`` requests, up to
    ``MOST_IN_FLIGHT``.
    """
    _ship_by_value(transport_factory, sleep)
    out_schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
    if partitions is None:
        partitions = min(MOST_IN_FLIGHT, 1 + requests.count() // REQUESTS_PER_TASK)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            for first in range(0, len(batch), BODIES_HELD):
                out = batch.iloc[first : first + BODIES_HELD].copy()
                answers, attempts, times = [], [], []
                for request in out.to_dict("records"):
                    answer, n = ask_patiently(transport, request, policy, sleep)
                    answers.append(answer)
                    attempts.append(n)
                    times.append(datetime.now(timezone.utc))
                out["body"] = [a.body for a in answers]
                out["status"] = pd.array([a.status for a in answers], dtype="Int32")
                out["attempts"] = pd.array(attempts, dtype="Int32")
                out["error"] = [a.error for a in answers]
                out["fetched_at"] = pd.to_datetime(times, utc=True)
                yield out

    return requests.repartition(partitions).mapInPandas(run, out_schema)
