"""Upstream recipe service: one HTTP GET per scheduled call, made on the executors.

``fetch_api`` maps over a table of calls with ``mapInPandas``; every partition opens one
HTTP session (a urllib opener) and records, per call, the status, body and error. A
failure never fails the task: it becomes a row with a null status and the error text.
Retries follow the usual policy: up to ``retries`` more attempts on connection errors
and on statuses 429, 500, 502, 503 and 504, sleeping ``backoff * 2**(n-1)`` seconds
before the n-th retry after the first; the calls of a batch that failed share that wait. Credentials never reach logs or the error
column: every occurrence of the key is masked.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame

RETRY_STATUSES = (429, 500, 502, 503, 504)
# Open calls per task.
CALLS_AT_ONCE = 16
RESULT_SCHEMA = "run_id long, fetched_at timestamp, status int, body string, error string"

# (url, timeout seconds) -> (status, body text); raises on connection errors.
Transport = Callable[[str, float], tuple]


def urllib_transport(url: str, timeout: float) -> tuple:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def call_url(base_url: str, n_requested, tags, api_key: str | None) -> str:
    params = {"number": int(n_requested) if n_requested is not None else 10}
    if tags:
        params["tags"] = tags
    if api_key:
        params["apiKey"] = api_key
    return f"{base_url}?{urllib.parse.urlencode(params)}"


def mask(text: str | None, secret: str | None) -> str | None:
    if text is None or not secret:
        return text
    # As it is, and in the forms that it can take in a URL.
    for form in (secret, urllib.parse.quote_plus(secret), urllib.parse.quote(secret), urllib.parse.quote(secret, safe="")):
        text = text.replace(form, "***")
    return text


def _attempt(transport: Transport, url: str, timeout: float) -> tuple:
    """((time, status, body, error), whether to try again) of one attempt."""
    try:
        status, body = transport(url, timeout)
        error = None if 200 <= status < 300 else f"HTTP {status}"
        return (pd.Timestamp.now(tz="UTC"), status, body, error), status in RETRY_STATUSES
    except Exception as e:
        return (pd.Timestamp.now(tz="UTC"), None, None, f"{type(e).__name__}: {e}"), True


def fetch_all(transport: Transport, urls: list[str], timeout: float, retries: int, backoff: float, sleep=time.sleep) -> list[tuple]:
    """(time, status, body, error) of each call, after retries. Calls that failed wait together, not one after the other."""
    results, failed = [None] * len(urls), list(range(len(urls)))
    with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
        for attempt in range(retries + 1):
            if attempt > 1:
                sleep(backoff * 2 ** (attempt - 1))
            outcomes = list(pool.map(lambda i: _attempt(transport, urls[i], timeout), failed))
            for i, (result, _) in zip(failed, outcomes):
                results[i] = result
            failed = [i for i, (_, again) in zip(failed, outcomes) if again]
            if not failed:
                break
    return results


def fetch_one(transport: Transport, url: str, timeout: float, retries: int, backoff: float,
              sleep=time.sleep) -> tuple:
    """(status, body, error) for one call, after retries."""
    return fetch_all(transport, [url], timeout, retries, backoff, sleep)[0][1:]


def fetch_api(calls: DataFrame, base_url: str, api_key: str | None = None, transport: Transport | None = None,
              timeout: float = 10.0, retries: int = 3, backoff: float = 1.0) -> DataFrame:
    """run_id, fetched_at, status, body, error: one row per call of ``calls`` (run_id, n_requested, tags)."""
    send = transport or urllib_transport

    def fetch_partition(batches):
        for pdf in batches:
            urls = [call_url(base_url, n, tags if isinstance(tags, str) else None, api_key)
                    for n, tags in zip(pdf["n_requested"], pdf["tags"])]
            rows = [(int(run_id), at, status, mask(body, api_key), mask(error, api_key)) for run_id, (at, status, body, error)
                    in zip(pdf["run_id"], fetch_all(send, urls, timeout, retries, backoff))]
            yield pd.DataFrame(rows, columns=["run_id", "fetched_at", "status", "body", "error"]).astype(
                {"status": "Int32"})

    return calls.select("run_id", "n_requested", "tags").mapInPandas(fetch_partition, RESULT_SCHEMA)
