"""Paged HTTP API as a distributed source: pages fetched on executors in waves, landed before parsing.

One page request uses a per-request timeout, five attempts with
exponential waits bounded to [2 s, 30 s], and ``Retry-After`` honoured as given. A page whose attempts
all fail is landed with them; the run fails only if that page comes before the stop page. Requests for one wave of page numbers are spread over tasks
(``mapInPandas``); every attempt becomes one landed row, so parsing never calls the API again.
After each wave only the stop page (first empty, failed or unreadable page, one number) reaches
the driver to decide whether to fetch the next wave. The transport is injected: any picklable
factory returning ``(url, params, headers, timeout) -> (status, headers, body)``.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.transactions import page_stop_reason
from strata.session import cut_lineage, ship_library

RESPONSE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 5
    timeout_s: float = 10.0
    min_wait_s: float = 2.0
    max_wait_s: float = 30.0
    retry_statuses: tuple[int, ...] = field(default=(429, 500, 502, 503, 504))

    def wait(self, attempt: int, retry_after: str | None = None) -> float:
        if retry_after:
            try:
                return max(0.0, float(retry_after))
            except ValueError:
                pass
        return min(self.max_wait_s, max(self.min_wait_s, self.min_wait_s * 2 ** (attempt - 1)))


class PageFetchError(RuntimeError):
    """Every attempt for one page failed; carries the last status or exception, and the attempts."""

    def __init__(self, message: str, attempts: list | None = None):
        super().__init__(message)
        self.attempts = attempts or []


def fetch_page(transport, url: str, params: dict, headers: dict | None, policy: RetryPolicy,
               sleep: Callable[[float], None] = time.sleep) -> list[tuple[int, dt.datetime, int, str | None]]:
    """All attempts for one page as ``(attempt, fetched_at, status, body)``; raises if none succeeds."""
    attempts = []
    last: object = None
    for attempt in range(1, policy.attempts + 1):
        now = dt.datetime.now(dt.timezone.utc)
        try:
            status, resp_headers, body = transport(url, params, headers or {}, policy.timeout_s)
        except Exception as exc:
            last = exc
            attempts.append((attempt, now, 0, None))
            if attempt < policy.attempts:
                sleep(policy.wait(attempt))
            continue
        attempts.append((attempt, now, int(status), body))
        if status == 200:
            return attempts
        last = f"HTTP {status}"
        if status not in policy.retry_statuses:
            break
        if attempt < policy.attempts:
            sleep(policy.wait(attempt, (resp_headers or {}).get("Retry-After")))
    raise PageFetchError(f"{url} {params}: {last}", attempts)


def _fetcher(base_url: str, transport_factory, headers, policy: RetryPolicy):
    def run(batches):
        transport = transport_factory()
        for pdf in batches:
            rows = []
            for run_id, page_no in zip(pdf["run_id"], pdf["page_no"]):
                try:
                    attempts = fetch_page(transport, base_url, {"page": int(page_no), "run": run_id}, headers, policy)
                except PageFetchError as failed:
                    attempts = failed.attempts
                rows += [(run_id, int(page_no), *attempt) for attempt in attempts]
            yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
    return run


def stop_page(responses: DataFrame) -> int | None:
    """First page of a wave whose successful body is unreadable, not a success, or has no data."""
    ok = responses.where(F.col("http_status") == 200).withColumn("_reason", page_stop_reason(F.col("body")))
    row = ok.where(F.col("_reason").isNotNull()).agg(F.min("page_no").alias("p")).first()
    return None if row is None else row["p"]


def first_failed_page(responses: DataFrame) -> int | None:
    """The first page of a wave that no attempt could read."""
    read = responses.groupBy("page_no").agg(F.bool_or(F.col("http_status") == 200).alias("ok"))
    return read.where(~F.col("ok")).agg(F.min("page_no")).first()[0]


def fetch_run(spark: SparkSession, base_url: str, run_id: str, transport_factory, headers: dict | None = None,
              wave: int = 16, policy: RetryPolicy = RetryPolicy(), land: Callable[[DataFrame], DataFrame] | None = None,
              first_page: int = 1) -> list[DataFrame]:
    """Fetch ``run_id`` wave by wave until a wave holds the stop page; returns each landed wave.

    ``land`` writes a wave and returns it read back (default: a reliable checkpoint), so the
    stop-page check and any later parsing read the landed copy instead of calling the API again.
    A page that cannot be read fails the run if it comes before the stop page, and is ignored after it.
    """
    land = land or cut_lineage
    ship_library(spark)
    waves = []
    page = first_page
    while True:
        requests = spark.range(page, page + wave, numPartitions=max(1, min(wave, 64))).select(
            F.lit(run_id).alias("run_id"), F.col("id").cast("int").alias("page_no")
        )
        landed = land(requests.mapInPandas(_fetcher(base_url, transport_factory, headers, policy), RESPONSE_SCHEMA))
        waves.append(landed)
        stop, failed = stop_page(landed), first_failed_page(landed)
        if failed is not None and (stop is None or failed < stop):
            raise PageFetchError(f"{base_url} run {run_id}: page {failed} could not be read")
        if stop is not None:
            break
        page += wave
    return waves
