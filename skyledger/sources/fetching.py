"""Fetch URL contents over HTTP or from a table of recorded responses.

A fetcher takes a DataFrame with a ``url`` column and adds ``ok``, ``tries`` (the attempt count),
``status`` (the last status received), ``body`` (bytes, if an attempt returned 200), ``error`` (if
none did) and a ``log`` of attempts (``ATTEMPT_SCHEMA``; timestamps are UTC). Failed requests are
returned as rows and never fail the job. The result is lazily evaluated: write it to storage before
reusing it, or every URL is fetched again.
"""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from http import HTTPStatus
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    max_by,
    min_by,
    octet_length,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from skyledger.plans.waves import split_into_waves

Fetcher = Callable[[DataFrame], DataFrame]

MAX_ATTEMPTS = 3
HTTP_OK = HTTPStatus.OK.value
BODIES_PER_BATCH = 64
ATTEMPT_SCHEMA = (
    "attempt int, answered_at timestamp_ntz, http_status int, n_bytes bigint"
)

_ATTEMPT_TYPE = pa.struct(
    {
        "attempt": pa.int32(),
        "answered_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "n_bytes": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "ok": pa.bool_(),
        "tries": pa.int32(),
        "status": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
        "log": pa.list_(_ATTEMPT_TYPE),
    }
)


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Return the status and body of a GET request, percent-encoding the URL's file name."""
    base_url, _, file_name = url.rpartition("/")
    encoded_url = f"{base_url}/{urllib.parse.quote(file_name)}"
    try:
        with urllib.request.urlopen(encoded_url, timeout=timeout) as response:
            return response.status or HTTP_OK, response.read()
    except urllib.error.HTTPError as http_error:
        with http_error:
            return http_error.code, http_error.read()


@dataclass(frozen=True)
class HttpFetcher:
    """Fetch URLs using ``concurrency`` tasks, each making one request at a time.

    Retries use exponential backoff, starting at ``pause`` seconds and doubling each time.
    """

    concurrency: int = 16
    timeout: float = 30.0
    max_tries: int = MAX_ATTEMPTS
    pause: float = 1.0
    get: Callable[[str, float], tuple[int, bytes]] = http_get

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.max_tries < 1 or self.timeout <= 0:
            raise ValueError("concurrency, tries and timeout must all be positive")

    def __call__(self, requests: DataFrame) -> DataFrame:
        result_schema = from_arrow_schema(_RESULT_SCHEMA, prefer_timestamp_ntz=True)
        schema = StructType([*requests.schema, *result_schema])
        return requests.repartition(self.concurrency, "url").mapInArrow(
            self._fetch_all, schema
        )

    def _fetch_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BODIES_PER_BATCH):
                requests = batch.slice(start, BODIES_PER_BATCH)
                results = [self._fetch(url) for url in requests["url"].to_pylist()]
                yield pa.record_batch(
                    requests.columns
                    + pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA).columns,
                    names=requests.column_names + _RESULT_SCHEMA.names,
                )

    def _fetch(self, url: str) -> dict:
        result = {"ok": False, "log": []}
        for attempt in range(1, self.max_tries + 1):
            if attempt > 1:
                time.sleep(self.pause * 2 ** (attempt - 2))
            status = n_bytes = None
            try:
                status, body = self.get(url, self.timeout)
                n_bytes = len(body)
                result |= {"status": status, "error": f"HTTP status {status}"}
            except (OSError, ValueError, http.client.HTTPException) as exc:
                result["error"] = f"{type(exc).__name__}: {exc}"
            result["tries"] = attempt
            result["log"].append((attempt, datetime.now(UTC), status, n_bytes))
            if status == HTTP_OK:
                return result | {"ok": True, "body": body, "error": None}
        return result


@dataclass(frozen=True)
class RecordedFetcher:
    """Replay recorded responses with columns ``url, attempt, answered_at, http_status, body``.

    Attempts are numbered from 1. A missing row or null status means the attempt got no response.
    URLs with no response on any attempt are assigned ``unknown_status``.
    """

    responses: DataFrame
    max_tries: int = MAX_ATTEMPTS
    unknown_status: int | None = None

    @classmethod
    def of_pages(cls, pages: DataFrame) -> "RecordedFetcher":
        """Build a fetcher that returns each page's ``html`` on attempt 1 and 404 for other URLs."""
        attempt_exprs = ["1 AS attempt", "CAST(NULL AS timestamp_ntz) AS answered_at"]
        responses = pages.selectExpr(
            "url", *attempt_exprs, f"{HTTP_OK} AS http_status", "html AS body"
        )
        return cls(responses, unknown_status=HTTPStatus.NOT_FOUND.value)

    def __call__(self, requests: DataFrame) -> DataFrame:
        attempt = col("attempt")
        status = col("http_status")
        successful_attempt = when(status == HTTP_OK, attempt)
        n_bytes = octet_length("body").cast("long").alias("n_bytes")
        responses_by_url = (
            self.responses.where(attempt.between(1, self.max_tries))
            .groupBy("url")
            .agg(
                F.min(successful_attempt).alias("first_success"),
                min_by("body", successful_attempt).alias("body"),
                max_by(status, when(status.isNotNull(), attempt)).alias("last_status"),
                collect_list(struct(attempt, "answered_at", status, n_bytes)).alias(
                    "recorded"
                ),
            )
        )
        ok = col("first_success").isNotNull()
        n_attempts = coalesce("first_success", lit(self.max_tries))
        last_status = coalesce("last_status", lit(self.unknown_status))
        error = coalesce(concat(lit("HTTP status "), last_status), lit("no answer"))
        # Force a sort-merge join: bodies compress so well that Spark would underestimate their
        # size and broadcast them.
        return requests.join(responses_by_url.hint("merge"), "url", "left").select(
            *requests.columns,
            ok.alias("ok"),
            n_attempts.alias("tries"),
            when(ok, HTTP_OK).otherwise(last_status).alias("status"),
            col("body").cast("binary"),
            when(~ok, error).alias("error"),
            transform(sequence(lit(1), n_attempts), _recorded_attempt).alias("log"),
        )


def wave_fetchers(fetcher: Fetcher, n_waves: int) -> Iterator[Fetcher]:
    """Return a fetcher for each wave of requests that ``split_into_waves`` produces by ``url``.

    Recorded responses are split on the same key to avoid reading and shuffling all of them in
    every wave.
    """
    if not isinstance(fetcher, RecordedFetcher):
        return repeat(fetcher)
    return (
        replace(fetcher, responses=wave)
        for wave in split_into_waves(fetcher.responses, "url", n_waves)
    )


def _recorded_attempt(attempt: Column) -> Column:
    no_response = struct(attempt, *[lit(None)] * 3).cast(
        StructType.fromDDL(ATTEMPT_SCHEMA)
    )
    responses = F.filter("recorded", lambda row: row.attempt == attempt)
    return coalesce(F.get(responses, 0), no_response)
