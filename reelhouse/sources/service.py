"""Call the movie metadata service from the executors."""

from __future__ import annotations

import re
import threading
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.functions.text import CREDENTIAL
from reelhouse.operators.enrichment import get_latest_responses, response_request_key

REQUEST_TIMEOUT_SECONDS = 15

Request = Mapping[str, Any]
ServiceCall = Callable[[Request, float], tuple[int, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "lookup_title": pa.string(),
        "lookup_year": pa.int32(),
        "failed": pa.bool_(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class MetadataService:
    """A caller-supplied client for a metadata service.

    `call(request, timeout)` takes one row of `enrichment.build_lookup_requests` and returns an HTTP status and body, or
    raises. `secrets` are redacted from all error messages. `prepare` may add columns that `call` needs.
    """

    call: ServiceCall
    secrets: Sequence[str] = field(default=(), repr=False)
    prepare: Callable[[DataFrame], DataFrame] | None = None


def create_http_service(
    url: str, api_key: str, open_url: Callable[..., Any] = urllib.request.urlopen
) -> MetadataService:
    """Create an HTTP GET client that sends the API key, title, year, type and format as query parameters."""
    separator = "&" if "?" in url else "?"

    def call(request: Request, timeout: float) -> tuple[int, str]:
        # These query parameter names are defined by the service's API.
        params = {
            "apikey": api_key,
            "t": request["lookup_title"],
            "type": request["lookup_type"],
            "r": request["reply_format"],
            "y": request["lookup_year"],
        }
        query_string = urllib.parse.urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        try:
            response = open_url(f"{url}{separator}{query_string}", timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return MetadataService(call, secrets=[api_key])


def create_replay_service(responses: DataFrame) -> MetadataService:
    """Create a client that replays logged responses, to rerun a fetch without using the network or API quota.

    Each request is joined to its logged response, so the log is never broadcast or collected.
    """

    def prepare(requests: DataFrame) -> DataFrame:
        keyed_requests = requests.withColumn("request", response_request_key())
        return keyed_requests.join(
            get_latest_responses(responses), "request", "left"
        ).drop("request")

    def call(request: Request, timeout: float) -> tuple[int, str | None]:
        if request["reply_id"] is None:
            raise LookupError("the log has no reply to this request")
        if request["status"] is None:
            raise ConnectionError(
                f"logged call {request['reply_id']} failed in transport"
            )
        return request["status"], request["body"]

    return MetadataService(call, prepare=prepare)


def redact(text: str, secrets: Sequence[str]) -> str:
    """Mask the secrets, including their URL-encoded forms, and any parameter that looks like a credential."""
    for secret in filter(None, secrets):
        for variant in (
            secret,
            urllib.parse.quote_plus(secret),
            urllib.parse.quote(secret),
        ):
            text = text.replace(variant, "***")
    return re.sub(CREDENTIAL, r"\1***", text)


def _call_with_timeout(
    call: ServiceCall, request: Request, timeout: float, semaphore: threading.Semaphore
) -> tuple[int, str | None]:
    """Call once with a total deadline of `timeout` seconds. A socket timeout alone cannot bound a slow response.

    A call holds the semaphore until it finishes, even after timing out, so the concurrency limit still applies when
    the service is slow.
    """
    future: Future = Future()

    def run_call() -> None:
        try:
            future.set_result(call(request, timeout))
        except Exception as error:
            future.set_exception(error)
        finally:
            semaphore.release()

    if not semaphore.acquire(timeout=timeout):
        raise TimeoutError("not asked, because earlier calls have still not ended")
    thread = threading.Thread(target=run_call, daemon=True)
    thread.start()
    thread.join(timeout)
    if not future.done():
        raise TimeoutError(f"no reply within {timeout} seconds")
    return future.result()


def call_service(
    requests: DataFrame,
    service: MetadataService,
    calls_per_task: int,
    timeout: float = REQUEST_TIMEOUT_SECONDS,
) -> DataFrame:
    """Call the service once per prepared request. A failed call produces a row with `failed` and `error` set.

    Every action on the result calls the service again, so write it once and read it back.
    """
    call = service.call
    secrets = list(service.secrets)

    def fetch_response(
        semaphore: threading.Semaphore, request: Request
    ) -> dict[str, Any]:
        request_key = {
            "lookup_title": request["lookup_title"],
            "lookup_year": request["lookup_year"],
        }
        try:
            status, body = _call_with_timeout(call, request, timeout, semaphore)
            return {**request_key, "failed": False, "status": int(status), "body": body}
        except Exception as error:
            return {
                **request_key,
                "failed": True,
                "error": redact(f"{type(error).__name__}: {error}", secrets),
            }

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        throttled_fetch = partial(fetch_response, threading.Semaphore(calls_per_task))
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(throttled_fetch, batch.to_pylist())), _RESPONSE_SCHEMA
                )

    return requests.mapInArrow(fetch_batches, from_arrow_schema(_RESPONSE_SCHEMA))
