"""HTTP client for calling the weather provider's API from Spark tasks."""

import base64
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

from skyledger.functions.clock import as_utc, utc_now
from skyledger.schemas import API_RESPONSES, PROVIDER_NAMES
from skyledger.sources.runs import run_window

_TIME_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
_RESPONSE_SCHEMA = API_RESPONSES[1:]


class Response(NamedTuple):
    """The result of one API call. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: str | None
    retry_after_s: float = 0.0

    def worth_retrying(self) -> bool:
        """Return whether the call failed with a retryable error."""
        return (
            self.status is None
            or self.status == HTTPStatus.TOO_MANY_REQUESTS
            or self.status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )


def http_get(request: Request, timeout_s: float) -> Response:
    """Send a request, returning HTTP and network errors as responses so they can be recorded."""
    try:
        try:
            response = urlopen(request, timeout=timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            retry_after = response.headers.get("Retry-After", "")
            body = response.read().decode("utf-8", "replace")
            return Response(
                response.status,
                body,
                float(retry_after) if retry_after.isdecimal() else 0.0,
            )
    except (OSError, HTTPException) as error:
        return Response(None, f"{type(error).__name__}: {error}")


@dataclass(frozen=True)
class Provider:
    """Connection settings and account limits for the provider API.

    ``url_template`` may use ``{start}``, ``{end}``, ``{parameters}``, ``{latitude}``,
    ``{longitude}`` and ``{model}``. It must request hourly values in CSV format.
    """

    url_template: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    model: str = "mix"
    calls_per_second: float = 10.0
    connections: int = 8
    attempts: int = 3
    backoff_s: float = 1.0
    timeout_s: float = 30.0
    transport: Callable[[Request, float], Response] = http_get

    def request(
        self,
        latitude: float,
        longitude: float,
        run_time: datetime,
        columns: Sequence[str],
    ) -> Request:
        """Build the request for one position over the run's window."""
        start, end = run_window(run_time)
        request = Request(
            self.url_template.format(
                start=start.strftime(_TIME_FORMAT),
                end=end.strftime(_TIME_FORMAT),
                parameters=",".join(PROVIDER_NAMES[column] for column in columns),
                latitude=f"{latitude:.6f}",
                longitude=f"{longitude:.6f}",
                model=self.model,
            )
        )
        if self.user:
            token = base64.b64encode(
                f"{self.user}:{self.password or ''}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request


def call_provider(
    positions: DataFrame,
    provider: Provider,
    run_time: datetime,
    columns: Sequence[str] = tuple(PROVIDER_NAMES),
) -> DataFrame:
    """Call the API for each (latitude, longitude) and return one row per attempt, in order.

    One task runs per allowed connection, each throttled to its share of the rate limit. Every
    action on the result calls the API again, so write it once and read it back.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connection = _RateLimitedConnection(provider)
        for batch in batches:
            rows = [
                (
                    as_utc(run_time),
                    requested_at,
                    *position,
                    response.status,
                    elapsed_ms,
                    response.body,
                )
                for position in batch.itertuples(index=False)
                for requested_at, elapsed_ms, response in connection.attempts(
                    provider.request(*position, run_time, columns)
                )
            ]
            yield pd.DataFrame(rows, columns=_RESPONSE_SCHEMA.names).astype(
                {"http_status": "Int32"}
            )

    return (
        positions.select("latitude", "longitude")
        .repartition(provider.connections, "latitude", "longitude")
        .mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
    )


class _RateLimitedConnection:
    """A per-task API client that throttles requests and retries with exponential backoff."""

    def __init__(self, provider: Provider):
        self._provider = provider
        self._interval_s = provider.connections / provider.calls_per_second
        # Delay the first call too, so the rate limit holds across consecutive tasks.
        self._next_turn = time.monotonic() + self._interval_s

    def attempts(self, request: Request) -> Iterator[tuple[datetime, int, Response]]:
        for attempt in range(self._provider.attempts):
            time.sleep(max(0.0, self._next_turn - time.monotonic()))
            requested_at = utc_now()
            started = time.monotonic()
            response = self._provider.transport(request, self._provider.timeout_s)
            finished = time.monotonic()
            self._next_turn = started + self._interval_s
            yield requested_at, int((finished - started) * 1000), response
            if not response.worth_retrying():
                return
            retry_delay_s = max(
                response.retry_after_s, self._provider.backoff_s * 2**attempt
            )
            self._next_turn = max(self._next_turn, finished + retry_delay_s)
