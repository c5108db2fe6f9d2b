"""Tests for provider API requests. No test opens a network connection."""

import io
from datetime import datetime
from unittest import mock
from urllib.error import HTTPError

import pytest

from skyledger.plans.extract import extract_and_load, run_load_id
from skyledger.plans.fetch import land_responses
from skyledger.schemas import POINT_MEASURES, POINT_READING, TEMPERATURE
from skyledger.sources.points import FetchError, fetch_points
from skyledger.sources.provider import Provider, Response, call_provider, http_get
from skyledger.warehouse import Warehouse
from skyledger.warehouse.names import LOCATIONS, RESPONSES
from tests.provider import URL_TEMPLATE, make_fake_provider
from tests.support import make_locations_df, collect_sorted_rows, stopped_at

RUN_TIME = datetime(2025, 3, 9, 2, 30)


def test_fetch_deduplicates_coordinates_and_retries_only_transient_errors(
    spark, warehouse
):
    coordinates = [
        (latitude, 0.0) for latitude in (1.0, 1.0, 2.0, 3.0, 4.0, 95.0, None)
    ]
    warehouse.append(LOCATIONS, make_locations_df(spark, coordinates), "first")
    error_responses = {
        2.0: Response(503, "busy"),
        3.0: Response(400, "refused"),
        4.0: Response(None, None),
    }

    responses_df = land_responses(
        warehouse, make_fake_provider(error_responses, attempts=2), RUN_TIME
    )

    expected_calls = [(1, 200), (2, 503), (2, 503), (3, 400), (4, None), (4, None)]
    assert (
        collect_sorted_rows(responses_df, "latitude", "http_status") == expected_calls
    )
    assert len(set(collect_sorted_rows(responses_df, "response_id"))) == len(
        expected_calls
    )
    assert extract_and_load(warehouse, [RUN_TIME], responses_df).rows_loaded == 2 * 25


def test_interrupted_fetch_resumes_without_refetching_stored_responses(
    spark, warehouse
):
    coordinates = [(float(latitude), 0.0) for latitude in range(12)]
    warehouse.append(LOCATIONS, make_locations_df(spark, coordinates), "first")

    with stopped_at(Warehouse, "append", call=2):
        land_responses(
            warehouse, make_fake_provider({}), RUN_TIME, positions_per_wave=6
        )
    responses_df = land_responses(warehouse, make_fake_provider({}), RUN_TIME)

    assert collect_sorted_rows(responses_df, "latitude", "longitude") == coordinates


def test_runs_have_separate_partitions_and_unique_response_ids(spark, warehouse):
    warehouse.append(LOCATIONS, make_locations_df(spark, [(1.0, 0.0)]), "first")

    for run_time in (RUN_TIME, RUN_TIME.replace(day=8)):
        assert land_responses(warehouse, make_fake_provider({}), run_time).count() == 1

    assert len(warehouse.partitions(RESPONSES, run=run_load_id(RUN_TIME))) == 1
    assert len(set(collect_sorted_rows(warehouse.read(RESPONSES), "response_id"))) == 2


def test_requests_respect_rate_limit_and_retry_after(spark):
    provider = make_fake_provider(
        {0.0: Response(429, "slow", 0.5)}, calls_per_second=20, attempts=2
    )
    locations_df = make_locations_df(
        spark, [(float(latitude), 0.0) for latitude in range(20)]
    )

    calls = collect_sorted_rows(
        call_provider(locations_df, provider, RUN_TIME), "requested_at", "latitude"
    )

    # With two connections, at least two of any three calls use the same one.
    intervals = [
        (later_call[0] - call[0]).total_seconds()
        for call, later_call in zip(calls, calls[2:])
    ]
    assert min(intervals) >= 0.09
    throttled_at, retried_at = (ts for ts, latitude in calls if latitude == 0)
    assert (retried_at - throttled_at).total_seconds() >= 0.5


def test_fetch_points_returns_all_coordinates_or_raises(spark):
    coordinates = [(1.0, 0.0), (2.0, 0.0)]

    readings_df = fetch_points(spark, make_fake_provider({}), coordinates, RUN_TIME)

    assert readings_df.columns == POINT_READING.names
    assert (
        collect_sorted_rows(readings_df, "lat", *POINT_MEASURES)
        == [(1, 1, 1, 1)] * 25 + [(2, 1, 1, 1)] * 25
    )
    with pytest.raises(FetchError, match="status 403"):
        fetch_points(
            spark, make_fake_provider({2.0: Response(403, "no")}), coordinates, RUN_TIME
        )


def test_credentials_do_not_leak_into_urls_logs_or_redirects():
    # These are dummy credentials for the test.
    provider = Provider(URL_TEMPLATE, user="someone", password="made-up")

    request = provider.request(1.0, 2.0, RUN_TIME, [TEMPERATURE])

    assert request.full_url.endswith(
        "to=2025-03-09T02:00:00Z&of=t_2m:C&at=1.000000,2.000000"
    )
    assert [*request.unredirected_hdrs] == ["Authorization"] and not request.headers
    assert "made-up" not in repr(provider)


def test_http_get_converts_network_errors_to_responses():
    request = Provider(URL_TEMPLATE).request(1.0, 2.0, RUN_TIME, [TEMPERATURE])
    errors = [
        HTTPError(URL_TEMPLATE, 429, "", {"Retry-After": "7"}, io.BytesIO(b"slow")),
        TimeoutError("x"),
    ]

    with mock.patch("skyledger.sources.provider.urlopen", side_effect=errors):
        assert http_get(request, 1) == Response(429, "slow", 7.0)
        assert http_get(request, 1) == Response(None, "TimeoutError: x")
