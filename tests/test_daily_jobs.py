"""Tests for the extract, transform and model test stages, individually and as a daily pipeline."""

from datetime import timedelta
from unittest import mock

import pytest

from skyledger.plans import daily_run
from skyledger.plans.extract import SKIPPED_LOCATIONS, extract_and_load
from skyledger.plans.maintenance import archive_old_hours
from skyledger.plans.transform import (
    MODELS,
    Model,
    TransformError,
    build_models,
    transform,
)
from skyledger.quality.model_tests import TEST_RESULTS, check_models
from skyledger.schemas import API_RESPONSES
from skyledger.warehouse import FactTable, Warehouse, sandbox
from skyledger.warehouse.names import (
    DAILY,
    FACT,
    LOCATIONS,
    PRODUCTION_BASE,
    STAGING_BASE,
)
from tests.support import (
    make_fact_df,
    hour,
    make_locations_df,
    reading,
    collect_sorted_rows,
    stopped_at,
    table,
)

RUN_TIME = hour(2) + timedelta(minutes=37)
RESPONSE_BODY = "lat,lon,validdate,precip_1h:mm\n1,0,2025-03-09T01:00:00Z,2\n1,0,2025-03-09T02:00:00Z,4\n"


def answers(spark, *statuses):
    """Build one API response per status, for the locations at latitude 1, 2 and so on."""
    rows = [
        (n, RUN_TIME, RUN_TIME, float(n), 0.0, status, 9, RESPONSE_BODY)
        for n, status in enumerate(statuses, 1)
    ]
    return table(spark, API_RESPONSES, rows)


def seed_warehouse(warehouse: Warehouse) -> Warehouse:
    coordinates = [(float(latitude), 0.0) for latitude in range(1, 5)]
    warehouse.append(
        LOCATIONS, make_locations_df(warehouse.spark, coordinates), "first"
    )
    FactTable(warehouse).append(
        make_fact_df(warehouse.spark, [reading(precip_1h_mm=1.0)]), "first"
    )
    return warehouse


def test_extract_skips_failed_locations_and_records_reasons(spark, warehouse):
    report = extract_and_load(
        seed_warehouse(warehouse), [RUN_TIME], answers(spark, 200, 500, None)
    )

    assert (report.locations_found, report.locations_skipped, report.rows_loaded) == (
        4,
        3,
        2,
    )
    assert collect_sorted_rows(warehouse.read(FACT), "location_id", "precip_1h_mm") == [
        (1, 1),
        (1, 2),
        (1, 4),
    ]
    skipped = collect_sorted_rows(
        warehouse.read(SKIPPED_LOCATIONS), "location_id", "reason"
    )
    assert skipped == [(2, "http_500"), (3, "timed_out"), (4, "unanswered")]


def test_empty_extract_commits_no_load_and_can_be_retried(spark, warehouse):
    assert (
        extract_and_load(
            seed_warehouse(warehouse), [RUN_TIME], answers(spark, 500)
        ).rows_loaded
        == 0
    )
    assert warehouse.loads(FACT) == {"first"}

    assert (
        extract_and_load(warehouse, [RUN_TIME], answers(spark, *[200] * 4)).rows_loaded
        == 8
    )
    assert warehouse.read(SKIPPED_LOCATIONS).isEmpty()


def test_archived_run_is_not_reloaded(spark, warehouse):
    extract_and_load(seed_warehouse(warehouse), [RUN_TIME], answers(spark, 200))
    archive_old_hours(warehouse, hour(100))

    assert extract_and_load(warehouse, [RUN_TIME], answers(spark, 200)).rows_loaded == 0


def test_model_failure_skips_only_downstream_models(warehouse):
    failing_model = Model(STAGING_BASE, lambda source, _target: source.read("absent"))

    with pytest.raises(TransformError) as exc_info:
        build_models(seed_warehouse(warehouse), warehouse, [failing_model, *MODELS[1:]])

    statuses = {result.name: result.status for result in exc_info.value.results}
    assert statuses == {
        STAGING_BASE: "failed",
        PRODUCTION_BASE: "built",
        DAILY: "skipped",
    }
    assert not warehouse.exists(DAILY)


def test_target_only_controls_where_models_are_written(spark):
    environments = sandbox.create_environments(spark)
    staging = seed_warehouse(environments.open("staging"))

    transform(environments, target="production")

    assert set(environments.open("production").tables()) == {
        STAGING_BASE,
        PRODUCTION_BASE,
        DAILY,
    }
    assert set(staging.tables()) == {FACT, LOCATIONS}
    with pytest.raises(ValueError, match="target"):
        transform(environments, target="testing")
    with pytest.raises(ValueError, match="no models named"):
        transform(environments, only=["absent"])


def test_all_model_tests_run_despite_failures_and_errors(spark, warehouse):
    warehouse.replace("model", spark.sql("SELECT 1 AS Lat, CAST(NULL AS int) AS lon"))

    report = check_models(
        warehouse, {"absent": ["lat"], "model": ["city", "lon", "LAT"]}
    )

    assert (report.tests, report.passed) == (4, False)
    assert collect_sorted_rows(warehouse.read(TEST_RESULTS)) == [
        ("absent", "lat", "error", None),
        ("model", "city", "error", None),
        ("model", "lat", "pass", 0),
        ("model", "lon", "fail", 1),
    ]
    assert check_models(warehouse, {"model": ["lat"]}).passed


@pytest.mark.parametrize("write", [2, 3, 4, 6])
def test_daily_pipeline_recovers_from_crash_before_write(spark, warehouse, write):
    pipeline_args = (seed_warehouse(warehouse), [RUN_TIME], answers(spark, 200, 500))
    with stopped_at(Warehouse, "_write", call=write):
        daily_run.run_daily_pipeline(*pipeline_args)

    report = daily_run.run_daily_pipeline(*pipeline_args)

    assert report.rows_per_model == {STAGING_BASE: 3, PRODUCTION_BASE: 3, DAILY: 1}
    assert (report.test_results, report.tests_passed) == (9, False)
    assert collect_sorted_rows(warehouse.read(DAILY), "city", "total_precip_1h_mm") == [
        ("Town", 7)
    ]


def test_failed_fetch_stage_is_retried(spark, warehouse):
    fetch = mock.Mock(side_effect=[OSError, answers(spark, 200)])

    assert (
        daily_run.run_daily_pipeline(
            seed_warehouse(warehouse), [RUN_TIME], fetch, retry_delay_s=0
        ).rows_extracted
        == 2
    )


def test_failed_stage_is_retried_only_once(spark, warehouse):
    pipeline_args = (seed_warehouse(warehouse), [RUN_TIME], answers(spark, 200))

    with mock.patch.object(daily_run, "build_models", side_effect=[OSError, []]):
        assert (
            daily_run.run_daily_pipeline(*pipeline_args, retry_delay_s=0).rows_extracted
            == 2
        )
    with mock.patch.object(
        daily_run, "build_models", side_effect=[OSError, OSError, []]
    ):
        with pytest.raises(OSError):
            daily_run.run_daily_pipeline(*pipeline_args, retry_delay_s=0)
