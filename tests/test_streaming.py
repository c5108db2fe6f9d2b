"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.plans import maintenance
from skyledger.schemas import WEATHER_LANDING
from skyledger.sources.snapshot import table_path
from skyledger.streaming import ingest, monitors
from skyledger.streaming.feed import Feed
from skyledger.warehouse import Warehouse, sandbox
from skyledger.warehouse.names import FACT, LOCATIONS, QUARANTINE
from tests.support import (
    make_arrow_table,
    to_landing_rows,
    assert_same_rows,
    run_reference_sql,
    hour,
    make_locations_df,
    reading,
    collect_sorted_rows,
    stopped_at,
)

JOBS = {
    "stream_fact_ingest": (ingest.ingest_fact, FACT),
    "stream_daily_model": (ingest.follow_daily_weather, ingest.LIVE_DAILY),
    "stream_latest_conditions": (
        ingest.follow_latest_conditions,
        ingest.LATEST_CONDITIONS,
    ),
    "stream_rain_alerts": (monitors.follow_rain_alerts, monitors.RAIN_ALERTS),
    "stream_frost_episodes": (monitors.follow_frost_episodes, monitors.FROST_EPISODES),
    "stream_fetch_health": (monitors.follow_fetch_health, monitors.FETCH_HEALTH),
}

# Offset in hours from the tests' base timestamp to the start of April.
APRIL_OFFSET_HOURS = 23 * 24


class CrashingFeed(Feed):
    """Fails between writing a batch and committing its checkpoint, so a restart replays it."""

    def start(self, stream_df, write_batch, merge=None):
        def write_batch_and_fail(batch):
            write_batch(batch)
            raise OSError("made-up crash")

        return super().start(stream_df, write_batch_and_fail, merge)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def run_to_completion(job, warehouse, inbox, config_cls=Feed, **options) -> None:
    job(
        warehouse, config_cls(str(inbox), str(inbox.parent / "progress"), **options)
    ).awaitTermination()


def land(inbox, rows: list[dict]) -> None:
    file_index = len(list(inbox.iterdir()))
    landing_table = make_arrow_table(
        WEATHER_LANDING, to_landing_rows(rows, first_id=100 * file_index)
    )
    pq.write_table(landing_table, inbox / f"{file_index}.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_out_of_order_data_and_crash(
    warehouse, awkward_dir, inbox, name
):
    job, table = JOBS[name]
    source_name = (
        "api_responses" if name == "stream_fetch_health" else "weather_landing"
    )
    source_table = pq.read_table(table_path(awkward_dir, source_name))
    shuffled_indices = random.Random(1).sample(
        range(len(source_table)), len(source_table)
    )
    sandbox.register_snapshot_table(warehouse, awkward_dir, LOCATIONS)

    pq.write_table(source_table.take(shuffled_indices[40:]), inbox / "most.parquet")
    run_to_completion(job, warehouse, inbox)
    pq.write_table(source_table.take(shuffled_indices[:40]), inbox / "late.parquet")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_to_completion(job, warehouse, inbox, CrashingFeed)
    run_to_completion(job, warehouse, inbox)

    expected = run_reference_sql(name, awkward_dir)
    assert_same_rows(
        warehouse.read(table).select(expected.column_names).toArrow(), expected
    )

    pq.write_table(source_table[:0], inbox / "empty.parquet")
    run_to_completion(job, warehouse, inbox, batches_per_merge=1)
    assert_same_rows(
        warehouse.read(table).select(expected.column_names).toArrow(), expected
    )


def test_replayed_batch_quarantines_row_once(warehouse, inbox):
    land(inbox, [reading(lat=None)])

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_to_completion(ingest.ingest_fact, warehouse, inbox, CrashingFeed)
    run_to_completion(ingest.ingest_fact, warehouse, inbox)

    assert collect_sorted_rows(warehouse.read(QUARANTINE), "missing_columns") == [
        ("lat",)
    ]
    assert warehouse.read(FACT).isEmpty()


def test_late_reading_triggers_alerts_for_windows_starting_on_previous_day(
    warehouse, inbox
):
    for offset in (21, 25):
        land(inbox, [reading(at=offset, precip_1h_mm=2.5)])
        run_to_completion(monitors.follow_rain_alerts, warehouse, inbox)

    alerts = collect_sorted_rows(
        warehouse.read(monitors.RAIN_ALERTS), "window_start", "total_mm"
    )
    assert alerts == [(hour(20), 5), (hour(21), 5)]


def test_late_reading_merges_episodes_across_months_despite_mid_batch_crash(
    warehouse, inbox
):
    land(
        inbox,
        [
            reading(at=APRIL_OFFSET_HOURS - 2, t_2m_c=-7.0),
            reading(at=APRIL_OFFSET_HOURS, t_2m_c=-2.0),
        ],
    )
    run_to_completion(monitors.follow_frost_episodes, warehouse, inbox)
    land(inbox, [reading(at=APRIL_OFFSET_HOURS - 1, t_2m_c=-1.0)])

    with mock.patch.object(Warehouse, "_alter", side_effect=OSError):
        with pytest.raises(StreamingQueryException):
            run_to_completion(monitors.follow_frost_episodes, warehouse, inbox)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_to_completion(
            monitors.follow_frost_episodes, warehouse, inbox, CrashingFeed
        )
    run_to_completion(monitors.follow_frost_episodes, warehouse, inbox)

    episodes_df = warehouse.read(monitors.FROST_EPISODES).drop(monitors.END_MONTH)
    assert collect_sorted_rows(episodes_df) == [
        (1, hour(APRIL_OFFSET_HOURS - 2), hour(APRIL_OFFSET_HOURS), 3, -7)
    ]


@pytest.mark.parametrize(
    ("name", "rows_written"),
    [
        ("stream_daily_model", 1),
        ("stream_rain_alerts", 6),
        ("stream_frost_episodes", 2),
    ],
)
def test_late_reading_for_one_location_writes_only_affected_rows(
    warehouse, inbox, name, rows_written
):
    job, table = JOBS[name]
    warehouse.append(
        LOCATIONS, make_locations_df(warehouse.spark, [(50.0, 4.0)]), "first"
    )
    measures = {"t_2m_c": -1.0, "precip_1h_mm": 9.0}
    land(
        inbox,
        [
            reading(location_id, offset, **measures)
            for location_id in range(200)
            for offset in (10, 20, APRIL_OFFSET_HOURS)
        ],
    )
    run_to_completion(job, warehouse, inbox)
    initial_loads = warehouse.loads(f"{table}_versions")
    initial_files = set(warehouse.stored(f"{table}_versions").inputFiles())

    land(inbox, [reading(7, 11, **measures)])
    run_to_completion(job, warehouse, inbox)

    new_loads = warehouse.loads(f"{table}_versions") - initial_loads
    assert warehouse.read(f"{table}_versions", new_loads).count() == rows_written
    assert initial_files < set(warehouse.stored(f"{table}_versions").inputFiles())


def test_merging_leaves_one_partition_per_date_and_one_row_per_hour(warehouse, inbox):
    warehouse.append(
        LOCATIONS, make_locations_df(warehouse.spark, [(50.0, 4.0)]), "first"
    )
    for temperature in (1.0, 2.0, 3.0):
        land(inbox, [reading(t_2m_c=temperature)])
    run_to_completion(
        ingest.follow_daily_weather,
        warehouse,
        inbox,
        files_per_batch=1,
        batches_per_merge=3,
    )

    for versioned_table in ingest.get_daily_weather_tables(warehouse):
        assert (
            len(warehouse.partitions(versioned_table.table))
            == warehouse.read(versioned_table.table).count()
            == 1
        )
    assert collect_sorted_rows(warehouse.read(ingest.LIVE_DAILY), "avg_t_2m_c") == [
        (3,)
    ]


def test_interrupted_fact_batch_merge_completes_before_archiving(warehouse, inbox):
    for offset in (0, 1, 2):
        land(inbox, [reading(at=offset)])
    run_to_completion(ingest.ingest_fact, warehouse, inbox, files_per_batch=1)

    with stopped_at(Warehouse, "drop_partitions"):
        maintenance.merge_fact_batches(warehouse)

    assert maintenance.archive_old_hours(warehouse, hour(1)) == 1
    assert collect_sorted_rows(warehouse.read(FACT), "validdate") == [
        (hour(1),),
        (hour(2),),
    ]
    assert len(warehouse.partitions(FACT)) == 1
