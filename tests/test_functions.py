"""Tests for column expressions that handle timestamps and parse untrusted strings."""

from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import lit

from skyledger.functions import clock, values
from skyledger.sources.runs import build_request_grid, run_window
from tests.support import make_locations_df, collect_sorted_rows


def evaluate(spark, expr_fn, inputs) -> list:
    columns = (expr_fn(value).alias(f"c{i}") for i, value in enumerate(inputs))
    return list(spark.range(1).select(*columns).first())


def parse_texts(spark, parse_fn, texts) -> dict:
    return dict(zip(texts, evaluate(spark, parse_fn, map(lit, texts)), strict=True))


def test_hour_truncation_handles_dst_gap_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 1),
        datetime(9999, 12, 31, 23, 59),
    ]

    def truncate_to_hour(ts):
        return clock.hour_number_to_timestamp(clock.hour_number(clock.wall_time(ts)))

    expected = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, truncate_to_hour, timestamps) == expected


def test_epoch_milliseconds_are_utc_and_round_trip(spark):
    ts_by_millis = {
        0: datetime(1970, 1, 1),
        1_741_487_400_000: datetime(2025, 3, 9, 2, 30),
    }

    assert evaluate(
        spark, clock.epoch_millis, map(clock.wall_time, ts_by_millis.values())
    ) == [*ts_by_millis]
    restored = evaluate(
        spark, clock.from_epoch_millis, map(lit, [*ts_by_millis, 2**62])
    )
    assert restored == [*ts_by_millis.values(), None]


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(["", "NaN", "inf", "1e999", "1d", "1,5", "0x10"])
    expected = {" -1.5 ": -1.5, "+.5": 0.5, "1e2": 100.0, **invalid_cases}
    assert parse_texts(spark, values.parse_number, expected) == expected


def test_parse_integer_accepts_only_32_bit_whole_numbers(spark):
    expected = {"7": 7, "7.0": 7, "7.5": None, "3000000000": None}
    assert parse_texts(spark, values.parse_integer, expected) == expected


def test_parse_instant_requires_complete_timestamp_and_applies_utc_offset(spark):
    expected = {
        "2025-03-09T02:00:00Z": datetime(2025, 3, 9, 2),
        "2025-03-09T04:00:00+02:00": datetime(2025, 3, 9, 2),
        **dict.fromkeys(["2025", "2025-03-09T0", "2025-02-30T00:00:00Z"]),
    }
    assert parse_texts(spark, values.parse_instant, expected) == expected


def test_run_window_covers_25_utc_hours_ending_at_run_hour(spark):
    run_time = datetime(2026, 1, 5, 12, 37, tzinfo=timezone(timedelta(hours=2)))
    hours = [(datetime(2026, 1, 4, 10) + timedelta(hours=n),) for n in range(25)]
    locations_df = make_locations_df(spark, [(50.0, 4.0)])

    assert run_window(run_time) == (*hours[0], *hours[-1])
    assert (
        collect_sorted_rows(build_request_grid(locations_df, [run_time]), "validdate")
        == hours
    )
    end_exclusive_df = build_request_grid(locations_df, [run_time], include_end=False)
    assert collect_sorted_rows(end_exclusive_df, "validdate") == hours[:-1]
