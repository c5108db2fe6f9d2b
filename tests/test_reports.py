"""Report tests that reference SQL cannot cover: error bounds, thresholds and query plans."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from skyledger.analytics import queries as analytics
from skyledger.analytics.rain import (
    compute_ground_wetness,
    compute_rolling_precipitation,
)
from skyledger.plans.transform import daily_weather
from skyledger.quality import queries as quality
from skyledger.quality.coverage import estimate_coverage
from skyledger.quality.freshness import Source, source_freshness
from skyledger.schemas import PRECIPITATION, PRESSURE, TEMPERATURE, WIND_SPEED
from skyledger.sources.snapshot import read_tables
from tests.support import (
    make_fact_df,
    hour,
    get_physical_plan,
    reading,
    collect_sorted_rows,
)


def test_coverage_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ids_by_day = {
        0: range(20_000),
        1: range(10_000, 25_000),
        29: range(3),
        30: range(5),
        70: [9],
    }
    rows = [
        reading(i, 24 * day + h)
        for day, ids in ids_by_day.items()
        for i in ids
        for h in (0, 5)
    ]
    fact_df = make_fact_df(spark, [*rows, reading(None), reading(at=None)])

    estimates = collect_sorted_rows(estimate_coverage(fact_df))
    estimates_with_duplicates = collect_sorted_rows(
        estimate_coverage(fact_df.unionAll(fact_df).repartition(5))
    )

    for (day, ids), (_, row_count, *approx_counts) in zip(
        ids_by_day.items(), estimates, strict=True
    ):
        recent_ids = {
            i
            for other_day, other_ids in ids_by_day.items()
            if 0 <= day - other_day < 30
            for i in other_ids
        }
        assert row_count == 2 * len(ids)
        assert approx_counts == pytest.approx(
            [len(ids), 2 * len(ids), len(recent_ids)], rel=0.05, abs=2
        )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


@pytest.mark.parametrize("snapshot", ["data_dir", "awkward_dir"])
def test_approx_quantiles_are_group_values_within_rank_tolerance(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    fact_df, locations_df = read_tables(
        spark, snapshot_dir, "weather_fact", "location_dim"
    )
    location_countries = collect_sorted_rows(
        locations_df.where("country IS NOT NULL"), "location_id", "country"
    )
    min_country_by_location = dict(reversed(location_countries))
    values_by_group = defaultdict(list)
    for measure in (TEMPERATURE, PRESSURE, WIND_SPEED):
        for value, location_id, timestamp in collect_sorted_rows(
            fact_df, measure, "location_id", "validdate"
        ):
            if value is not None and timestamp is not None:
                month = timestamp.date().replace(day=1)
                values_by_group[
                    min_country_by_location.get(location_id), month, measure
                ].append(value)

    quantile_rows = collect_sorted_rows(
        quality.approx_measure_quantiles(spark, snapshot_dir)
    )

    assert len(quantile_rows) == len(values_by_group)
    for row in quantile_rows:
        values = values_by_group[row[:3]]
        assert row[3] == len(values) and list(row[4:]) == sorted(row[4:])
        for quantile, value in zip((0.05, 0.5, 0.95), row[4:], strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


def test_freshness_thresholds_are_exclusive_and_optional(spark):
    def make_df_with_age(hours):
        return make_fact_df(spark, [reading(at=-hours), reading(at=None)])

    sources = [
        Source(f"{age} hours", make_df_with_age(age), 24, 48)
        for age in (-1, 24, 25, 48, 49)
    ]
    sources += [
        Source("empty", make_fact_df(spark, []), 24, 48),
        Source("unwatched", make_df_with_age(999)),
    ]

    assert dict(
        collect_sorted_rows(source_freshness(sources, hour(0)), "source_name", "status")
    ) == {
        "-1 hours": "pass",
        "24 hours": "pass",
        "25 hours": "warn",
        "48 hours": "warn",
        "49 hours": "error",
        "empty": "error",
    }


def test_extreme_outlier_does_not_corrupt_later_rolling_sums(spark):
    precip_by_hour = {0: 1e300, 30: 0.1, 72: 0.2}
    fact_df = make_fact_df(
        spark,
        [reading(at=offset, precip_1h_mm=mm) for offset, mm in precip_by_hour.items()],
    )

    assert collect_sorted_rows(compute_rolling_precipitation(fact_df))[-1] == (
        1,
        hour(72),
        0.2,
        1,
        0.1 + 0.2,
        2,
    )


def test_daily_model_shuffles_once_and_prunes_columns(spark, data_dir):
    fact_df, locations_df = read_tables(spark, data_dir, "weather_fact", "location_dim")

    plan = get_physical_plan(daily_weather(fact_df, locations_df))

    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.search(r"ReadSchema: .*(lat:|address|weather_symbol)", plan)


def test_measure_filters_are_pushed_down(spark, data_dir):
    plan = get_physical_plan(analytics.rain_events(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(precip_1h_mm,0.1\)", plan)


def test_water_balance_by_month_matches_daily_iteration_without_map_in_pandas(spark):
    rng = random.Random(0)
    weather = {day: (rng.expovariate(0.25), rng.uniform(-8, 40)) for day in range(1100)}
    weather |= {200: (1e300, 0.0), 205: (-1e300, 0.0), 700: (500.0, 5.0)}
    weather = {day: values for day, values in weather.items() if not 400 <= day < 470}
    rows = [
        reading(1, 24 * day, **{PRECIPITATION: precip_mm, TEMPERATURE: temperature})
        for day, (precip_mm, temperature) in weather.items()
    ]

    wetness_df = compute_ground_wetness(make_fact_df(spark, rows))

    level = 50.0
    daily_rows = collect_sorted_rows(
        wetness_df, "observation_date", "level_mm", "runoff_mm"
    )
    for day, (_, *actual) in zip(range(1100), daily_rows, strict=True):
        precip_mm, temperature = weather.get(day, (0.0, 0.0))
        unclamped_level = level + precip_mm - max(temperature, 0.0) / 4
        level = min(max(unclamped_level, 0.0), 100.0)
        assert actual == pytest.approx(
            [level, max(unclamped_level - 100.0, 0.0)], abs=1e-9
        )
    assert "MapInPandas" not in get_physical_plan(wetness_df)
