"""Tests for the ML models, evaluated on held-out hours or against a reference computation."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from skyledger.functions.clock import wall_time
from skyledger.learning import forecasts
from skyledger.learning.evaluation import Evaluation
from skyledger.learning.linear import LinearModel
from skyledger.learning.patterns import compute_temperature_patterns
from skyledger.learning.queries import TEST_FROM
from skyledger.learning.regimes import FEATURES, cluster_weather_regimes
from skyledger.learning.seasons import fit_seasonal_curve
from skyledger.learning.symbols import impute_symbols
from skyledger.learning.unusual import score_daily_anomalies
from skyledger.plans.setup import standard_symbols
from skyledger.schemas import (
    DAY_KEY,
    HOUR_KEY,
    MEASURES,
    PRECIPITATION,
    PRESSURE,
    SYMBOL,
    TEMPERATURE,
    WIND_SPEED,
)
from skyledger.sources.snapshot import read_table
from tests.support import (
    make_fact_df,
    hour,
    make_locations_df,
    reading,
    collect_sorted_rows,
)


@pytest.fixture
def sample(spark, data_dir):
    return read_table(spark, data_dir, "weather_fact")


@pytest.fixture
def awkward(spark, awkward_dir):
    return read_table(spark, awkward_dir, "weather_fact")


def brute_force_hourly_max(fact_df, *columns: str) -> dict[tuple, list]:
    """Compute the maximum of each column per location-hour in plain Python."""
    rows_by_key = defaultdict(list)
    for row in collect_sorted_rows(fact_df, *HOUR_KEY, *columns):
        if None not in row[:2]:
            rows_by_key[row[:2]].append(row[2:])
    return {
        key: [
            max(set(values) - {None}, default=None)
            for values in zip(*rows, strict=True)
        ]
        for key, rows in rows_by_key.items()
    }


def get_lagged_pairs(fact_df, column: str, lead: int) -> list[tuple]:
    """Return test-set location-hours with non-null current and ``lead``-hour lagged values."""
    hourly_max = {
        key: value for key, (value,) in brute_force_hourly_max(fact_df, column).items()
    }
    pairs = (
        (i, ts, hourly_max[i, ts], hourly_max.get((i, ts - timedelta(hours=lead))))
        for i, ts in hourly_max
    )
    return [pair for pair in pairs if pair[1] >= TEST_FROM and None not in pair]


def run_and_check_temperature_forecast(fact_df, model_dir: str) -> Evaluation:
    result = forecasts.forecast_temperature(fact_df, TEST_FROM, model_dir)
    rows = collect_sorted_rows(result.predictions)
    assert [row[:-1] for row in rows] == get_lagged_pairs(fact_df, TEMPERATURE, 6)
    assert result.model == pytest.approx(
        np.mean([abs(row[4] - row[2]) for row in rows])
    )
    return result


def run_and_check_rain_forecast(fact_df, model_dir: str) -> Evaluation:
    result = forecasts.forecast_rain(fact_df, TEST_FROM, model_dir)
    rows = collect_sorted_rows(result.predictions)
    cases = get_lagged_pairs(fact_df, PRECIPITATION, 3)
    assert [row[:-1] for row in rows] == [
        (i, ts, amount >= 0.1) for i, ts, amount, _ in cases
    ]
    assert all(0 <= row[-1] <= 1 for row in rows)
    return result


def test_temperature_forecast_beats_persistence_baseline(sample, tmp_path):
    result = run_and_check_temperature_forecast(sample, f"{tmp_path}/model")
    assert result.model <= 0.7 * result.baseline


def test_rain_forecast_beats_base_rate(sample, tmp_path):
    result = run_and_check_rain_forecast(sample, f"{tmp_path}/model")
    assert result.model <= 0.9 * result.baseline


def test_saved_temperature_model_reproduces_predictions(spark, awkward, tmp_path):
    result = run_and_check_temperature_forecast(awkward, f"{tmp_path}/model")

    loaded_model = LinearModel.load(spark, f"{tmp_path}/model")
    predictions_df = forecasts.predict_temperature(
        loaded_model, forecasts.temperature_cases(awkward)
    )

    assert [
        row for row in collect_sorted_rows(predictions_df) if row[1] >= TEST_FROM
    ] == collect_sorted_rows(result.predictions)


def test_saved_rain_model_reproduces_predictions(awkward, tmp_path):
    result = run_and_check_rain_forecast(awkward, f"{tmp_path}/model")

    loaded_model = PipelineModel.load(f"{tmp_path}/model")
    predictions_df = forecasts.predict_rain(loaded_model, forecasts.rain_cases(awkward))

    assert [
        row for row in collect_sorted_rows(predictions_df) if row[1] >= TEST_FROM
    ] == collect_sorted_rows(result.predictions)


@pytest.mark.parametrize(
    ("cases_of", "lead"), [(forecasts.temperature_cases, 6), (forecasts.rain_cases, 3)]
)
def test_features_do_not_leak_data_newer_than_lead_time(spark, cases_of, lead):
    def make_history(location_id: int, changed_from: int) -> list[dict]:
        values = (
            (offset, 1.0 + offset % 5 + 7 * (offset >= changed_from))
            for offset in range(60)
        )
        return [
            reading(location_id, offset, **dict.fromkeys(MEASURES, value))
            for offset, value in values
        ]

    cases_df = cases_of(
        make_fact_df(
            spark,
            make_history(1, 99)
            + make_history(2, 41 - lead)
            + make_history(3, 40 - lead),
        )
    )

    feature_cols = [name for name in cases_df.columns if name.startswith("input_")]
    hour_40_df = cases_df.filter(col("validdate") == wall_time(hour(40)))
    baseline, changed_after_cutoff, changed_at_cutoff = (
        row[1:] for row in collect_sorted_rows(hour_40_df, "location_id", *feature_cols)
    )
    assert baseline == changed_after_cutoff != changed_at_cutoff


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    fact_df = make_fact_df(
        spark, [reading(t_2m_c=3.0, lon=None), reading(at=6, t_2m_c=9.0, lon=None)]
    )

    result = forecasts.forecast_temperature(fact_df, hour(0), str(tmp_path / "model"))

    assert collect_sorted_rows(result.predictions) == [(1, hour(6), 9, 3, 3)]


def run_and_check_imputation(fact_df, symbols_df) -> Evaluation:
    codes = {code for (code,) in collect_sorted_rows(symbols_df, "symbol_code")} - {
        None
    }
    expected = [
        (i, ts, code if code in codes else None)
        for (i, ts), (code, *measures) in brute_force_hourly_max(
            fact_df, SYMBOL, *MEASURES
        ).items()
        if None not in measures and (code not in codes or ts.day % 5 == 0)
    ]
    result = impute_symbols(fact_df, symbols_df)
    rows = collect_sorted_rows(result.predictions)
    assert [row[:-1] for row in rows] == expected
    assert {row[-1] for row in rows} <= codes
    return result


def test_symbol_imputation_beats_majority_class_baseline(spark, sample, data_dir):
    result = run_and_check_imputation(
        sample, read_table(spark, data_dir, "weather_symbols")
    )
    assert result.model >= result.baseline + 0.05


def test_every_unlabelled_or_held_out_hour_gets_a_known_symbol(
    spark, awkward, awkward_dir
):
    run_and_check_imputation(awkward, read_table(spark, awkward_dir, "weather_symbols"))


def test_held_out_symbols_are_excluded_from_training(spark):
    measures = dict.fromkeys(MEASURES, 1.0)
    symbol_by_hour = {0: 4, 1: 101, 24: 9, 25: 9}
    rows = [
        reading(at=offset, weather_symbol_1h_idx=code, **measures)
        for offset, code in symbol_by_hour.items()
    ]

    result = impute_symbols(make_fact_df(spark, rows), standard_symbols(spark))

    assert collect_sorted_rows(result.predictions.drop(*HOUR_KEY)) == [
        (None, 4),
        (9, 4),
        (9, 4),
    ]
    with pytest.raises(ValueError, match="no labelled hours"):
        impute_symbols(make_fact_df(spark, rows[1:]), standard_symbols(spark))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_regime_clusters_are_compact_and_assign_days_to_nearest_centroid(request, data):
    fact_df, readings_by_day = request.getfixturevalue(data), defaultdict(list)
    measures = (TEMPERATURE, PRESSURE, PRECIPITATION, WIND_SPEED)
    for (location_id, ts), values in brute_force_hourly_max(fact_df, *measures).items():
        if None not in values:
            readings_by_day[location_id, ts.date()].append(values)
    readings_by_day = {
        key: readings
        for key, readings in readings_by_day.items()
        if len(readings) >= 18
    }
    features = np.array(
        [
            np.mean(readings, axis=0) * [1, 1, len(readings), 1]
            for readings in readings_by_day.values()
        ]
    )

    rows = collect_sorted_rows(
        cluster_weather_regimes(fact_df), *DAY_KEY, *FEATURES, "regime"
    )

    assert [row[:2] for row in rows] == list(readings_by_day)
    assert np.allclose([row[2:-1] for row in rows], features, rtol=1e-9, atol=1e-9)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    regimes = np.array([row[-1] for row in rows])
    assert set(regimes) == set(range(6))
    centroids = np.array(
        [features[regimes == regime].mean(axis=0) for regime in range(6)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((features - centroids[regimes]) ** 2).sum() <= (features**2).sum() / 2
    assert (nearest == regimes).mean() >= 0.95


def test_seasonal_curve_matches_numpy_least_squares_fit(spark):
    hours = np.arange(0, 9000, 7)
    angles = [math.tau * hours / period for period in (8766, 24)]
    design_matrix = np.column_stack(
        [hours**0, *(trig_fn(a) for a in angles for trig_fn in (np.sin, np.cos))]
    )
    values = design_matrix @ [10, 8, 1, 3, -2] + np.random.default_rng(0).normal(
        size=len(hours)
    )
    coefs, (rss,), *_ = np.linalg.lstsq(design_matrix, values)
    rows = [
        reading(1, int(offset), t_2m_c=value)
        for offset, value in zip(hours, values, strict=True)
    ]
    colder_duplicate = reading(1, 0, t_2m_c=-80.0)
    null_reading = reading(1, 1)
    noon_only = [reading(2, 24 * day + 12, t_2m_c=float(day % 9)) for day in range(365)]
    short_history = [reading(3, offset, t_2m_c=1.0) for offset in range(0, 4000, 7)]
    rows += [colder_duplicate, null_reading, *noon_only, *short_history]

    curves_df = fit_seasonal_curve(make_fact_df(spark, rows))

    expected_stats = (
        coefs[0],
        math.hypot(*coefs[1:3]),
        math.hypot(*coefs[3:]),
        (rss / len(hours)) ** 0.5,
    )
    fitted_row, underdetermined_row = collect_sorted_rows(curves_df)
    assert fitted_row == pytest.approx((1, len(hours), *expected_stats), rel=1e-9)
    assert underdetermined_row == (2, 365, None, None, None, None)


def test_anomaly_score_is_relative_to_location_and_season(spark):
    rng = np.random.default_rng(0)
    rows = [reading(9, t_2m_c=1.0), reading(None), reading(at=None)]
    for location_id, base_temp in ((1, 0), (2, 30)):
        for day in range(200):
            # The cold location's day-20 spike is no warmer than its summer or the warm location.
            mean = (
                base_temp
                + day / 8
                + rng.normal()
                + 18 * ((location_id, day) == (1, 20))
            )
            measures = {"t_2m_c": mean, "msl_pressure_hpa": rng.normal(1010, 5)}
            rows += [reading(location_id, 24 * day + h, **measures) for h in range(24)]

    unscored_row, *normal_rows, top_anomaly = collect_sorted_rows(
        score_daily_anomalies(make_fact_df(spark, rows)),
        *("score", "location_id", "observation_date", "leading_feature"),
    )

    assert unscored_row == (None, 9, hour(0).date(), None)
    assert top_anomaly[1:] == (1, hour(24 * 20).date(), "avg_t_c")
    assert len(normal_rows) == 399 and normal_rows[-1][0] < 4 < top_anomaly[0]


def test_temperature_patterns_reconstruct_long_gap_and_short_history(spark):
    rng = np.random.default_rng(0)
    days = np.arange(120)
    seasonality = np.cos(days / 30)
    daily_anomalies = rng.normal(size=len(days))
    latitudes = np.linspace(10, 60, 12)
    ground_truth = (
        25
        - latitudes[:, None] / 3
        + np.outer(latitudes / 4, seasonality)
        + 2 * daily_anomalies
    )
    observed_mask = np.ones(ground_truth.shape, bool)
    observed_mask[3, 40:80] = observed_mask[7, :100] = False
    rows = [
        reading(
            location_idx + 1,
            24 * day + h,
            t_2m_c=ground_truth[location_idx, day] + rng.normal(0, 0.5),
        )
        for location_idx, day in np.argwhere(observed_mask).tolist()
        for h in range(24)
    ]
    outlier_duplicate = reading(1, t_2m_c=999.0)
    rows += [
        outlier_duplicate,
        *rows[:100],
        reading(None, t_2m_c=1.0),
        reading(at=None),
    ]
    coordinates = [(float(latitude), 0.0) for latitude in latitudes]
    locations_df = make_locations_df(spark, [*coordinates, (None, None)])

    patterns, reconstructed_df = compute_temperature_patterns(
        make_fact_df(spark, rows), locations_df
    )

    rows = collect_sorted_rows(
        reconstructed_df, "location_id", "observation_date", "reconstructed_c", "origin"
    )
    error = np.abs(
        np.reshape([row[2] for row in rows], ground_truth.shape) - ground_truth
    )
    origin = np.reshape([row[3] for row in rows], ground_truth.shape)
    assert set(origin[3, 40:80]) == {"gap"} and error[3, 40:80].mean() < 0.5
    assert set(origin[7, :100]) == {"extension"} and error[7, :100].mean() < 1
    assert patterns.shares[:2].sum() > 0.99
    dates = {
        day for (day,) in collect_sorted_rows(patterns.table(spark), "observation_date")
    }
    assert dates == {hour(0).date() + timedelta(int(day)) for day in days}


@pytest.mark.parametrize(
    "spans",
    [[(0, 40), (0, 40), (35, 50), (42, 50)], [(0, 60), (50, 70), (55, 75), (80, 81)]],
)
def test_all_observed_days_are_reconstructed_regardless_of_history_length(spark, spans):
    observed = [
        (location_id, day)
        for location_id, span in enumerate(spans, 1)
        for day in range(*span)
    ]
    rows = [
        reading(
            location_id, 24 * day + h, t_2m_c=location_id + 5 * float(np.sin(day / 3))
        )
        for location_id, day in observed
        for h in range(24)
    ]
    locations_df = make_locations_df(
        spark, [(50.0, float(i)) for i in range(len(spans))]
    )

    patterns, reconstructed_df = compute_temperature_patterns(
        make_fact_df(spark, rows), locations_df
    )

    assert len(patterns.shares) == len(spans)
    assert np.isfinite(
        np.array(collect_sorted_rows(reconstructed_df, "reconstructed_c"), float)
    ).all()
    pairs = np.array(
        collect_sorted_rows(
            reconstructed_df.filter("origin = 'observed'"),
            "observed_c",
            "reconstructed_c",
        )
    )
    assert len(pairs) == len(observed) and np.abs(pairs[:, 0] - pairs[:, 1]).mean() < 1
