"""Run the ML jobs on a snapshot directory. Models are saved to the scratch directory by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import forecasts, patterns, regimes, seasons, symbols, unusual
from skyledger.scratch import new_scratch_path
from skyledger.sources.snapshot import read_table, read_tables

TEST_FROM = datetime(2026, 1, 1)


def forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = TEST_FROM,
    model_dir: str = "",
) -> DataFrame:
    """Forecast temperature six hours ahead from ``test_from`` onwards, training on earlier data."""
    fact_df = read_table(spark, data_dir, "weather_fact")
    output_dir = model_dir or new_scratch_path(spark, "temperature-model")
    return forecasts.forecast_temperature(fact_df, test_from, output_dir).predictions


def predict_rain(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = TEST_FROM,
    model_dir: str = "",
) -> DataFrame:
    """Predict rain probability three hours ahead for the test period, training on earlier data."""
    fact_df = read_table(spark, data_dir, "weather_fact")
    output_dir = model_dir or new_scratch_path(spark, "rain-model")
    return forecasts.forecast_rain(fact_df, test_from, output_dir).predictions


def impute_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict symbols for held-out hours and hours with a missing or unknown symbol."""
    tables = read_tables(spark, data_dir, "weather_fact", "weather_symbols")
    return symbols.impute_symbols(*tables).predictions


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster location-days with enough hourly readings into six weather regimes."""
    return regimes.cluster_weather_regimes(read_table(spark, data_dir, "weather_fact"))


def seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit yearly and daily temperature cycles for each location with enough history."""
    return seasons.fit_seasonal_curve(read_table(spark, data_dir, "weather_fact"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each location-day, relative to its location and season."""
    return unusual.score_daily_anomalies(read_table(spark, data_dir, "weather_fact"))


def temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each location's daily mean temperature for all dates from shared patterns."""
    fact_df, locations_df = read_tables(spark, data_dir, "weather_fact", "location_dim")
    _, reconstructed_df = patterns.compute_temperature_patterns(fact_df, locations_df)
    return reconstructed_df
