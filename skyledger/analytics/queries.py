"""Entry points that run the weather reports on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import rain, star, summaries, temperature, wind
from skyledger.sources.snapshot import read_table, read_tables
from skyledger.warehouse import sandbox


def hourly_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wide table of fact rows joined to their dimensions."""
    tables = read_tables(
        spark, data_dir, "weather_fact", "location_dim", "weather_symbols"
    )
    return star.publish_hourly_star(sandbox.staging(spark), *tables)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lows, highs and totals per location."""
    return summaries.build_daily_summary(read_table(spark, data_dir, "weather_fact"))


def daily_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent weather condition per location and day."""
    tables = read_tables(spark, data_dir, "weather_fact", "weather_symbols")
    return summaries.compute_daily_condition(*tables)


def weekly_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekday and weekend weather per location and week."""
    return summaries.build_weekly_calendar_summary(
        read_table(spark, data_dir, "weather_fact")
    )


def monthly_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly weather by city, by country and overall."""
    tables = read_tables(spark, data_dir, "weather_fact", "location_dim")
    return summaries.build_monthly_geography_rollup(*tables)


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's temperature as a regular hourly series."""
    return temperature.fill_temperature_gaps(
        read_table(spark, data_dir, "weather_fact")
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date heating and cooling degree days."""
    return temperature.compute_degree_days(read_table(spark, data_dir, "weather_fact"))


def hourly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature normals per location, calendar month and hour of day."""
    return temperature.compute_hourly_normals(
        read_table(spark, data_dir, "weather_fact")
    )


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily high with the previous 30 days and flag record highs."""
    return temperature.compute_temperature_anomaly(
        read_table(spark, data_dir, "weather_fact")
    )


def daily_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean wind vector."""
    return wind.compute_daily_wind_vector(read_table(spark, data_dir, "weather_fact"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency by direction and speed class."""
    return wind.compute_wind_rose(read_table(spark, data_dir, "weather_fact"))


def rolling_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 24-hour and 72-hour precipitation."""
    return rain.compute_rolling_precipitation(
        read_table(spark, data_dir, "weather_fact")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's rain events with their duration, total and peak."""
    return rain.find_rain_events(read_table(spark, data_dir, "weather_fact"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more consecutive dry days."""
    return rain.find_dry_spells(read_table(spark, data_dir, "weather_fact"))


def wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wettest location-days per country and month."""
    return rain.rank_wettest_days(
        *read_tables(spark, data_dir, "weather_fact", "location_dim")
    )


def ground_wetness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily water balance per location."""
    return rain.compute_ground_wetness(read_table(spark, data_dir, "weather_fact"))
