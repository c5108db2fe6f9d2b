"""Entry points that run the data quality checks against a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.dimensions import calendar
from skyledger.quality import (
    comparisons,
    coverage,
    freshness,
    integrity,
    profiles,
    readings,
)
from skyledger.sources.snapshot import read_table, read_tables

# Snapshots are static, so freshness is measured against a fixed time instead of the current time.
CHECKED_AT = datetime(2026, 1, 5, 10)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = CHECKED_AT,
    warn_after: int | None = 24,
    error_after: int | None = 48,
) -> DataFrame:
    """Check the freshness of the staging and production fact tables."""
    sources = [
        freshness.Source(
            name, read_table(spark, data_dir, table), warn_after, error_after
        )
        for name, table in (("staging", "weather_fact"), ("prod", "prod_weather_fact"))
    ]
    return freshness.source_freshness(sources, checked_at)


def location_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECKED_AT
) -> DataFrame:
    """Classify each location as fresh, stale or never loaded."""
    locations, fact = read_tables(spark, data_dir, "location_dim", "weather_fact")
    return freshness.location_freshness(locations, fact, checked_at)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the dimension and fact tables."""
    tables = read_tables(
        spark, data_dir, "location_dim", "weather_symbols", "weather_fact"
    )
    return integrity.primary_key_check(*tables)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension row."""
    tables = read_tables(
        spark, data_dir, "weather_fact", "location_dim", "weather_symbols"
    )
    return integrity.orphan_check(*tables, calendar(spark))


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids that refer to the same place as a lower id."""
    return integrity.duplicate_locations(read_table(spark, data_dir, "location_dim"))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible values in the landing table."""
    return readings.range_check(read_table(spark, data_dir, "weather_landing"))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive hours in which a measure is constant."""
    return readings.stuck_readings(read_table(spark, data_dir, "weather_fact"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose temperature spikes above or below both adjacent hours."""
    return readings.temperature_spikes(read_table(spark, data_dir, "weather_fact"))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness per location and date."""
    return coverage.daily_completeness(read_table(spark, data_dir, "weather_fact"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request windows needed to backfill every missing hour."""
    return coverage.backfill_plan(
        *read_tables(spark, data_dir, "weather_fact", "location_dim")
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where duplicate hours inflate daily precipitation, and by how much."""
    return coverage.duplicate_inflation(read_table(spark, data_dir, "weather_fact"))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations and location-hours per day."""
    return coverage.estimate_coverage(read_table(spark, data_dir, "weather_fact"))


def approx_skewed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for a large share of a month's rows due to refetching."""
    return coverage.find_skewed_locations(read_table(spark, data_dir, "weather_fact"))


def reconcile_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the staging and production fact tables."""
    facts = read_tables(spark, data_dir, "weather_fact", "prod_weather_fact")
    return comparisons.reconcile_environments(*facts)


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much landing values differ from the same hours in the fact table."""
    tables = read_tables(spark, data_dir, "weather_fact", "weather_landing")
    return comparisons.revision_report(*tables)


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summary statistics for each measure."""
    return profiles.fact_profile(read_table(spark, data_dir, "weather_fact"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per country and month."""
    return profiles.measure_quantiles(
        *read_tables(spark, data_dir, "weather_fact", "location_dim")
    )
