"""Deduplicated dimension views and the calendar dimension.

The warehouse declares keys but does not enforce them. These views deterministically select one row
per key, so joins against them never fan out fact rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofyear,
    explode,
    lit,
    lower,
    make_date,
    month,
    sequence,
    struct,
    trim,
    weekofyear,
)

from skyledger.functions.clock import day_of_week, is_weekend
from skyledger.functions.geo import is_valid_coordinate

CALENDAR_YEAR = 2025

PLACE_KEY = ("place_city", "place_address", "place_country")


def with_place_key(df: DataFrame) -> DataFrame:
    """Add the place key columns: city, address and country, trimmed and lowercased."""
    return df.withColumns(
        {key: lower(trim(key.removeprefix("place_"))) for key in PLACE_KEY}
    )


def location_labels(locations: DataFrame) -> DataFrame:
    """Return one ``city`` and ``country`` per location: the minimum (country, city), nulls last."""
    label = struct(
        col("country").isNull().alias("no_country"),
        "country",
        col("city").isNull().alias("no_city"),
        "city",
    )
    return (
        locations.groupBy("location_id")
        .agg(F.min(label).alias("label"))
        .select("location_id", "label.city", "label.country")
    )


def location_countries(locations: DataFrame) -> DataFrame:
    """Return the minimum non-null ``country`` per location."""
    return locations.groupBy("location_id").agg(F.min("country").alias("country"))


def location_positions(locations: DataFrame) -> DataFrame:
    """Return the minimum valid (latitude, longitude) per location, dropping locations with none."""
    return (
        locations.filter(is_valid_coordinate("latitude", "longitude"))
        .groupBy("location_id")
        .agg(F.min(struct("latitude", "longitude")).alias("position"))
        .select("location_id", "position.*")
    )


def symbol_conditions(symbols: DataFrame) -> DataFrame:
    """Return the minimum non-null ``main_condition`` per symbol, using the fact table's join key."""
    return symbols.groupBy(col("symbol_code").alias("weather_symbol_1h_idx")).agg(
        F.min("main_condition").alias("main_condition")
    )


def calendar(spark: SparkSession, year: int = CALENDAR_YEAR) -> DataFrame:
    """Return one row per day of ``year``, with a ``date_id`` starting at 1."""
    days = days_of_years(spark.range(year, year + 1, numPartitions=1).toDF("year"))
    return days.select(dayofyear("date").cast("long").alias("date_id"), "*")


def days_of_years(years: DataFrame) -> DataFrame:
    """Explode each ``year`` into one row per day with calendar attributes, using ISO week numbers."""
    day = col("date")
    start = make_date("year", lit(1), lit(1))
    end = make_date("year", lit(12), lit(31))
    return years.select(explode(sequence(start, end)).alias("date")).select(
        day,
        F.year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        weekofyear(day).alias("week_of_year"),
        is_weekend(day).alias("is_weekend"),
    )
