"""Wind reports. Speed and direction are treated as a single reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    degrees,
    floor,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    struct,
    when,
)

from skyledger.functions.clock import date_of
from skyledger.operators.hours import filter_not_null
from skyledger.schemas import DAY_KEY, HOUR_KEY, WIND_DIRECTION, WIND_SPEED

NUM_SECTORS = 16
CALM_SECTOR = -1

# Exclusive upper bound of each class, in m/s. Speeds at or above the last bound are "strong".
SPEED_CLASSES = (("calm", 0.5), ("light", 4.0), ("moderate", 8.0))

# Vector magnitudes and angles from north below these tolerances are floating-point noise.
_SPEED_TOLERANCE_MS = 1e-9
_NORTH_TOLERANCE_DEGREES = 1e-7


def get_hourly_wind(fact: DataFrame) -> DataFrame:
    """Deduplicate to the maximum valid (``speed``, ``direction``) pair per location-hour."""
    return (
        filter_not_null(fact, *HOUR_KEY, WIND_DIRECTION)
        .filter(col(WIND_SPEED) >= 0)
        .groupBy(*HOUR_KEY)
        .agg(F.max(struct(WIND_SPEED, WIND_DIRECTION)).alias("wind"))
        .select(
            *HOUR_KEY,
            col("wind")[WIND_SPEED].alias("speed"),
            (col("wind")[WIND_DIRECTION] % 360).alias("direction"),
        )
    )


def compute_daily_wind_vector(fact: DataFrame) -> DataFrame:
    """Compute each location-day's vector mean wind, so that 350 and 10 degrees average to north."""
    speed = col("speed")
    angle = radians("direction")
    daily = (
        get_hourly_wind(fact)
        .groupBy("location_id", date_of("validdate").alias("observation_date"))
        .agg(
            count("*").alias("hour_count"),
            avg(speed).alias("mean_speed_ms"),
            avg(speed * sin(angle)).alias("east"),
            avg(speed * cos(angle)).alias("north"),
        )
    )
    magnitude = hypot("east", "north")
    signed_bearing = degrees(atan2("east", "north"))
    bearing = when(F.abs(signed_bearing) <= _NORTH_TOLERANCE_DEGREES, 0.0).otherwise(
        pmod(signed_bearing, 360)
    )
    is_nonzero = magnitude >= _SPEED_TOLERANCE_MS
    return daily.select(
        *DAY_KEY,
        "hour_count",
        "mean_speed_ms",
        when(is_nonzero, magnitude).otherwise(0.0).alias("vector_speed_ms"),
        when(is_nonzero, bearing).alias("direction_d"),
    )


def compute_wind_rose(fact: DataFrame) -> DataFrame:
    """Compute each location's share of hours by compass sector and speed class (sector 0 is north)."""
    speed_class = coalesce(
        *(when(col("speed") < limit, name) for name, limit in SPEED_CLASSES),
        lit("strong"),
    )
    half_sectors = floor(col("direction") / (180 / NUM_SECTORS))
    sector = pmod(floor((half_sectors + 1) / 2), NUM_SECTORS).cast("int")
    return (
        get_hourly_wind(fact)
        .groupBy(
            "location_id",
            when(speed_class == "calm", CALM_SECTOR).otherwise(sector).alias("sector"),
            speed_class.alias("speed_class"),
        )
        .agg(count("*").alias("hour_count"))
        .withColumn(
            "share",
            col("hour_count")
            / F.sum("hour_count").over(Window.partitionBy("location_id")),
        )
    )
