"""Weather by day, week and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    grouping,
    lag,
    pmod,
    struct,
    try_divide,
    weekofyear,
    when,
    year,
)

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    hour_number_to_timestamp,
    is_weekend,
    month_start,
    week_start,
)
from skyledger.operators.dimensions import location_labels, symbol_conditions
from skyledger.operators.hours import (
    BLOCK_HOURS,
    deduplicate_hours,
    filter_not_null,
    pack_hours,
    unpack_hours,
)
from skyledger.operators.joins import lookup_join
from skyledger.schemas import (
    DAY_KEY,
    PRECIPITATION,
    SYMBOL,
    TEMPERATURE,
    WET_HOUR_MM,
    WIND_SPEED,
)


def build_daily_summary(fact: DataFrame) -> DataFrame:
    """Each location-day's low, high, mean, warmest hour, precipitation and strongest wind."""
    columns = [TEMPERATURE, PRECIPITATION, WIND_SPEED]
    high = array_max(TEMPERATURE)
    blocks = pack_hours(fact, columns).withColumns(
        {
            "block": pmod("block_start", HOURS_PER_DAY),
            "warmest": col("block_start") + array_position(TEMPERATURE, high) - 1,
        }
    )

    # A high and its hour for each of the day's few blocks are plain numbers, which keeps the
    # aggregation a hashed one.
    def warmest_if_in(block: int) -> Column:
        block_high, hour = (
            F.max(when(col("block") == block, col(name)))
            for name in (TEMPERATURE, "warmest")
        )
        return when(block_high == F.max(TEMPERATURE), hour)

    warmest = coalesce(*map(warmest_if_in, range(0, HOURS_PER_DAY, BLOCK_HOURS)))
    hours = unpack_hours(blocks, columns)
    return hours.groupBy(*DAY_KEY).agg(
        count("*").alias("hour_count"),
        F.min(TEMPERATURE).alias("min_t_c"),
        F.max(TEMPERATURE).alias("max_t_c"),
        avg(TEMPERATURE).alias("avg_t_c"),
        hour_number_to_timestamp(warmest).alias("warmest_hour"),
        F.sum(PRECIPITATION).alias("total_precip_mm"),
        count_if(col(PRECIPITATION) >= WET_HOUR_MM).alias("wet_hours"),
        F.max(WIND_SPEED).alias("max_wind_ms"),
    )


def compute_daily_condition(fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each location-day's most frequent condition; of equally frequent ones, the first by name."""
    hours = deduplicate_hours(filter_not_null(fact, SYMBOL), [SYMBOL])
    per_symbol = hours.groupBy(*DAY_KEY, SYMBOL).count()
    per_condition = (
        lookup_join(per_symbol, symbol_conditions(symbols), [SYMBOL])
        .groupBy(*DAY_KEY, "main_condition")
        .agg(F.sum("count").alias("hours"))
    )
    known = col("main_condition").isNotNull()
    known_hours = when(known, col("hours")).otherwise(0)
    prevailing = F.min(when(known, struct(-col("hours"), "main_condition")))
    return per_condition.groupBy(*DAY_KEY).agg(
        prevailing["main_condition"].alias("main_condition"),
        F.max(known_hours).alias("condition_hours"),
        F.sum(known_hours).alias("known_hours"),
        F.sum(col("hours") - known_hours).alias("unknown_hours"),
    )


def build_weekly_calendar_summary(fact: DataFrame) -> DataFrame:
    """Weekdays and weekend of each location's ISO weeks, and the change from the week before."""
    day = col("observation_date")
    monday = col("monday")
    weeks = (
        deduplicate_hours(fact, [TEMPERATURE, PRECIPITATION])
        .withColumns({"monday": week_start(day), "is_weekend": is_weekend(day)})
        .groupBy("location_id", "monday", "is_weekend")
        .agg(
            count("*").alias("hour_count"),
            avg(TEMPERATURE).alias("avg_t_c"),
            F.sum(PRECIPITATION).alias("total_precip_mm"),
        )
    )
    series = Window.partitionBy("location_id", "is_weekend").orderBy(monday)
    follows = datediff(monday, lag(monday).over(series)) == 7
    return weeks.select(
        "location_id",
        # An ISO week belongs to the year of its Thursday.
        year(date_add(monday, 3)).alias("iso_year"),
        weekofyear(monday).alias("week_of_year"),
        "is_weekend",
        "hour_count",
        "avg_t_c",
        "total_precip_mm",
        when(follows, col("avg_t_c") - lag("avg_t_c").over(series)).alias("t_change_c"),
    )


def build_monthly_geography_rollup(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly weather per city, per country and overall, told apart by ``area_level``.

    Hours are first reduced to sums per location and month. Only those are joined and rolled up, and
    counting them counts the distinct locations.
    """

    def mean(measure: str) -> Column:
        return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))

    averaged = (TEMPERATURE, PRECIPITATION)
    months = (
        deduplicate_hours(fact, [*averaged, WIND_SPEED])
        .groupBy("location_id", month_start("observation_date").alias("month_start"))
        .agg(
            count("*").alias("hours"),
            *(F.sum(measure).alias(f"{measure}_sum") for measure in averaged),
            *(count(measure).alias(f"{measure}_count") for measure in averaged),
            F.max(WIND_SPEED).alias("wind"),
        )
    )
    levels = [
        ["month_start", "country", "city"],
        ["month_start", "country"],
        ["month_start"],
    ]
    area_level = (
        when(grouping("country") == 1, "all")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    areas = (
        months.join(location_labels(locations), "location_id", "left")
        .groupingSets(levels, "country", "city", "month_start")
        .agg(
            area_level.alias("area_level"),
            count("*").alias("locations"),
            F.sum("hours").alias("hour_count"),
            mean(TEMPERATURE).alias("avg_t_c"),
            mean(PRECIPITATION).alias("avg_hourly_precip_mm"),
            F.max("wind").alias("max_wind_ms"),
        )
    )
    return areas.select("area_level", *areas.drop("area_level").columns)
