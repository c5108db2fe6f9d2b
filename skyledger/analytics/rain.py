"""Precipitation reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    hour_number_to_timestamp,
    month_start,
)
from skyledger.operators.dimensions import location_countries
from skyledger.operators.hours import (
    BLOCK_HOURS,
    lag_block,
    deduplicate_hours,
    filter_not_null,
    hours_by_location,
    pack_hours,
    unpack_hours,
)
from skyledger.operators.series import (
    location_window,
    fill_missing_dates,
    with_run_number,
)
from skyledger.schemas import (
    DAY_KEY,
    MIN_HOURS_PER_DAY,
    PRECIPITATION,
    TEMPERATURE,
    WET_HOUR_MM,
)

DRY_DAY_MM = 1.0

# Bucket model: the ground starts at half capacity and loses water in proportion to the daily high.
GROUND_CAPACITY_MM = 100.0
INITIAL_GROUND_WATER_MM = 50.0
LOSS_MM_PER_DEGREE = 0.25


def compute_daily_totals(fact: DataFrame) -> DataFrame:
    """Compute the number of non-null ``hours`` and the ``total_precip_mm`` per location and day.

    The total is rounded to six decimals so that summation order cannot affect comparisons.
    """
    return (
        deduplicate_hours(filter_not_null(fact, PRECIPITATION), [PRECIPITATION])
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.round(F.sum(PRECIPITATION), 6).alias("total_precip_mm"),
        )
    )


def compute_rolling_precipitation(
    fact: DataFrame, window_days: Sequence[int] = (1, 3)
) -> DataFrame:
    """Compute trailing precipitation per location-hour, by default over 24 and 72 clock hours.

    Spark recomputes a sliding frame for every row, so the frames slide over blocks of hours. Each
    window covers the current block through this hour, the preceding full blocks, and the tail of the
    oldest block. Nothing is subtracted, so an outlier only affects the windows that contain it.
    """
    spans = [num_days * HOURS_PER_DAY for num_days in window_days]
    slots = range(BLOCK_HOURS)
    window = location_window("block_start")
    block_values = [get(PRECIPITATION, slot) for slot in slots]

    window_columns, metrics = {}, []
    for span in spans:
        full_blocks_window = window.rangeBetween(BLOCK_HOURS - span, -BLOCK_HOURS)
        window_columns[f"sum_{span}"] = F.sum("block_sum").over(full_blocks_window)
        window_columns[f"count_{span}"] = F.sum("block_count").over(full_blocks_window)
        window_columns[f"oldest_{span}"] = lag_block(PRECIPITATION, span)

        boundary_values = [
            when(slot <= col("slot"), block_values[slot]).otherwise(
                get(f"oldest_{span}", slot)
            )
            for slot in slots
        ]
        count = zeroifnull(f"count_{span}") + _count(boundary_values)
        total = when(count > 0, _sum([col(f"sum_{span}"), *boundary_values]))
        metrics += [total.alias(f"precip_{span}h_mm"), count.alias(f"hours_{span}h")]

    blocks = (
        pack_hours(fact, [PRECIPITATION])
        .withColumns(
            {"block_sum": _sum(block_values), "block_count": _count(block_values)}
        )
        .withColumns(window_columns)
    )
    return unpack_hours(blocks, []).select("location_id", "validdate", *metrics)


def find_rain_events(fact: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each location's wet hours: one row per run at most ``max_gap_hours`` apart."""
    wet_hours = hours_by_location(
        fact.filter(col(PRECIPITATION) >= WET_HOUR_MM), [PRECIPITATION]
    )
    peak_hour = max_by("hour_no", struct(PRECIPITATION, -col("hour_no")))
    return (
        with_run_number(wet_hours, "hour_no", max_gap=max_gap_hours)
        .groupBy("location_id", "run_no")
        .agg(
            hour_number_to_timestamp(F.min("hour_no")).alias("first_hour"),
            hour_number_to_timestamp(F.max("hour_no")).alias("last_hour"),
            F.count("*").alias("wet_hours"),
            F.sum(PRECIPITATION).alias("total_mm"),
            F.max(PRECIPITATION).alias("peak_mm"),
            hour_number_to_timestamp(peak_hour).alias("peak_hour"),
        )
        .drop("run_no")
    )


def find_dry_spells(fact: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` dry days. A day with too few hours ends a run."""
    next_day_known = (
        lead("day_no").over(location_window("day_no")).eqNullSafe(col("day_no") + 1)
    )
    dry_days = (
        compute_daily_totals(fact)
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .withColumn("day_no", unix_date("observation_date"))
        .withColumn("next_day_known", next_day_known)
        .filter(col("total_precip_mm") < DRY_DAY_MM)
    )
    return (
        with_run_number(dry_days, "day_no")
        .groupBy("location_id", "run_no")
        .agg(
            F.min("observation_date").alias("first_day"),
            F.max("observation_date").alias("last_day"),
            F.count("*").alias("day_count"),
            max_by("next_day_known", "day_no").alias("ended_by_rain"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run_no")
    )


def rank_wettest_days(
    fact: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` wettest location-days per country and month.

    Spark keeps only each task's top rows before the shuffle, so large countries do not cause skew.
    """
    rank_window = Window.partitionBy("country", "month_start").orderBy(
        desc("total_precip_mm"), "observation_date", "location_id"
    )
    return (
        compute_daily_totals(fact)
        .filter(col("total_precip_mm") > 0)
        .join(location_countries(locations), "location_id", "left")
        .withColumn("month_start", month_start("observation_date"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("country", "month_start", "rank_no", *DAY_KEY, "total_precip_mm")
    )


def compute_ground_wetness(fact: DataFrame) -> DataFrame:
    """Compute the soil water level and runoff for every day of each location's history.

    Each level depends on the previous one and is clamped, which no window function can express.
    However, a month reduces to a single step: add its net gain, then clamp between the closing
    levels reached from an empty and a full bucket. A fold over months therefore gives each month's
    opening level, and a fold over that month's days gives the daily levels.
    """
    loss = greatest(F.max(TEMPERATURE), lit(0.0)) * LOSS_MM_PER_DEGREE
    daily = (
        hours_by_location(fact, [PRECIPITATION, TEMPERATURE])
        .groupBy(*DAY_KEY)
        .agg(F.sum(PRECIPITATION).alias("gain_mm"), loss.alias("loss_mm"))
    )
    day = struct("observation_date", "gain_mm", "loss_mm")
    monthly = (
        fill_missing_dates(daily)
        .fillna(0.0, ["gain_mm", "loss_mm"])
        .groupBy("location_id", month_start("observation_date").alias("month"))
        .agg(sort_array(collect_list(day)).alias("days"))
    )
    day_opening_level = _compute_closing_level(
        F.slice("days", 1, col("days_before")), col("opening")
    )
    return (
        _with_opening_level(monthly)
        .select("*", posexplode("days").alias("days_before", "day"))
        .withColumn("water", _apply_daily_balance(day_opening_level, col("day")))
        .select(
            "location_id",
            "day.*",
            _clamp_to_capacity(col("water")).alias("level_mm"),
            greatest(col("water") - GROUND_CAPACITY_MM, lit(0.0)).alias("runoff_mm"),
        )
    )


def _sum(values: Sequence[Column]) -> Column:
    return sum(coalesce(value, lit(0.0)) for value in values)


def _count(values: Sequence[Column]) -> Column:
    return sum(value.isNotNull().cast("int") for value in values)


def _apply_daily_balance(level: Column, day: Column) -> Column:
    return level + day["gain_mm"] - day["loss_mm"]


def _clamp_to_capacity(level: Column) -> Column:
    return least(greatest(level, lit(0.0)), lit(GROUND_CAPACITY_MM))


def _compute_closing_level(days: Column | str, opening_level: Column) -> Column:
    return aggregate(
        days,
        opening_level,
        lambda level, day: _clamp_to_capacity(_apply_daily_balance(level, day)),
    )


def _with_opening_level(monthly: DataFrame) -> DataFrame:
    def apply_monthly_balance(level: Column, month: Column) -> Column:
        return least(greatest(level + month["net"], month["lowest"]), month["highest"])

    monthly_balance = struct(
        aggregate("days", lit(0.0), _apply_daily_balance).alias("net"),
        _compute_closing_level("days", lit(0.0)).alias("lowest"),
        _compute_closing_level("days", lit(GROUND_CAPACITY_MM)).alias("highest"),
    )
    history_window = location_window("month").rowsBetween(Window.unboundedPreceding, -1)
    return (
        monthly.withColumn(
            "earlier", collect_list(monthly_balance).over(history_window)
        )
        .withColumn(
            "opening",
            aggregate("earlier", lit(INITIAL_GROUND_WATER_MM), apply_monthly_balance),
        )
        .drop("earlier")
    )
