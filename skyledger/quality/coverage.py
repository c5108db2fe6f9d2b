"""Coverage checks for missing hours, duplicate hours and skew in the fact table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    date_of,
    hour_number_to_timestamp,
    hour_number,
    month_start,
)
from skyledger.operators.hours import (
    aggregate_hours,
    filter_not_null,
    hours_by_location,
)
from skyledger.operators.series import location_window, fill_missing_dates
from skyledger.schemas import DAY_KEY, HOUR_KEY, MEASURES, PRECIPITATION
from skyledger.sources.runs import WINDOW_HOURS

# 2^15 HyperLogLog registers give a standard error of 0.6 percent at about 16 kB per sketch.
_SKETCH_BITS = 15


def daily_completeness(fact: DataFrame) -> DataFrame:
    """Count hours present and hours with all measures per location-day, including empty days.

    Each day's hours are encoded as a bitmask, which deduplicates them in a single aggregation.
    """
    hour_bit = expr("shiftleft(1, hour(validdate))")
    measure_masks = (
        bit_or(when(col(m).isNotNull(), col("hour_bit"))) for m in MEASURES
    )
    complete_mask = reduce(Column.bitwiseAND, measure_masks)
    daily_df = (
        filter_not_null(fact, *HOUR_KEY)
        .withColumn("hour_bit", hour_bit)
        .groupBy("location_id", date_of("validdate").alias("observation_date"))
        .agg(
            bit_count(bit_or("hour_bit")).cast("long").alias("hours_present"),
            bit_count(complete_mask).cast("long").alias("hours_complete"),
        )
    )
    status = (
        when(col("hours_complete") == HOURS_PER_DAY, "complete")
        .when(col("hours_present") == 0, "empty")
        .otherwise("partial")
    )
    return fill_missing_dates(daily_df).fillna(0).withColumn("status", status)


def backfill_plan(
    fact: DataFrame, locations: DataFrame, hours_per_request: int = WINDOW_HOURS + 1
) -> DataFrame:
    """Return request windows covering each known location's gaps, up to the latest fact hour."""
    max_hour = (
        filter_not_null(fact, *HOUR_KEY).agg(hour_number(F.max("validdate"))).scalar()
    )
    next_present = coalesce(
        lead("hour_no").over(location_window("hour_no")), max_hour + 1
    )
    gap_start = col("first")
    gap_end = col("last")
    window_start = col("start")
    window_end = least(window_start + hours_per_request - 1, gap_end)
    return (
        hours_by_location(fact, [])
        .withColumns({"first": col("hour_no") + 1, "last": next_present - 1})
        .filter(gap_start <= gap_end)
        .join(locations.select("location_id").distinct(), "location_id", "left_semi")
        .withColumn(
            "start", explode(sequence(gap_start, gap_end, lit(hours_per_request)))
        )
        .select(
            "location_id",
            hour_number_to_timestamp(window_start).alias("window_start"),
            hour_number_to_timestamp(window_end).alias("window_end"),
            (window_end - window_start + 1).alias("request_hours"),
            (gap_end - gap_start + 1).alias("gap_hours"),
        )
    )


def duplicate_inflation(fact: DataFrame) -> DataFrame:
    """Compute the excess precipitation caused by duplicate hours for each affected location-day."""
    hourly_df = aggregate_hours(
        fact,
        count("*").alias("copies"),
        F.sum(PRECIPITATION).alias("loaded"),
        F.min(PRECIPITATION).alias("least"),
        F.max(PRECIPITATION).alias("greatest"),
    )
    return (
        hourly_df.groupBy(*DAY_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("hour_count"),
            count_if(col("least") != col("greatest")).alias("conflicting_hours"),
            F.sum("loaded").alias("loaded_precip_mm"),
            F.sum("greatest").alias("clean_precip_mm"),
            F.sum(col("loaded") - col("greatest")).alias("excess_mm"),
        )
        .filter(col("row_count") > col("hour_count"))
    )


def estimate_coverage(fact: DataFrame) -> DataFrame:
    """Estimate distinct locations, location-hours and trailing 30-day locations per date.

    Only HyperLogLog sketches are shuffled. The 30-day estimate is the union of 30 daily sketches.
    """

    def estimate_distinct(sketch: Column) -> Column:
        # An unmerged sketch's estimate depends on input order. After a union it depends only on
        # the set of values, so duplicates and partitioning cannot affect the result.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    daily_df = (
        filter_not_null(fact, *HOUR_KEY)
        .groupBy(date_of("validdate").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("location_id", _SKETCH_BITS).alias("id_sketch"),
            hll_sketch_agg(xxhash64(*HOUR_KEY), _SKETCH_BITS).alias("hour_sketch"),
        )
        .withColumn("locations", estimate_distinct(col("id_sketch")))
        .withColumn("location_hours", estimate_distinct(col("hour_sketch")))
    )
    daily_metrics = ("row_count", "locations", "location_hours")
    return (
        daily_df.withColumn("later", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", "later").alias("observation_date"))
        .agg(
            *(F.max(when(col("later") == 0, col(c))).alias(c) for c in daily_metrics),
            estimate_distinct(hll_union_agg("id_sketch")).alias("locations_30d"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_skewed_locations(fact: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the locations that account for at least ``min_percent`` of a month's rows.

    Partial aggregation before the shuffle leaves one row per location and month, about 1/700 of
    the fact table, so ``estimated_rows`` is cheap enough to compute exactly.
    """
    location_counts = (
        filter_not_null(fact, *HOUR_KEY)
        .groupBy(month_start("validdate").alias("month_start"), "location_id")
        .agg(count("*").alias("estimated_rows"))
    )
    # Safe to broadcast: twelve rows per year, regardless of the fact table's size.
    totals = location_counts.groupBy("month_start").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    return location_counts.join(broadcast(totals), "month_start").filter(
        col("estimated_rows") * 100 >= col("month_rows") * min_percent
    )
