"""Temperature reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    lit,
    month,
    pmod,
    sequence,
    sort_array,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    year,
)

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    date_of,
    hour_number_to_timestamp,
    month_start,
)
from skyledger.functions.values import percentile_of_sorted
from skyledger.operators.hours import (
    deduplicate_hours,
    filter_not_null,
    hours_by_location,
)
from skyledger.operators.series import location_window
from skyledger.schemas import DAY_KEY, MIN_HOURS_PER_DAY, TEMPERATURE


def fill_temperature_gaps(fact: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Build a full hourly series per location, with an ``origin`` of observed, filled or missing.

    Gaps of up to ``max_gap_hours`` are linearly interpolated; longer gaps stay null.
    """
    window = location_window("hour_no")
    value = col(TEMPERATURE)
    span, offset = col("span"), col("offset")
    hours_to_next = coalesce(lead("hour_no").over(window) - col("hour_no"), lit(1))
    is_observed = offset == 0
    is_fillable = span - 1 <= max_gap_hours
    interpolated = value + (col("next_value") - value) * offset / span
    origin = (
        when(is_observed, "observed").when(is_fillable, "filled").otherwise("missing")
    )
    return (
        hours_by_location(filter_not_null(fact, TEMPERATURE), [TEMPERATURE])
        .withColumns({"span": hours_to_next, "next_value": lead(value).over(window)})
        .withColumn("offset", explode(sequence(lit(0), span - 1)))
        .select(
            "location_id",
            hour_number_to_timestamp(col("hour_no") + offset).alias("validdate"),
            when(is_observed, value).when(is_fillable, interpolated).alias(TEMPERATURE),
            origin.alias("origin"),
        )
    )


def compute_degree_days(fact: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days per location.

    A day's temperature is the midpoint of its low and high. Days with too few hours are excluded.
    """
    midpoint = (F.min(TEMPERATURE) + F.max(TEMPERATURE)) / 2
    above_base = col("midpoint") - base_c
    ytd_window = Window.partitionBy("location_id", year("month_start")).orderBy(
        "month_start"
    )
    return (
        deduplicate_hours(filter_not_null(fact, TEMPERATURE), [TEMPERATURE])
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("hours"), midpoint.alias("midpoint"))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .groupBy("location_id", month_start("observation_date").alias("month_start"))
        .agg(
            count("*").alias("day_count"),
            F.sum(greatest(lit(0.0), -above_base)).alias("heating_dd"),
            F.sum(greatest(lit(0.0), above_base)).alias("cooling_dd"),
        )
        .withColumn("heating_ytd", F.sum("heating_dd").over(ytd_window))
        .withColumn("cooling_ytd", F.sum("cooling_dd").over(ytd_window))
    )


def compute_hourly_normals(fact: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles per location, month and hour of day, across all years.

    After deduplication a group has at most 31 values per year, few enough to sort as an array.
    """
    group_keys = ("location_id", "month_no", "hour_of_day")
    hour_of_day = pmod("hour_no", HOURS_PER_DAY).cast("int")
    percentiles = {
        f"p{p}_c": percentile_of_sorted(col("values"), p / 100) for p in (10, 50, 90)
    }
    return (
        hours_by_location(filter_not_null(fact, TEMPERATURE), [TEMPERATURE])
        .withColumns(
            {"month_no": month("observation_date"), "hour_of_day": hour_of_day}
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("value_count"),
            avg(TEMPERATURE).alias("mean_c"),
            sort_array(collect_list(TEMPERATURE)).alias("values"),
        )
        .withColumns(percentiles)
        .drop("values")
    )


def compute_temperature_anomaly(
    fact: DataFrame, baseline_days: int = 30, min_baseline_days: int = 7
) -> DataFrame:
    """Compare each daily high with a trailing baseline and flag record highs."""
    max_temp = col("max_t_c")
    window = location_window("day_no")
    baseline_window = window.rangeBetween(-baseline_days, -1)
    history_window = window.rangeBetween(Window.unboundedPreceding, -1)

    day_count = count(max_temp).over(baseline_window)
    anomaly = when(
        day_count >= min_baseline_days, max_temp - avg(max_temp).over(baseline_window)
    )
    has_variance = F.min(max_temp).over(baseline_window) < F.max(max_temp).over(
        baseline_window
    )
    z_score = when(
        has_variance, try_divide(anomaly, stddev_samp(max_temp).over(baseline_window))
    )
    return (
        filter_not_null(fact, "location_id", "validdate", TEMPERATURE)
        .groupBy("location_id", date_of("validdate").alias("observation_date"))
        .agg(F.max(TEMPERATURE).alias("max_t_c"))
        .withColumn("day_no", unix_date("observation_date"))
        .select(
            *DAY_KEY,
            max_temp,
            day_count.alias("baseline_days"),
            anomaly.alias("anomaly_c"),
            z_score.alias("z_score"),
            coalesce(max_temp > F.max(max_temp).over(history_window), lit(False)).alias(
                "is_record"
            ),
        )
    )
