"""Checks for faulty sensor readings: out-of-range values, stuck values and spikes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from skyledger.functions.clock import hour_number_to_timestamp
from skyledger.functions.values import nan_to_null
from skyledger.operators.hours import (
    earlier,
    filter_not_null,
    hours_by_location,
    hours_with_history,
)
from skyledger.operators.series import location_window
from skyledger.schemas import HOUR_KEY, VALID_RANGES, PRESSURE, TEMPERATURE, WIND_SPEED


def range_check(
    landing_df: DataFrame, ranges: Mapping[str, tuple[float, float]] = VALID_RANGES
) -> DataFrame:
    """Return one row per landing row and out-of-range measure, ignoring null and NaN values."""

    def check_measure(measure: str) -> Column:
        reading, (low, high) = nan_to_null(measure), ranges[measure]
        problem = when(reading < low, "too_low").when(reading > high, "too_high")
        return struct(
            lit(measure).alias("measure_name"),
            reading.alias("reading"),
            problem.alias("problem"),
        )

    checks = [check_measure(measure) for measure in ranges]
    return (
        landing_df.filter(coalesce(*(check["problem"] for check in checks)).isNotNull())
        .select("landing_id", *HOUR_KEY, inline(array(*checks)))
        .filter(col("problem").isNotNull())
        .select("landing_id", "measure_name", *HOUR_KEY, "reading", "problem")
    )


def stuck_readings(
    fact: DataFrame,
    measures: Sequence[str] = (TEMPERATURE, PRESSURE, WIND_SPEED),
    min_hours: int = 10,
) -> DataFrame:
    """Return one row per run of at least ``min_hours`` consecutive hours with an identical value.

    All measures share one window ordering, so each location's hours are sorted only once.
    """
    window = location_window("hour_no")
    hour = col("hour_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def is_run_boundary(measure: str, offset: int) -> Column:
        is_adjacent = lead(hour, offset).over(window) == hour + offset
        is_same_value = lead(measure, offset).over(window) == col(measure)
        return ~coalesce(is_adjacent & is_same_value, lit(False))

    def summarize_completed_run(measure: str) -> Column:
        run_start = col(f"{measure}_since")
        run_length = hour - run_start + 1
        run_summary = struct(
            lit(measure).alias("measure_name"),
            hour_number_to_timestamp(run_start).alias("first_hour"),
            hour_number_to_timestamp(hour).alias("last_hour"),
            run_length.alias("hour_count"),
            col(measure).alias("reading"),
        )
        is_run_end = col(f"{measure}_ends") & col(measure).isNotNull()
        return when(is_run_end & (run_length >= min_hours), run_summary)

    runs = [summarize_completed_run(measure) for measure in measures]
    return (
        hours_by_location(fact, measures)
        .select(
            "*",
            *(when(is_run_boundary(m, -1), hour).alias(f"{m}_start") for m in measures),
            *(is_run_boundary(m, 1).alias(f"{m}_ends") for m in measures),
        )
        .withColumns(
            {f"{m}_since": F.max(f"{m}_start").over(running_window) for m in measures}
        )
        .filter(coalesce(*runs).isNotNull())
        .select("location_id", inline(array_compact(array(*runs))))
    )


def temperature_spikes(fact: DataFrame, threshold_c: float = 8.0) -> DataFrame:
    """Return hours more than ``threshold_c`` degrees above or below both adjacent hours."""
    temperature = col(TEMPERATURE)
    direction = when(
        temperature - greatest("before_c", "after_c") > threshold_c, "up"
    ).when(least("before_c", "after_c") - temperature > threshold_c, "down")
    # Evaluate each hour on the following hour's row, where all three readings are available.
    spikes_df = hours_with_history(
        filter_not_null(fact, TEMPERATURE), [TEMPERATURE], hours_back=2
    ).select(
        "location_id",
        hour_number_to_timestamp(col("hour_no") - 1).alias("validdate"),
        earlier(TEMPERATURE, 1).alias(TEMPERATURE),
        earlier(TEMPERATURE, 2).alias("before_c"),
        temperature.alias("after_c"),
    )
    spikes_df = spikes_df.withColumn("direction", direction)
    return filter_not_null(spikes_df, "before_c", "after_c", "direction")
