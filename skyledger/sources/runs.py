"""Extract runs and the time windows they fetch.

A run is identified by its start time. Its window ends at that time truncated to the hour and starts
24 hours earlier. Both bounds are inclusive, so consecutive daily runs overlap by one hour.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from skyledger.functions.clock import as_utc, hour_number_to_timestamp, hour_number
from skyledger.operators.layout import repartition_small_scan

WINDOW_HOURS = 24


def run_window(run_time: datetime) -> tuple[datetime, datetime]:
    """Return the first and last hour of a run's window."""
    end = as_utc(run_time).replace(minute=0, second=0, microsecond=0)
    return end - timedelta(hours=WINDOW_HOURS), end


def window_columns() -> dict[str, Column]:
    """Return ``window_start`` and ``window_end`` expressions derived from ``run_ts``."""
    end = hour_number("run_ts")
    return {
        "window_start": hour_number_to_timestamp(end - WINDOW_HOURS),
        "window_end": hour_number_to_timestamp(end),
    }


def recorded_run_times(responses: DataFrame) -> list[datetime]:
    """Collect the sorted distinct run times: one per scheduled day, whatever the location count."""
    return sorted(row.run_ts for row in responses.select("run_ts").distinct().collect())


def run_array(run_times: Sequence[datetime]) -> Column:
    """Return the distinct run times as an array literal."""
    distinct_times = sorted({as_utc(run_time).isoformat() for run_time in run_times})
    return lit(distinct_times).cast("array<timestamp_ntz>")


def planned_calls(locations: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Return one row per run and location row."""
    return locations.select(
        explode(run_array(run_times)).alias("run_ts"),
        "location_id",
        "latitude",
        "longitude",
    )


def build_request_grid(
    locations: DataFrame, run_times: Sequence[datetime], include_end: bool = True
) -> DataFrame:
    """Return one row per run, location row and hour (``validdate``) that the run must request."""
    hours_back = sequence(lit(WINDOW_HOURS), lit(0 if include_end else 1))
    return (
        planned_calls(repartition_small_scan(locations), run_times)
        .withColumn("hours_back", explode(hours_back))
        .withColumn(
            "validdate",
            hour_number_to_timestamp(hour_number("run_ts") - col("hours_back")),
        )
        .drop("hours_back")
    )
