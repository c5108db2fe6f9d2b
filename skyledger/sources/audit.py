"""Audit reports by run, line and location for the extract, which skips unusable data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    when,
    zeroifnull,
)

from skyledger.operators.joins import lookup_join
from skyledger.sources.responses import (
    OK,
    validate_lines,
    get_latest_responses,
    parse_bodies,
)
from skyledger.sources.runs import window_columns

_POSITION = ["latitude", "longitude"]


def run_report(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each recorded run's window, location counts by outcome, and loaded row count.

    Each response is weighted by the number of location rows at its position, and the remaining
    dimension rows count as unanswered. This avoids a cross join of runs and locations.
    """
    succeeded = col("http_status").eqNullSafe(OK)
    location_count = col("asking")

    def sum_or_zero(value: Column) -> Column:
        return zeroifnull(F.sum(value))

    positions = locations.groupBy(_POSITION).agg(count("*").alias("asking"))
    line_counts = (
        parse_bodies(responses).groupBy("response_id").agg(count("*").alias("lines"))
    )
    return (
        get_latest_responses(responses)
        .join(positions, _POSITION, "left")
        .join(line_counts, "response_id", "left")
        .groupBy("run_ts")
        .agg(
            sum_or_zero(when(~succeeded, location_count)).alias("failed"),
            sum_or_zero(when(succeeded, location_count)).alias("fetched"),
            sum_or_zero(location_count * col("lines")).alias("rows_loaded"),
        )
        .withColumns(
            {**window_columns(), "locations": locations.agg(count("*")).scalar()}
        )
        .select(
            "run_ts",
            "window_start",
            "window_end",
            "locations",
            (col("locations") - col("failed") - col("fetched")).alias("unanswered"),
            "failed",
            "fetched",
            "rows_loaded",
            when(col("rows_loaded") > 0, "loaded").otherwise("no_data").alias("status"),
        )
    )


def line_report(responses: DataFrame) -> DataFrame:
    """Count the lines of successful responses by run and ``verdict``, with a sample response ID.

    Calls still succeed when the provider changes its format, so only this report shows the change.
    """
    return (
        validate_lines(responses)
        .groupBy("run_ts", "verdict")
        .agg(
            count("*").alias("line_count"),
            count_distinct("response_id").alias("answers"),
            F.min("response_id").alias("first_response_id"),
        )
    )


def failing_locations(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return locations whose position failed in the latest run that has a response for it.

    Each row includes the failure count, the latest HTTP status and the last successful run time.
    """
    succeeded = col("http_status").eqNullSafe(OK)
    failures = (
        get_latest_responses(responses)
        .groupBy(_POSITION)
        .agg(
            count("*").alias("answered_runs"),
            count_if(~succeeded).alias("failed_runs"),
            F.max(when(succeeded, col("run_ts"))).alias("last_success"),
            F.max("run_ts").alias("last_failure"),
            max_by("http_status", "run_ts").alias("http_status"),
        )
        .filter(~succeeded)
    )
    positions = locations.select("location_id", *_POSITION).distinct()
    return lookup_join(positions, failures, _POSITION, "inner").select(
        "location_id", *failures.columns
    )
