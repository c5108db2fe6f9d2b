"""Gaps-and-islands helpers for per-location time series with at most one row per step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def location_window(*order_by: str) -> WindowSpec:
    """Return a window partitioned by location and ordered by the given columns."""
    return Window.partitionBy("location_id").orderBy(*order_by)


def with_run_number(
    rows: DataFrame,
    step: str,
    *,
    max_gap: int | None = 1,
    same: Sequence[str] = (),
    keys: Sequence[str] = ("location_id",),
) -> DataFrame:
    """Add ``run_no``, which numbers the runs of consecutive rows in each series from 1.

    A row continues the previous row's run if its integer ``step`` increases by at most
    ``max_gap`` (``None`` for no limit) and the ``same`` columns are unchanged.
    """
    series_window = Window.partitionBy(*keys).orderBy(step)
    gap = col(step) - lag(step).over(series_window)
    continues_run = gap.isNotNull() if max_gap is None else gap <= max_gap
    for column in same:
        continues_run &= col(column) == lag(column).over(series_window)
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("starts_run", when(continues_run, 0).otherwise(1))
        .withColumn("run_no", F.sum("starts_run").over(cumulative_window))
        .drop("starts_run")
    )


def fill_missing_dates(daily_rows: DataFrame) -> DataFrame:
    """Add a row of nulls for each ``observation_date`` missing within a location's date range."""
    date_col = col("observation_date")
    days_to_next = datediff(
        lead(date_col).over(location_window("observation_date")), date_col
    )
    value_columns = [
        c for c in daily_rows.columns if c not in ("location_id", "observation_date")
    ]
    return (
        daily_rows.withColumn("span", coalesce(days_to_next, lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "location_id",
            date_add(date_col, "offset").alias("observation_date"),
            *(
                when(col("offset") == 0, col(column)).alias(column)
                for column in value_columns
            ),
        )
    )
