"""Streaming monitors for heavy rain, frost and provider API health."""

from functools import partial
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.functions.clock import date_of, hour_number, month_start
from skyledger.operators.hours import filter_not_null, merge_repeats
from skyledger.operators.joins import lookup_join
from skyledger.operators.series import location_window
from skyledger.schemas import (
    API_RESPONSES,
    HOUR_KEY,
    VALID_RANGES,
    PRECIPITATION,
    TEMPERATURE,
)
from skyledger.scratch import materialize, materialize_with_count
from skyledger.sources.responses import OK
from skyledger.streaming.feed import Feed
from skyledger.streaming.sinks import HourlyLog, upsert
from skyledger.warehouse import VersionedTable, Warehouse
from skyledger.warehouse.dated import OBSERVATION_DATE

RAIN_LOG = "live_rain_log"
RAIN_ALERTS = "live_rain_alerts"
FROST_EPISODES = "live_frost_episodes"
FETCH_HEALTH = "live_fetch_health"

END_MONTH = "end_month"


def find_heavy_rain_windows(hourly_df: DataFrame, threshold_mm: float) -> DataFrame:
    """Return six-hour windows, sliding hourly, with at least ``threshold_mm`` of precipitation."""
    return (
        hourly_df.groupBy("location_id", _sliding_window())
        .agg(
            F.round(F.sum(PRECIPITATION), 6).alias("total_mm"),
            count("*").alias("hour_count"),
        )
        .filter(col("total_mm") >= threshold_mm)
        .select(
            "location_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "total_mm",
            "hour_count",
        )
    )


def get_rain_alert_tables(warehouse: Warehouse) -> tuple[HourlyLog, VersionedTable]:
    """Return the precipitation log and alerts table maintained by :func:`follow_rain_alerts`."""
    hourly_log = HourlyLog(
        warehouse, RAIN_LOG, partial(merge_repeats, columns=[PRECIPITATION])
    )
    return hourly_log, VersionedTable(
        warehouse, RAIN_ALERTS, ("location_id", "window_start", OBSERVATION_DATE)
    )


def follow_rain_alerts(
    warehouse: Warehouse, feed: Feed, threshold_mm: float = 5.0
) -> StreamingQuery:
    """Maintain ``live_rain_alerts`` with one alert per location and heavy-rain window.

    Alerts are partitioned by window start date. Duplicate hours use the maximum valid value, so an
    alert is never retracted. Each batch writes alerts only for windows that contain its hours.
    """
    hourly_log, alerts_table = get_rain_alert_tables(warehouse)

    def write_batch(batch_df: DataFrame) -> None:
        log_batch = hourly_log.add(batch_df)
        affected_keys_df = log_batch.rows.select(
            "location_id", _sliding_window()["start"].alias("window_start")
        )
        windows_df = find_heavy_rain_windows(
            hourly_log.days_of(log_batch, shifts=(-1, 0, 1)), threshold_mm
        )
        updates_df = windows_df.join(
            affected_keys_df.distinct(), affected_keys_df.columns, "left_semi"
        )
        alerts_table.put(
            updates_df.withColumn(OBSERVATION_DATE, date_of("window_start"))
        )

    is_in_range = col(PRECIPITATION).between(*VALID_RANGES[PRECIPITATION])
    landing_df = filter_not_null(feed.read(warehouse.spark), *HOUR_KEY).filter(
        is_in_range
    )
    return feed.start(
        landing_df.select(*HOUR_KEY, PRECIPITATION),
        write_batch,
        lambda: hourly_log.merge_batches() + alerts_table.merge_batches(),
    )


def merge_overlapping_episodes(episodes_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent episodes for each location. This operation is idempotent."""
    window = location_window("first_hour", "last_hour")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(hour_number("last_hour")).over(preceding_window)
    new_episode_flag = when(
        hour_number("first_hour") <= max_previous_end + 1, 0
    ).otherwise(1)
    duration_hours = (
        hour_number(F.max("last_hour")) - hour_number(F.min("first_hour")) + 1
    )
    return (
        episodes_df.withColumn("starts_anew", new_episode_flag)
        .withColumn("episode_no", F.sum("starts_anew").over(window))
        .groupBy("location_id", "episode_no")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            duration_hours.alias("hour_count"),
            F.min("min_t_c").alias("min_t_c"),
        )
        .drop("episode_no")
    )


def get_frost_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table maintained by :func:`follow_frost_episodes`, partitioned by end month."""
    keys = ("location_id", "first_hour", "last_hour", END_MONTH)
    return VersionedTable(warehouse, FROST_EPISODES, keys)


def follow_frost_episodes(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain ``live_frost_episodes`` with each location's runs of consecutive sub-zero hours.

    Each new frost hour is treated as a one-hour episode and merged with the existing episodes, so
    no other state is needed. Each batch merges episodes only for its own locations and writes only
    those that changed.
    """
    table = get_frost_table(warehouse)

    def merge_episodes(episodes_df: DataFrame) -> DataFrame:
        return merge_overlapping_episodes(episodes_df).withColumn(
            END_MONTH, month_start("last_hour")
        )

    def write_batch(batch_df: DataFrame) -> None:
        hourly_df = batch_df.groupBy(
            "location_id", col("validdate").alias("first_hour")
        ).agg(F.min(TEMPERATURE).alias("min_t_c"))
        new_df, row_count = materialize_with_count(
            merge_episodes(hourly_df.withColumn("last_hour", col("first_hour")))
        )
        if not row_count or not table.exists():
            table.put(new_df)
            return
        min_end_month = new_df.agg(
            month_start(F.min("first_hour") - expr("INTERVAL 1 HOUR"))
        ).first()[0]
        locations_df = new_df.select("location_id").distinct()

        def filter_merge_candidates(versions_df: DataFrame) -> DataFrame:
            recent_df = versions_df.filter(col(END_MONTH) >= min_end_month)
            return lookup_join(
                recent_df,
                locations_df,
                ["location_id"],
                "left_semi",
                table_rows=row_count,
                hot_keys=False,
            )

        existing_df = materialize(
            table.read(filter_merge_candidates).select(new_df.columns)
        )
        merged_df = materialize(merge_episodes(existing_df.union(new_df)))
        table.put(
            merged_df.subtract(existing_df),
            existing_df.join(merged_df, list(table.keys), "left_anti"),
        )

    is_frost = (col(TEMPERATURE) >= VALID_RANGES[TEMPERATURE][0]) & (
        col(TEMPERATURE) < 0
    )
    landing_df = filter_not_null(feed.read(warehouse.spark), *HOUR_KEY).filter(is_frost)
    return feed.start(
        landing_df.select(*HOUR_KEY, TEMPERATURE), write_batch, table.merge_batches
    )


def fetch_health(responses_df: DataFrame, period: str = "5 minutes") -> DataFrame:
    """Aggregate API calls, failures and latency per ``period``, for batch or streaming input."""
    status = col("http_status")
    failure_count = count_if(~status.eqNullSafe(OK))
    metrics_df = responses_df.groupBy(F.window("requested_at", period)).agg(
        count("*").alias("calls"),
        failure_count.alias("failed"),
        count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias("throttled"),
        count_if(status.isNull()).alias("timed_out"),
        (failure_count / count("*")).alias("failure_rate"),
        avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    return metrics_df.select(
        col("window.start").alias("window_start"), *metrics_df.columns[1:]
    )


def follow_fetch_health(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain ``live_fetch_health`` with :func:`fetch_health` metrics for all responses so far."""
    schema = StructType(
        [API_RESPONSES[c] for c in ("requested_at", "http_status", "elapsed_ms")]
    )
    return feed.start(
        fetch_health(feed.read(warehouse.spark, schema)),
        lambda updates_df: upsert(
            warehouse, FETCH_HEALTH, updates_df, ["window_start"]
        ),
    )


def _sliding_window() -> Column:
    return F.window("validdate", "6 hours", "1 hour")
