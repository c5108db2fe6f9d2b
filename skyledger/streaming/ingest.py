"""Streaming ingestion of the fact table and of tables derived from each hour's latest version."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import date_of
from skyledger.operators.dimensions import location_labels
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.rows import ARRIVAL_ORDER, latest_per_key
from skyledger.plans.landing import filter_new_landed_rows, quarantine, validate
from skyledger.plans.maintenance import merge_fact_batches
from skyledger.plans.transform import daily_measures, with_place_names
from skyledger.schemas import (
    DAY_KEY,
    FACT_COLUMNS,
    HOUR_KEY,
    MEASURES,
    REQUIRED_COLUMNS,
)
from skyledger.scratch import materialize_with_count
from skyledger.streaming.feed import Feed
from skyledger.streaming.sinks import HourlyLog, upsert
from skyledger.warehouse import FactTable, VersionedTable, Warehouse
from skyledger.warehouse.batches import new_batch_id
from skyledger.warehouse.dated import collect_distinct_dates
from skyledger.warehouse.names import LOCATIONS, QUARANTINE

HOUR_LOG = "live_hour_log"
LIVE_DAILY = "live_weather_daily"
LATEST_CONDITIONS = "live_latest_conditions"


def ingest_fact(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Append deduplicated valid rows to the fact table and quarantine invalid rows.

    Rows are deduplicated against the fact table itself, so duplicates are dropped however late they
    arrive. Each batch is compared only with existing rows for the same hours and coordinates.
    """
    fact = FactTable(warehouse)
    fact.declare()

    def write_batch(validated_df: DataFrame) -> None:
        load_id = new_batch_id()
        rejected_df = validated_df.filter(col("outcome") == "rejected")
        quarantine(
            warehouse,
            filter_new_landed_rows(warehouse, QUARANTINE, rejected_df),
            load_id,
        )

        accepted_df, row_count = materialize_with_count(
            validated_df.filter(col("outcome") == "loaded")
            .select(*FACT_COLUMNS)
            .distinct()
        )
        if row_count:
            existing_df = fact.on_dates(
                collect_distinct_dates(accepted_df, date_of("validdate"))
            )
            keys_df = accepted_df.select(*REQUIRED_COLUMNS).distinct()
            matched_df = lookup_join(
                existing_df,
                keys_df,
                REQUIRED_COLUMNS,
                "left_semi",
                table_rows=row_count,
            )
            fact.append(
                accepted_df.subtract(matched_df.select(*FACT_COLUMNS).distinct()),
                load_id,
            )

    validated_df = validate(feed.read(warehouse.spark))
    return feed.start(validated_df, write_batch, partial(merge_fact_batches, warehouse))


def get_daily_weather_tables(warehouse: Warehouse) -> tuple[HourlyLog, VersionedTable]:
    """Return the hourly log and daily table maintained by :func:`follow_daily_weather`."""
    hourly_log = HourlyLog(warehouse, HOUR_LOG, partial(latest_per_key, keys=HOUR_KEY))
    return hourly_log, VersionedTable(warehouse, LIVE_DAILY, DAY_KEY)


def follow_daily_weather(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain ``live_weather_daily`` as the daily aggregate of each hour's latest version.

    Each batch appends its rows to the hourly log and writes a new version of each affected
    location-day.
    """
    hourly_log, daily_table = get_daily_weather_tables(warehouse)

    def write_batch(batch_df: DataFrame) -> None:
        daily_df = (
            hourly_log.days_of(hourly_log.add(batch_df))
            .groupBy(*DAY_KEY)
            .agg(count("*").alias("hour_count"), *daily_measures())
        )
        daily_table.put(
            with_place_names(daily_df, location_labels(warehouse.read(LOCATIONS)))
        )

    landing_df = filter_not_null(feed.read(warehouse.spark), *HOUR_KEY)
    return feed.start(
        landing_df.select(*HOUR_KEY, *ARRIVAL_ORDER, *MEASURES),
        write_batch,
        lambda: hourly_log.merge_batches() + daily_table.merge_batches(),
    )


def follow_latest_conditions(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert each location's latest record and total row count into ``live_latest_conditions``."""
    record = struct(*(c for c in FACT_COLUMNS if c != "location_id"), *ARRIVAL_ORDER)
    latest_df = (
        filter_not_null(feed.read(warehouse.spark), *HOUR_KEY)
        .groupBy("location_id")
        .agg(
            max_by(record, struct("validdate", *ARRIVAL_ORDER)).alias("row"),
            count("*").alias("rows_seen"),
        )
        .select("location_id", "row.*", "rows_seen")
    )
    return feed.start(
        latest_df,
        lambda updates_df: upsert(
            warehouse, LATEST_CONDITIONS, updates_df, ["location_id"]
        ),
    )
