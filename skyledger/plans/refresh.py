"""Incremental refresh of the date-partitioned daily aggregate table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.clock import date_of
from skyledger.plans.landing import validate, validated_append
from skyledger.plans.transform import aggregate_daily
from skyledger.warehouse import DatedTable, FactTable, Warehouse
from skyledger.warehouse.dated import collect_distinct_dates

log = logging.getLogger(__name__)

DAILY_BY_DATE = "weather_daily"


def build_daily(warehouse: Warehouse) -> None:
    """Rebuild the daily aggregate table from the full fact table, partitioned by date."""
    daily_df = aggregate_daily(FactTable(warehouse).read())
    DatedTable(warehouse, DAILY_BY_DATE).replace_dates(daily_df, drop_others=True)


def refresh_daily(
    warehouse: Warehouse, landing_df: DataFrame, load_id: str
) -> list[date]:
    """Append ``landing_df`` to the fact table, then re-aggregate and return the affected dates.

    ``load_id`` identifies the batch. Each batch is appended only once and the aggregates are
    recomputed from the fact table, so rerunning or resuming a refresh never double-counts rows.
    Falls back to a full build if the daily table has no partitions yet.
    """
    fact_table = FactTable(warehouse)
    daily_table = DatedTable(warehouse, DAILY_BY_DATE)
    validated_append(warehouse, landing_df, load_id)
    valid_df = validate(landing_df).filter(col("outcome") == "loaded")
    affected_dates = collect_distinct_dates(valid_df, date_of("validdate"))
    if not warehouse.partitions(DAILY_BY_DATE):
        build_daily(warehouse)
    elif affected_dates:
        daily_table.replace_dates(aggregate_daily(fact_table.on_dates(affected_dates)))
    log.info("refreshed %d dates", len(affected_dates))
    return affected_dates
