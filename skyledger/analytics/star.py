"""Star-schema join of the fact table to its three dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from skyledger.functions.clock import date_of
from skyledger.operators.dimensions import (
    CALENDAR_YEAR,
    calendar,
    location_labels,
    symbol_conditions,
)
from skyledger.operators.joins import lookup_join
from skyledger.schemas import FACT_COLUMNS, SYMBOL
from skyledger.warehouse import Warehouse

HOURLY_STAR = "weather_hourly_star"

_DAY_COLUMNS = ("day_of_week", "week_of_year", "is_weekend")


def hourly_star(
    fact: DataFrame, locations: DataFrame, symbols: DataFrame, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Left-join location, condition and calendar attributes to every fact row, keeping duplicates."""
    # Safe to broadcast: one year has at most 366 rows.
    calendar_dim = broadcast(
        calendar(fact.sparkSession, year).select("date", *_DAY_COLUMNS)
    )
    enriched = lookup_join(fact, symbol_conditions(symbols), [SYMBOL])
    enriched = lookup_join(enriched, location_labels(locations), ["location_id"])
    return enriched.join(
        calendar_dim, date_of("validdate") == col("date"), "left"
    ).select(*FACT_COLUMNS, "city", "country", "main_condition", *_DAY_COLUMNS)


def publish_hourly_star(
    warehouse: Warehouse, fact: DataFrame, locations: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Overwrite the ``weather_hourly_star`` table and read it back."""
    warehouse.replace(HOURLY_STAR, hourly_star(fact, locations, symbols))
    return warehouse.read(HOURLY_STAR)
