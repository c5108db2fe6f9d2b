"""Warehouse schema setup: the empty fact table and the three dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dimensions import CALENDAR_YEAR, calendar, days_of_years
from skyledger.operators.rows import get_max_key, with_surrogate_key
from skyledger.schemas import CONDITION_DIM, DATE_DIM, LOCATION_DIM, WEATHER_SYMBOLS
from skyledger.warehouse import FactTable, Warehouse
from skyledger.warehouse.names import CALENDAR, CONDITIONS, FACT, LOCATIONS

# The standard weather symbols: code, main condition and description.
STANDARD_SYMBOLS = (
    (1, "Clear", "Clear sky"),
    (2, "Mainly Clear", "Mainly clear"),
    (3, "Partly Cloudy", "Partly cloudy"),
    (4, "Overcast", "Overcast"),
    (5, "Fog", "Fog"),
    (6, "Depositing Rime Fog", "Depositing rime fog"),
    (7, "Drizzle", "Drizzle"),
    (8, "Freezing Drizzle", "Freezing drizzle"),
    (9, "Rain", "Rain"),
    (10, "Freezing Rain", "Freezing rain"),
    (11, "Snow Fall", "Snow fall"),
    (12, "Snow Grains", "Snow grains"),
    (13, "Rain Showers", "Rain showers"),
    (14, "Snow Showers", "Snow showers"),
    (15, "Thunderstorm", "Thunderstorm"),
    (16, "Thunderstorm with Hail", "Thunderstorm with hail"),
    (17, "Isolated Rain Shower", "Isolated rain shower"),
    (18, "Scattered Rain Showers", "Scattered rain showers"),
    (19, "Heavy Rain Shower", "Heavy rain shower"),
    (20, "Isolated Snow Shower", "Isolated snow shower"),
    (21, "Scattered Snow Showers", "Scattered snow showers"),
    (22, "Heavy Snow Shower", "Heavy snow shower"),
    (23, "Isolated Thunderstorm", "Isolated thunderstorm"),
    (24, "Scattered Thunderstorms", "Scattered thunderstorms"),
    (25, "Heavy Thunderstorm", "Heavy thunderstorm"),
    (26, "Hail", "Hail"),
    (27, "Unknown", "Unknown weather type"),
)


def standard_symbols(spark: SparkSession) -> DataFrame:
    """Return the standard weather symbols as a DataFrame."""
    return spark.createDataFrame(STANDARD_SYMBOLS, WEATHER_SYMBOLS)


def create_warehouse(
    warehouse: Warehouse,
    stores: DataFrame,
    symbols: DataFrame | None = None,
    year: int = CALENDAR_YEAR,
) -> None:
    """Create the four tables and populate the dimensions, generating surrogate keys.

    Idempotent: the fact table and any populated location or condition dimension are left
    unchanged, and only the missing dates of ``year`` are added to the calendar.
    """
    FactTable(warehouse).declare()
    symbols = standard_symbols(warehouse.spark) if symbols is None else symbols
    for table, schema, source_df in (
        (LOCATIONS, LOCATION_DIM, stores),
        (CONDITIONS, CONDITION_DIM, symbols),
    ):
        if not warehouse.loads(table):
            dim_df = with_surrogate_key(
                source_df.select(schema.names[1:]), schema.names[0]
            )
            warehouse.append(table, dim_df.to(schema), "setup")
    calendar_df = calendar(warehouse.spark, year).to(DATE_DIM)
    if warehouse.exists(CALENDAR):
        _add_days(warehouse, calendar_df.drop("date_id"))
    else:
        warehouse.replace(CALENDAR, calendar_df)


def extend_calendar(warehouse: Warehouse) -> int:
    """Extend the calendar to cover every year in the fact table and return its total row count.

    Existing dates keep their ids. Without this step, fact rows from a new year have no matching
    calendar row.
    """
    years = warehouse.read(FACT).select(F.year("validdate").alias("year")).distinct()
    return _add_days(warehouse, days_of_years(years))


def _add_days(warehouse: Warehouse, dates_df: DataFrame) -> int:
    existing_df = warehouse.read(CALENDAR)
    missing_df = dates_df.join(existing_df, "date", "left_anti")
    new_df = with_surrogate_key(
        missing_df, "date_id", above=get_max_key(existing_df, "date_id")
    )
    return warehouse.replace(CALENDAR, existing_df.unionByName(new_df)).rows
