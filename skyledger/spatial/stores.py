"""Estimate weather at stores from nearby locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, greatest, lit

from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.values import weighted_mean
from skyledger.operators.dimensions import location_positions
from skyledger.operators.hours import deduplicate_hours
from skyledger.operators.joins import lookup_join, salted_join
from skyledger.operators.proximity import nearest_locations
from skyledger.schemas import DAY_KEY, PRECIPITATION, TEMPERATURE
from skyledger.scratch import materialize

_POSITION = ("latitude", "longitude")

# Distances are clamped to this minimum to keep inverse distance weights finite.
MIN_DISTANCE_KM = 0.1


def store_nearest_location(stores: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each store row's nearest location at any distance; null if its position is invalid."""
    valid_stores = stores.filter(is_valid_coordinate(*_POSITION))
    nearest = materialize(
        nearest_locations(valid_stores, location_positions(locations), 1)
    )
    return lookup_join(stores, nearest, _POSITION).select(
        *stores.columns, "location_id", "distance_km"
    )


def store_daily_weather(
    stores: DataFrame,
    locations: DataFrame,
    fact: DataFrame,
    max_neighbours: int = 3,
    within_km: float = 50.0,
) -> DataFrame:
    """Interpolate daily temperature and precipitation at each store position.

    Uses inverse distance weighting (IDW) with a power of 2.
    """
    valid_stores = stores.filter(is_valid_coordinate(*_POSITION))
    weight = 1 / F.pow(greatest("distance_km", lit(MIN_DISTANCE_KM)), 2)
    weights = materialize(
        nearest_locations(
            valid_stores, location_positions(locations), max_neighbours, within_km
        ).select(*_POSITION, "location_id", weight.alias("weight"))
    )
    daily_weather = (
        deduplicate_hours(fact, [TEMPERATURE, PRECIPITATION])
        .groupBy(*DAY_KEY)
        .agg(
            avg(TEMPERATURE).alias("mean_t"), F.sum(PRECIPITATION).alias("total_precip")
        )
    )
    return (
        salted_join(weights, daily_weather, ["location_id"])
        .groupBy(*_POSITION, "observation_date")
        .agg(
            count("*").alias("locations"),
            weighted_mean("mean_t", "weight").alias("avg_t_c"),
            weighted_mean("total_precip", "weight").alias("total_precip_mm"),
        )
    )
