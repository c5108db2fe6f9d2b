"""Spatial reports on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.snapshot import read_table, read_tables
from skyledger.spatial import grid, neighbours, places, stores


def store_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each store to its nearest weather location."""
    return stores.store_nearest_location(
        *read_tables(spark, data_dir, "stores", "location_dim")
    )


def store_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature and precipitation at each store position."""
    tables = read_tables(spark, data_dir, "stores", "location_dim", "weather_fact")
    return stores.store_daily_weather(*tables)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's temperature with that of its nearest neighbours."""
    return neighbours.neighbour_check(
        *read_tables(spark, data_dir, "weather_fact", "location_dim")
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the temperatures of locations within 5 km of each other."""
    tables = read_tables(spark, data_dir, "weather_fact", "location_dim")
    return neighbours.neighbour_correlation(*tables)


def coordinate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's position history, with validity periods."""
    return places.coordinate_history(read_table(spark, data_dir, "weather_fact"))


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations that are transitively connected by links of at most 5 km."""
    return places.location_clusters(read_table(spark, data_dir, "location_dim"))


def grid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather on a quarter-degree grid."""
    return grid.grid_daily(read_table(spark, data_dir, "weather_fact"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas of rain that are connected in space and time."""
    return grid.rain_systems(read_table(spark, data_dir, "weather_fact"))
