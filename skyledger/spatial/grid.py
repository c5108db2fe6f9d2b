"""Aggregate weather on a grid of quarter-degree cells, each identified by its south-west corner."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    min_by,
    pmod,
)

from skyledger.functions.clock import hour_number_to_timestamp, hour_number
from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.components import connected_components
from skyledger.operators.hours import deduplicate_hours, filter_not_null
from skyledger.schemas import PRECIPITATION, TEMPERATURE
from skyledger.scratch import materialize

CELLS_PER_DEGREE = 4

_COLUMNS = 360 * CELLS_PER_DEGREE

# Larger than the 721 rows from pole to pole, so an offset past a pole never maps to a real cell.
_ROWS = 1024


def grid_daily(fact: DataFrame) -> DataFrame:
    """Aggregate daily weather per cell, weighting locations equally regardless of hour count."""
    cell_key = ("cell_lat", "cell_lon")
    gridded = fact.filter(is_valid_coordinate("lat", "lon")).withColumns(
        {
            "cell_lat": _cell_index("lat") / CELLS_PER_DEGREE,
            "cell_lon": _cell_index("lon") / CELLS_PER_DEGREE,
        }
    )
    return (
        deduplicate_hours(
            gridded, [TEMPERATURE, PRECIPITATION], keys=[*cell_key, "location_id"]
        )
        .groupBy(*cell_key, "location_id", "observation_date")
        .agg(
            avg(TEMPERATURE).alias("mean_t"), F.sum(PRECIPITATION).alias("total_precip")
        )
        .groupBy(*cell_key, "observation_date")
        .agg(
            count("*").alias("locations"),
            avg("mean_t").alias("avg_t_c"),
            avg("total_precip").alias("avg_precip_mm"),
            F.max("total_precip").alias("max_precip_mm"),
        )
    )


def rain_systems(fact: DataFrame, min_mm: float = 1.0) -> DataFrame:
    """Return one row per connected component of wet cell-hours adjacent in space and time.

    Each component is identified by its first cell-hour. The grid wraps around at longitude 180.
    """
    valid_readings = filter_not_null(fact, "validdate").filter(
        is_valid_coordinate("lat", "lon")
    )
    wet_readings = valid_readings.filter(col(PRECIPITATION) >= min_mm)
    hour = col("hour")
    row = col("row")
    column = col("column")
    wet_cells = materialize(
        wet_readings.groupBy(
            hour_number("validdate").alias("hour"),
            (_cell_index("lat") + 90 * CELLS_PER_DEGREE).alias("row"),
            pmod(_cell_index("lon") + 180 * CELLS_PER_DEGREE, _COLUMNS).alias("column"),
        )
        .agg(F.max(PRECIPITATION).alias("peak_mm"))
        .withColumn("node", _encode_node_id(hour, row, column))
    )

    # Adjacency is symmetric, so 13 of the 26 neighbour offsets are enough to find every edge.
    forward_offsets = [
        list(offset) for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
    ]
    offset = col("step")
    adjacent_node = _encode_node_id(
        hour + offset[0], row + offset[1], column + offset[2]
    )
    edges = (
        wet_cells.withColumn("step", explode(lit(forward_offsets)))
        .select(col("node").alias("source"), adjacent_node.alias("target"))
        .join(wet_cells.select(col("node").alias("target")), "target", "left_semi")
    )

    return (
        wet_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("system"))
        .agg(
            hour_number_to_timestamp(F.min(hour)).alias("first_hour"),
            (min_by(row, "node") / CELLS_PER_DEGREE - 90).alias("cell_lat"),
            (min_by(column, "node") / CELLS_PER_DEGREE - 180).alias("cell_lon"),
            hour_number_to_timestamp(F.max(hour)).alias("last_hour"),
            count("*").alias("cell_hours"),
            count_distinct(row, column).alias("cell_count"),
            F.max("peak_mm").alias("peak_mm"),
        )
        .drop("system")
    )


def _cell_index(coordinate_col: str) -> Column:
    return floor(col(coordinate_col) * CELLS_PER_DEGREE)


def _encode_node_id(hour: Column, row: Column, column: Column) -> Column:
    """Encode a cell-hour as an integer that sorts by hour, then latitude, then longitude."""
    return (hour * _ROWS + row) * _COLUMNS + pmod(column, _COLUMNS)
