"""Compare the temperatures of nearby locations.

Hourly values stay packed in arrays through the joins and are exploded only for aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    covar_pop,
    explode,
    first,
    get,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from skyledger.functions.clock import HOURS_PER_DAY
from skyledger.functions.geo import great_circle_km
from skyledger.functions.values import percentile_of_sorted
from skyledger.operators.dimensions import location_positions
from skyledger.operators.hours import filter_not_null, pack_hours
from skyledger.operators.joins import salted_join
from skyledger.operators.layout import with_column_once
from skyledger.operators.proximity import assign_proximity_tiles, nearest_locations
from skyledger.schemas import DAY_KEY, TEMPERATURE
from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions


def nearest_neighbours(locations: DataFrame, count: int, within_km: float) -> DataFrame:
    """Return each location's nearest neighbours as ``neighbour_id`` with a 1-based ``rank_no``."""
    positions = location_positions(locations)
    # Request one extra neighbour, since a location may match itself.
    nearest = nearest_locations(positions, positions, count + 1, within_km)
    nearest = nearest.withColumnRenamed("location_id", "neighbour_id")
    rank = row_number().over(Window.partitionBy("location_id").orderBy("rank_no"))
    return (
        salted_join(positions, nearest, ["latitude", "longitude"])
        .filter(col("neighbour_id") != col("location_id"))
        .select("location_id", "neighbour_id", rank.alias("rank_no"))
        .filter(col("rank_no") <= count)
    )


def neighbour_check(
    fact: DataFrame,
    locations: DataFrame,
    max_neighbours: int = 5,
    within_km: float = 25.0,
    threshold_c: float = 6.0,
) -> DataFrame:
    """Summarise, per location-day, how hourly temperatures deviate from the neighbours' median.

    An hour is checked only if at least two neighbours have a value for it.
    """
    neighbour_pairs = materialize(
        nearest_neighbours(locations, max_neighbours, within_km)
    )
    days = _temperature_days(fact)
    days_by_neighbour = days.withColumnRenamed("location_id", "neighbour_id")
    neighbour_days = salted_join(neighbour_pairs, days_by_neighbour, ["neighbour_id"])

    def get_hours_at_rank(rank_no: int) -> Column:
        return first(when(col("rank_no") == rank_no, col("hours")), ignorenulls=True)

    ranks = range(1, max_neighbours + 1)
    neighbour_values = [get(f"neighbour_{rank_no}", "hour") for rank_no in ranks]
    value_count = sum(value.isNotNull().cast("int") for value in neighbour_values)
    hours = (
        days.withColumn("rank_no", lit(0))
        .unionByName(neighbour_days.drop("neighbour_id"))
        .groupBy(*DAY_KEY)
        .agg(
            get_hours_at_rank(0).alias("own"),
            *(get_hours_at_rank(n).alias(f"neighbour_{n}") for n in ranks),
        )
        .select("*", posexplode("own").alias("hour", "value"))
        .filter(col("value").isNotNull() & (value_count >= 2))
    )
    # Nulls sort first, so the non-null values are at the end of the array.
    sorted_values = F.slice(
        sort_array(array(*neighbour_values)), -value_count, value_count
    )
    hours = with_column_once(hours, "votes", sorted_values)
    deviation = col("value") - percentile_of_sorted(col("votes"), 0.5)
    return hours.groupBy(*DAY_KEY).agg(
        F.count("*").alias("checked_hours"),
        count_if(F.abs(deviation) > threshold_c).alias("suspect_hours"),
        avg(deviation).alias("mean_departure_c"),
    )


def neighbour_correlation(
    fact: DataFrame,
    locations: DataFrame,
    within_km: float = 5.0,
    min_shared_hours: int = 48,
) -> DataFrame:
    """Correlate temperatures over the shared hours of each location pair within ``within_km``.

    Each calendar quarter of a location's series is shuffled once per tile, not once per pair.
    """
    hours_per_date = map_from_entries(collect_list(struct("observation_date", "hours")))
    quarters = (
        _temperature_days(fact)
        .groupBy("location_id", trunc("observation_date", "quarter").alias("quarter"))
        .agg(hours_per_date.alias("days"))
    )

    def build_join_side(tiles: DataFrame, alias: str) -> DataFrame:
        series = tiles.join(quarters, "location_id")
        return series.repartition(
            get_shuffle_partitions(fact.sparkSession), "tile", "quarter"
        ).alias(alias)

    home_tiles, probe_tiles = assign_proximity_tiles(
        location_positions(locations), within_km
    )
    pair_key = ("location_a", "location_b", "distance_km")
    pairs = (
        build_join_side(probe_tiles, "a")
        .join(build_join_side(home_tiles, "b"), ["tile", "quarter"])
        .select(
            col("a.location_id").alias("location_a"),
            col("b.location_id").alias("location_b"),
            great_circle_km(col("a.place"), col("b.place")).alias("distance_km"),
            col("a.days").alias("days_a"),
            col("b.days").alias("days_b"),
        )
        .filter(
            (col("location_a") < col("location_b")) & (col("distance_km") <= within_km)
        )
    )
    hours = (
        pairs.select(*pair_key, "days_b", explode("days_a").alias("day", "hours_a"))
        .select(
            *pair_key,
            "hours_a",
            posexplode(col("days_b")[col("day")]).alias("hour", "b"),
        )
        .select(*pair_key, get("hours_a", "hour").alias("a"), "b")
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), sqrt(var_pop("a") * var_pop("b")))
    return (
        filter_not_null(hours, "a", "b")
        .groupBy(*pair_key)
        .agg(
            F.count("*").alias("shared_hours"),
            when(both_vary, pearson).alias("correlation"),
            avg(F.abs(col("a") - col("b"))).alias("mean_abs_gap_c"),
        )
        .filter(col("shared_hours") >= min_shared_hours)
    )


def _temperature_days(fact: DataFrame) -> DataFrame:
    days = pack_hours(
        filter_not_null(fact, TEMPERATURE), [TEMPERATURE], span=HOURS_PER_DAY
    )
    return days.select(*DAY_KEY, col(TEMPERATURE).alias("hours"))
