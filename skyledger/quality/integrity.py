"""Checks for primary and foreign keys, which the warehouse declares but does not enforce."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from skyledger.functions.clock import date_of
from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.components import connected_components
from skyledger.operators.dimensions import PLACE_KEY, with_place_key
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.layout import repartition_by_block
from skyledger.operators.rows import null_columns
from skyledger.schemas import HOUR_KEY, SYMBOL

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def find_key_violations(
    df: DataFrame, key: Sequence[str], block_key: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each null or duplicate key with its row count and distinct row count (``versions``).

    For a large table, pass ``block_key``: a coarser key shared by rows that are loaded together.
    The table is then counted eagerly and checked in tasks whose size does not grow with the table.
    """
    violation = when(null_columns(key).isNotNull(), "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    counts = (
        _count_in_blocks(df, key, block_key)
        if block_key
        else _count_by_grouping(df, key)
    )
    flagged_df = counts.select(
        *key, violation.alias("problem"), "row_count", "versions"
    )
    return filter_not_null(flagged_df, "problem")


def _count_by_grouping(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count total and distinct rows per key with a two-stage aggregation.

    This combines exact duplicates and spreads a key's distinct rows across partitions, but each
    task must hold all the distinct rows of its input split.
    """
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
    )


def _count_in_blocks(
    df: DataFrame, key: Sequence[str], block_key: Sequence[Column | str]
) -> DataFrame:
    """Count total and distinct rows per key with a window over each block.

    Most keys have one row, so rows are shuffled once without pre-aggregation. Only hot blocks are
    aggregated. Within a sorted key, the last row's ``row_number`` is the row count and its
    ``dense_rank`` is the distinct row count.
    """
    blocks_df, hot_df = repartition_by_block(df, block_key)
    key_window = Window.partitionBy("_block", *key).orderBy(
        df.drop(*key).columns or list(key)
    )
    ranked_df = blocks_df.select(
        *key,
        row_number().over(key_window).cast("long").alias("row_count"),
        dense_rank().over(key_window).cast("long").alias("versions"),
        lead("_block").over(key_window).isNull().alias("_last"),
    )
    return (
        ranked_df.filter("_last")
        .drop("_last")
        .unionByName(_count_by_grouping(hot_df, key))
    )


def primary_key_check(
    locations: DataFrame, symbols: DataFrame, fact: DataFrame
) -> DataFrame:
    """Run :func:`find_key_violations` on both dimensions and the fact table."""
    checks = {
        "location_dim": find_key_violations(locations, ["location_id"]),
        "weather_symbols": find_key_violations(symbols, ["symbol_code"]),
        "weather_fact": find_key_violations(
            fact, HOUR_KEY, ["location_id", date_of("validdate")]
        ),
    }
    violations = (df.withColumn("table_name", lit(name)) for name, df in checks.items())
    return reduce(_union, violations).select(
        "table_name",
        "location_id",
        "symbol_code",
        "validdate",
        "problem",
        "row_count",
        "versions",
    )


def orphan_check(
    fact: DataFrame, locations: DataFrame, symbols: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return non-null foreign keys missing from the location, condition or calendar dimension.

    A single scan reduces the fact table to the distinct values of all three keys, which avoids
    joining individual fact rows.
    """
    dims = {
        "location": locations.select("location_id"),
        "condition": symbols.select("symbol_code"),
        "calendar": calendar.select(col("date").alias("observation_date")),
    }
    keys = [dim_df.columns[0] for dim_df in dims.values()]
    dim_name = coalesce(
        *(when(col(k).isNotNull(), name) for k, name in zip(keys, dims))
    )
    fact_keys = (
        fact.withColumns(
            {"symbol_code": col(SYMBOL), "observation_date": date_of("validdate")}
        )
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            count("*").alias("row_count"),
            F.min("validdate").alias("first_hour"),
            F.max("validdate").alias("last_hour"),
        )
        .select(dim_name.alias("dimension_name"), "*")
    )
    dim_keys = (
        reduce(_union, dims.values()).select(struct(*keys).alias("listed")).distinct()
    )
    return filter_not_null(fact_keys, "dimension_name").join(
        dim_keys, struct(*keys) == dim_keys[0], "left_anti"
    )


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Map each duplicate location id to the lowest id for the same place, ``original_id``.

    Two ids are duplicates if they share an address or valid coordinates, directly or transitively.
    Each id gets an edge only to the lowest id with the same match key, avoiding all-pairs edges.
    """

    def build_edges(df: DataFrame, key: Sequence[str]) -> DataFrame:
        ids = filter_not_null(df, *key).select(*key, col("location_id").alias("source"))
        min_ids = ids.groupBy(*key).agg(F.min("source").alias("target"))
        return (
            lookup_join(ids, min_ids, key)
            .filter(col("source") != col("target"))
            .drop(*key)
        )

    coord_key = ("latitude", "longitude")
    address_edges = build_edges(with_place_key(locations), PLACE_KEY)
    coord_edges = build_edges(
        locations.filter(is_valid_coordinate(*coord_key)), coord_key
    )
    components = connected_components(address_edges.unionByName(coord_edges).distinct())
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("original_id"), count("*").alias("id_count")
    )
    return (
        lookup_join(components, component_stats, ["component"])
        .filter(col("node") != col("original_id"))
        .select(col("node").alias("location_id"), "original_id", "id_count")
    )
