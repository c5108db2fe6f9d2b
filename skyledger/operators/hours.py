"""Deduplicate the append-only fact table to one row per location and hour.

The fact table contains duplicate hours: consecutive fetch windows overlap at midnight, and retries
reload whole windows. It has no load timestamp, so duplicates are merged by taking the maximum of
each column. The aggregations here pre-aggregate heavily duplicated keys before the shuffle, so a
repeatedly fetched location or hour does not cause skew.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.functions.clock import (
    HOURS_PER_DAY,
    date_of,
    hour_number_to_timestamp,
    hour_number,
)
from skyledger.operators.layout import compute_num_partitions
from skyledger.operators.series import location_window
from skyledger.schemas import DAY_KEY, HOUR_KEY, MEASURES, SYMBOL

# A location's hours are loaded together, so this many can be packed into one row for a shuffle.
# Larger blocks save little more and cost one aggregate per hour and column on every input row.
BLOCK_HOURS = 8

# A location-day with more rows than this is a hot key and would skew its partition.
HOT_DAY_ROWS = 500_000


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows


def merge_repeats(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by location-hour, for queries that need many columns and no further grouping."""
    return (
        filter_not_null(fact, *HOUR_KEY)
        .groupBy(*HOUR_KEY)
        .agg(*(F.max(c).alias(c) for c in columns))
    )


def aggregate_hours(fact: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per location-hour in bounded partitions, adding ``observation_date``.

    Most hours have one row, so map-side aggregation would hold a whole input split in memory for
    little gain. Instead, rows are counted by day and shuffled once, unaggregated, into a number of
    partitions based on that count. Each partition holds whole location-days from adjacent dates, so
    the result can be written by date without another shuffle. Only hot location-days are
    pre-aggregated.
    """
    spark = fact.sparkSession
    date_col = "observation_date"
    rows = filter_not_null(fact, *HOUR_KEY).withColumn(date_col, date_of("validdate"))
    day_hash = xxhash64(*DAY_KEY)
    exceeds_threshold = col("count") > HOT_DAY_ROWS
    date_stats = (
        rows.groupBy(*DAY_KEY)
        .count()
        .groupBy(date_col)
        .agg(
            F.sum(when(exceeds_threshold, 0).otherwise(col("count"))).alias("_rows"),
            collect_list(when(exceeds_threshold, day_hash)).alias("hot"),
        )
        .toArrow()
        .sort_by(date_col)
    )
    total_rows = pc.sum(date_stats["_rows"]).as_py() or 0
    num_partitions = compute_num_partitions(spark, total_rows)

    # Cumulative row counts give each date an offset range; offsets split evenly across partitions.
    date_ranges = date_stats.drop_columns("hot").append_column(
        "_end", pc.cumulative_sum(date_stats["_rows"])
    )
    offset = col("_end") - pmod(day_hash, greatest("_rows", lit(1)))
    partition_id = coalesce(
        floor(offset / (total_rows // num_partitions + 1)), lit(0)
    ).cast("int")
    hot_day_hashes = pc.list_flatten(date_stats["hot"]).to_pylist()
    is_hot = day_hash.isin(hot_day_hashes)
    hours = (
        rows.filter(~is_hot)
        .join(broadcast(spark.createDataFrame(date_ranges)), date_col, "left")
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .groupBy(date_col, *HOUR_KEY, "_task")
        .agg(*aggregates)
        .drop("_task")
    )
    if not hot_day_hashes:
        return hours
    hot_hours = rows.filter(is_hot).groupBy(date_col, *HOUR_KEY).agg(*aggregates)
    return hours.unionByName(hot_hours.hint("rebalance", date_col))


def compact(fact: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Return one full fact row per location-hour, with its source row count in ``copies``.

    Coordinates are merged as a pair, taking the maximum among rows where both are non-null. The
    result keeps the date partitioning of :func:`aggregate_hours`. Hours present in ``without`` are
    excluded; its keys are unioned into the same shuffle to avoid an anti join.
    """
    value_columns = (*MEASURES, SYMBOL)
    position = when(
        col("lat").isNotNull() & col("lon").isNotNull(), struct("lat", "lon")
    )
    aggregates = [
        F.max(position).alias("position"),
        *(F.max(column).alias(column) for column in value_columns),
        count("*").alias("copies"),
    ]
    if without is None:
        hours = aggregate_hours(fact, *aggregates)
    else:
        excluded_keys = without.select(*HOUR_KEY, lit(True).alias("_mark"))
        rows = fact.unionByName(excluded_keys, allowMissingColumns=True)
        hours = aggregate_hours(rows, *aggregates, count("_mark").alias("_marks"))
        hours = hours.filter(col("_marks") == 0)
    return hours.select(
        *HOUR_KEY, "position.lat", "position.lon", *value_columns, "copies"
    )


def deduplicate_hours(
    fact: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Deduplicate by location-hour, for aggregation at a daily or coarser grain.

    Adjacent hours stay in one partition, so downstream aggregations can combine them map-side.
    """
    return unpack_hours(pack_hours(fact, columns, keys), columns)


def hours_by_location(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per location-hour, partitioned so that per-location windows need no shuffle.

    Each window holds at most 8,784 rows per year of history, regardless of the fact table's size.
    """
    return unpack_hours(pack_hours(fact, columns).repartition("location_id"), columns)


def hours_with_history(
    fact: DataFrame, columns: Sequence[str], hours_back: int
) -> DataFrame:
    """Return one row per location-hour with ``hours_back`` hours of history for :func:`earlier`."""
    null_block = array_repeat(lit(None), BLOCK_HOURS)
    lag_offsets = range(BLOCK_HOURS, hours_back + BLOCK_HOURS, BLOCK_HOURS)

    def build_history_desc(column: str) -> Column:
        previous_blocks = (
            coalesce(lag_block(column, hours), null_block)
            for hours in reversed(lag_offsets)
        )
        return reverse(concat(*previous_blocks, column))

    history_columns = {
        f"{column}_history": build_history_desc(column) for column in columns
    }
    return unpack_hours(pack_hours(fact, columns).withColumns(history_columns), columns)


def earlier(column: str, hours: int) -> Column:
    """Return the location's value exactly ``hours`` clock hours earlier, or null if missing."""
    return get(f"{column}_history", BLOCK_HOURS - 1 + hours - col("slot"))


def lag_block(column: str, hours: int) -> Column:
    """Return a packed column from the location's block starting ``hours`` earlier, if any."""
    return first(column).over(
        location_window("block_start").rangeBetween(-hours, -hours)
    )


def pack_hours(
    fact: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("location_id",),
    span: int = BLOCK_HOURS,
) -> DataFrame:
    """Pack hourly values into arrays, with one row per location and block of ``span`` hours.

    ``span`` must divide a day evenly. Each block has an ``observation_date`` and starts at hour
    number ``block_start``; bit ``n`` of the ``present`` bitmask is set if hour ``n`` has a row.
    """
    hour_no, slot = col("hour_no"), col("slot")
    block_date = date_from_unix_date(
        floor(col("block_start") / HOURS_PER_DAY).cast("int")
    )

    def pack_column(column: str) -> Column:
        return array(*(F.max(when(slot == n, col(column))) for n in range(span)))

    return (
        filter_not_null(fact, *HOUR_KEY)
        .withColumn("hour_no", hour_number("validdate"))
        .withColumn("slot", pmod(hour_no, span).cast("int"))
        .groupBy(*keys, (hour_no - slot).alias("block_start"))
        .agg(
            expr("bit_or(shiftleft(1, slot))").alias("present"),
            *(pack_column(column).alias(column) for column in columns),
        )
        .withColumn("observation_date", block_date)
    )


def unpack_hours(
    blocks: DataFrame, columns: Sequence[str], span: int = BLOCK_HOURS
) -> DataFrame:
    """Explode :func:`pack_hours` blocks into rows with ``slot``, ``hour_no`` and ``validdate``."""
    return (
        blocks.withColumn("slot", explode(sequence(lit(0), lit(span - 1))))
        .filter(bit_get("present", "slot") == 1)
        .withColumns({column: get(column, "slot") for column in columns})
        .withColumn("hour_no", col("block_start") + col("slot"))
        .withColumn("validdate", hour_number_to_timestamp("hour_no"))
        .drop("present", "block_start")
    )
