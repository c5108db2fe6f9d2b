"""Distributed prefix sums and row numbers for data too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lead,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of the integer ``value`` in ``order_by`` order.

    Rows are range-partitioned and materialized so that their partition ids are stable, with one
    range per shuffle partition. A row's prefix sum is the total of all preceding ranges plus a
    running sum within its own. ``df`` is read twice, so it should be a plain scan. ``order_by``
    should end in a unique key, since tied rows land in the same partition.
    """
    partitioned_df = _partition_by_range(df, order_by)
    totals_df = partitioned_df.groupBy("_range").agg(F.sum(value).alias("total"))
    preceding_total = F.sum("total").over(Window.orderBy("_range")) - col("total")
    offsets_df = totals_df.select("_range", preceding_total.alias("_offset"))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(
            "before", col("_offset") + F.sum(value).over(running_window) - value
        )
        .drop("_range", "_offset")
    )


def with_positions(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row number per ``group_col`` in ``order_by`` order.

    Nulls form their own group. A large group spans several range partitions, but only the last
    group in a partition can continue into the next, so just one count per partition is carried over.
    """
    partitioned_df = _partition_by_range(df, [group_col, *order_by]).withColumn(
        "_group", struct(group_col)
    )
    keys = ["_range", "_group"]
    last_groups_df = partitioned_df.groupBy("_range").agg(
        F.max("_group").alias("_group")
    )
    last_group_counts_df = (
        partitioned_df.join(broadcast(last_groups_df), keys, "left_semi")
        .groupBy(keys)
        .count()
    )
    offsets_df = last_group_counts_df.select(
        lead("_range").over(Window.orderBy("_range")),
        "_group",
        F.sum("count").over(Window.partitionBy("_group").orderBy("_range")),
    ).toDF(*keys, "_carried")
    local_position = row_number().over(Window.partitionBy(keys).orderBy(*order_by)) - 1
    return (
        partitioned_df.join(broadcast(offsets_df), keys, "left")
        .withColumn("position", zeroifnull("_carried") + local_position)
        .drop(*keys, "_carried")
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned_df.withColumn("_range", spark_partition_id()))
