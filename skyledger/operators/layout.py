"""Partitioning and projection helpers for expensive transformations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, pmod, xxhash64

# A task can sort or group this many fact rows in about 200 MB, without spilling.
TASK_ROWS = 1_000_000

# Blocks are counted in a fixed number of hash buckets, so memory use is independent of table size.
_BUCKETS = 4096


def compute_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core, with at most ``TASK_ROWS`` rows in each."""
    return max(math.ceil(rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


def repartition_by_block(
    rows: DataFrame, block: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Repartition ``rows`` by block, sizing partitions by row count and splitting off hot blocks.

    A block is a group of rows with equal ``block`` values; ``_block`` is their hash. A first pass
    counts rows per hash bucket. A bucket that exceeds the mean by more than half of ``TASK_ROWS``
    contains a hot block, and its rows are returned unshuffled as the second result.
    """
    block_hash = xxhash64(*block)
    bucket = pmod(block_hash, _BUCKETS)
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(bucket_counts.values()) / _BUCKETS + TASK_ROWS / 2
    is_hot = bucket.isin(
        [bucket_id for bucket_id, count in bucket_counts.items() if count > threshold]
    )
    num_partitions = compute_num_partitions(
        rows.sparkSession,
        sum(count for count in bucket_counts.values() if count <= threshold),
    )
    repartitioned = (
        rows.filter(~is_hot)
        .repartition(num_partitions, block_hash)
        .withColumn("_block", block_hash)
    )
    return repartitioned, rows.filter(is_hot)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits to use every core; leave larger scans unchanged.

    Text compresses so well that one small file can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a plain projection into every downstream filter, but never inlines a generator.
    """
    return rows.withColumn(name, explode(array(expr)))
