"""Tests for joins that choose between broadcasting and salting."""

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id, when

from skyledger.operators.joins import BROADCAST_LIMIT_BYTES, lookup_join, salted_join
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third are exact duplicates of one key and a sixth have a null key."""
    id_col = col("id")
    key = when(id_col % 3 == 0, 7).when(id_col % 6 != 1, id_col % 500)
    return spark.range(24_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def attributes(spark):
    rows = [(key, f"name {key}") for key in [*range(400), 7, None]]
    return spark.createDataFrame(rows, "key long, name string")


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, attributes, how):
    expected = collect_sorted_rows(skewed.join(attributes, "key", how))
    assert (
        collect_sorted_rows(salted_join(skewed, attributes, ["key"], how)) == expected
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_salted_join_distributes_exact_duplicates_across_partitions(
    spark, skewed, attributes
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = salted_join(skewed, attributes, ["key"], "left")
        key_partitions = collect_sorted_rows(
            joined_df.select("key", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 1


def test_lookup_join_broadcasts_by_byte_size_not_row_count(spark, skewed, attributes):
    long_text = repeat(col("id").cast("string"), BROADCAST_LIMIT_BYTES // 4)
    oversized_lookup_df = spark.range(5).select(
        col("id").alias("key"), long_text.alias("name")
    )

    assert "_salt" not in get_physical_plan(lookup_join(skewed, attributes, ["key"]))
    assert "_salt" in get_physical_plan(
        lookup_join(skewed, oversized_lookup_df, ["key"])
    )


def test_salted_join_handles_mismatched_key_types(skewed, attributes):
    int_key_df = attributes.withColumn("key", col("key").cast("int"))
    assert collect_sorted_rows(
        salted_join(skewed, int_key_df, ["key"])
    ) == collect_sorted_rows(skewed.join(int_key_df, "key"))


def test_uniformly_distributed_keys_are_not_salted(spark, attributes):
    uniform_df = spark.range(1000).toDF("key")
    assert "_salt" not in get_physical_plan(
        salted_join(uniform_df, attributes, ["key"])
    )
