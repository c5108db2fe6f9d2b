"""Join full texts to a lookup table, using a Bloom filter to avoid shuffling unmatched rows.

A table of labels or duplicates can be too large to broadcast while covering only part of the
corpus. In that case Spark aggregates its join keys into a fixed-size blocked Bloom filter and
broadcasts that instead. Only rows that pass the filter are shuffled for the exact join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from skyledger.operators.joins import fits_broadcast, lookup_join, estimate_size_bytes
from skyledger.scratch import materialize

# Each block is a 4 KiB Spark bitmap, so the filter stays under 32 MiB.
_BLOOM_BLOCKS = 8000
_BITS_PER_BLOCK = 32_768
_NUM_HASHES = 2
# The false positive rate is 0.5% at ten million keys and 29% at this limit.
_MAX_KEYS = 100_000_000


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    table_rows: int,
    hot_keys: bool = False,
) -> DataFrame:
    """Join the wide rows of ``df`` to a flat lookup table of at most ``table_rows`` rows.

    Supports inner, left, semi and anti joins, with the same result as a regular join. A small
    lookup table is broadcast, a larger one is used to prefilter ``df`` with a Bloom filter, and one
    that would saturate the filter falls back to a full shuffle join.
    """
    if fits_broadcast(estimate_size_bytes(lookup_df, table_rows)):
        return df.join(broadcast(lookup_df), join_key, how)

    def join_to_lookup(left_df: DataFrame) -> DataFrame:
        return lookup_join(
            left_df,
            lookup_df,
            [join_key],
            how,
            table_rows=table_rows,
            hot_keys=hot_keys,
        )

    if table_rows > _MAX_KEYS:
        return join_to_lookup(df)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, join_key)
    if how in ("left", "left_anti"):
        return join_to_lookup(candidates_df).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    return join_to_lookup(candidates_df)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and the rest."""
    # Equal keys only produce the same hash if they have the same data type.
    lookup_key = col(join_key).try_cast(df.schema[join_key].dataType)
    blocks_df = materialize(
        lookup_df.select(
            _block(lookup_key).alias("block"),
            explode(array(_bits(lookup_key))).alias("bit"),
        )
        # Repartition before aggregating: bit positions are far smaller than partial bitmaps.
        .repartition("block")
        .groupBy("block")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    bit_checks = (_is_bit_set(blocks_df["bitmap"], bit) for bit in _bits(df[join_key]))
    might_contain = reduce(and_, bit_checks, _block(df[join_key]) == blocks_df["block"])
    broadcast_df = broadcast(blocks_df)
    return df.join(broadcast_df, might_contain, "left_semi"), df.join(
        broadcast_df, might_contain, "left_anti"
    )


def _block(key: Column) -> Column:
    return pmod(xxhash64(key), _BLOOM_BLOCKS)


def _bits(key: Column) -> list[Column]:
    return [
        pmod(xxhash64(key, lit(seed)), _BITS_PER_BLOCK) for seed in range(_NUM_HASHES)
    ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    bit = bit.cast("int")
    byte = conv(F.hex(substring(bitmap, shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    return bit_get(byte, bit % 8) == 1
