"""Equi-joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Hash table overhead per row and per field, excluding variable-length data.
_ROW_BYTES = 48
_FIELD_BYTES = 16

# Bloom filter size in 64-bit words for :func:`split_by_possible_match`; always fits a broadcast.
_FILTER_WORDS = 2**18


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    table_rows: int | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Join the large DataFrame ``rows`` to a flat lookup ``table``.

    Small tables are broadcast; larger ones use :func:`salted_join`. Estimating the size scans the
    table, and salting scans ``rows``. To skip the first scan, pass an upper bound ``table_rows``
    for a table without string or binary columns. To skip the second, pass ``hot_keys=False`` when
    the join keys of ``rows`` cannot be skewed.
    """
    if fits_broadcast(estimate_size_bytes(table, table_rows)):
        return rows.join(broadcast(table), list(keys), how)
    if hot_keys:
        return salted_join(rows, table, keys, how)
    return rows.join(table, list(keys), how)


def split_by_possible_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible ``table`` matches and definite non-matches.

    Builds a fixed-size Bloom filter from the table's ``keys``, which must have the same types on
    both sides. There are no false negatives, and about 1% false positives at a million keys.
    The filter is materialized eagerly, so using both results reads the table only once.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), _FILTER_WORDS)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(shifted_hash, 64).cast("int")
        )
        for shifted_hash in (
            key_hash,
            shiftright(key_hash, 6),
            shiftright(key_hash, 12),
        )
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(
        broadcast(materialize(bloom_filter)), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    shards_of: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` to avoid skew.

    Rows are first counted per key. A key that exceeds one shuffle partition gets one salt value
    for each partition it would fill, and ``other`` is replicated for those salts only. Null is
    counted like any other key. If the counts are already available, pass the result of
    :func:`compute_salt_counts` as ``shards_of``.
    """
    if shards_of is None:
        shards_of = compute_salt_counts(rows.groupBy(*keys).count(), keys)
    if not shards_of:
        return rows.join(other, list(keys), how)
    salt_count_map = map_from_arrays(
        lit(list(shards_of)), lit(list(shards_of.values()))
    )
    salt_counts = broadcast(
        rows.sparkSession.tvf.explode(salt_count_map).toDF("_key", "_shards")
    )
    num_salts = coalesce("_shards", lit(1))
    # Equal keys produce the same hash only if they have the same type.
    key_hash = xxhash64(
        *(col(key).try_cast(data_type) for key, data_type in rows.select(*keys).dtypes)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", key_hash).join(salt_counts, "_key", "left")

    # The input partition id distinguishes exact duplicates and, unlike a random number, is
    # deterministic across task retries.
    row_hash = xxhash64(
        spark_partition_id(), *(rows[column] for column in rows.columns)
    )
    left = with_salt_count(rows.withColumn("_salt", row_hash))
    left = left.withColumn("_salt", pmod("_salt", num_salts))
    right = with_salt_count(other).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    left = left.drop("_key", "_shards")
    right = right.drop("_key", "_shards")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def compute_salt_counts(key_counts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map key hash to number of salts for each key whose ``count`` exceeds one partition's share.

    There are always fewer such keys than shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(key_counts.sparkSession)
    num_salts = ceil(
        col("count") / key_counts.agg(F.sum("count")).scalar() * num_partitions
    )
    salt_counts = key_counts.select(xxhash64(*keys), num_salts.alias("shards"))
    return dict(salt_counts.filter(col("shards") > 1).collect())


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def estimate_size_bytes(table: DataFrame, row_count: int | None = None) -> int:
    """Estimate the in-memory size of a flat table, erring on the high side.

    Scans the table unless ``row_count`` is given and there are no string or binary columns.
    """
    fixed_row_bytes = _ROW_BYTES + _FIELD_BYTES * len(table.columns)
    variable_lengths = []
    for field in table.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, StringType | BinaryType):
            variable_lengths.append(coalesce(octet_length(table[field.name]), lit(0)))
    if row_count is not None and not variable_lengths:
        return row_count * fixed_row_bytes
    return (
        table.agg(
            F.sum(sum(variable_lengths, lit(fixed_row_bytes).cast("long")))
        ).first()[0]
        or 0
    )
