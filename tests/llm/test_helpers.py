"""Tests for word splitting, batch slicing, prefix sums and threshold selection."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from skyledger.llm.prefix_sums import with_positions, with_prefix_sums
from skyledger.llm.tasks import limit_arrow_batch_size, iter_slices
from skyledger.llm.thresholds import find_best_threshold
from skyledger.llm.words import split_words
from tests.llm.support import make_df, words_of
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aab \t\n\x0b\x00\xa0é😀", max_size=60), max_size=6)
)
def test_words_and_hashes_match_python_split(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])

    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slices_cover_all_rows_and_split_after_oversized_row():
    column = pa.array(["ab", None, "c" * 50, "", "de", "fg", "h"])

    assert list(iter_slices(column, 4)) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert list(iter_slices(column[:0])) == []


def test_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        yield from (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))

    limit_arrow_batch_size(spark)

    assert max(
        collect_sorted_rows(texts_df.mapInArrow(get_batch_sizes, "bytes long"))
    ) < (5 << 20,)


def test_prefix_sums_accumulate_across_range_partitions(spark):
    df = spark.range(500).withColumn("value", col("id") % 7)

    prefix_sums_df = with_prefix_sums(df, [desc("id")], col("value"))

    expected = accumulate((n % 7 for n in range(499, 0, -1)), initial=0)
    assert [
        prefix_sum
        for _, prefix_sum in collect_sorted_rows(prefix_sums_df, "id", "before")
    ] == list(expected)[::-1]


def test_positions_are_consecutive_when_group_spans_partitions(spark):
    id_col = col("id")
    group_key = when(id_col % 2 == 0, 7).when(id_col % 3 == 0, id_col % 100)
    df = spark.range(6000).withColumn("doc_id", group_key)
    expected_position = (
        row_number().over(Window.partitionBy("doc_id").orderBy(desc("id"))) - 1
    )

    positions_df = with_positions(df, "doc_id", [desc("id")])

    assert collect_sorted_rows(positions_df) == collect_sorted_rows(
        df.withColumn("position", expected_position)
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = collect_sorted_rows(
            positions_df.select("doc_id", "position", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({partition_id for doc_id, _, partition_id in rows if doc_id == 7}) > 1


def test_best_threshold_separates_classes(spark):
    rows = [
        (-90.0, False),
        (-40.0, False),
        (3.0, True),
        (9.0, True),
        (None, False),
        (0.0, None),
    ]
    df = make_df(spark, "value double, good boolean", rows)

    assert -10 < find_best_threshold(df, df.value, df.good) < 0
    assert find_best_threshold(df.filter("good"), df.value, df.good) is None
