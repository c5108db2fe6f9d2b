"""Tests for joins that use a Bloom filter to shuffle only candidate matches."""

import pytest
from pyspark.sql.functions import col, when

from skyledger.llm.sieve import split_by_bloom_filter, bloom_filter_join
from tests.llm.support import make_df, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def docs(spark):
    """Return skewed documents: a third share one ID and a sixth have a null ID."""
    row_id = col("id")
    doc_id = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id - 100)
    df = spark.range(3000).select(
        row_id.cast("string").alias("text"), doc_id.alias("doc_id")
    )
    return add_conflicting_columns(df, "block bit bitmap")


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "ids", [[], [*range(-91, 2000, 7), 7, None]], ids=["empty", "filled"]
)
def test_bloom_filter_join_matches_regular_join(spark, docs, how, ids):
    labels = make_df(spark, "doc_id int, label int", [(doc_id, 1) for doc_id in ids])

    joined_df = bloom_filter_join(
        docs, labels, "doc_id", how, len(ids), hot_keys=how == "left"
    )

    expected_df = docs.join(labels, "doc_id", how)
    assert joined_df.columns == expected_df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_join_skips_bloom_filter_when_table_would_saturate_it(spark, docs):
    labels = make_df(spark, "doc_id long, label int", [(7, 1)])

    joined_df = bloom_filter_join(
        docs.select("doc_id"), labels, "doc_id", "inner", table_rows=10**10
    )

    assert "bitmap" not in get_physical_plan(joined_df)
    assert joined_df.count() == docs.filter("doc_id = 7").count()


def test_million_key_filter_has_low_false_positive_rate_without_shuffle(spark):
    corpus_df = spark.range(0, 20_000_000, 101).toDF("doc_id")
    labelled_df = spark.range(0, 20_000_000, 20).toDF("doc_id")
    is_labelled = col("doc_id") % 20 == 0

    candidates_df, unmatched_df = split_by_bloom_filter(
        corpus_df, labelled_df, "doc_id"
    )

    assert unmatched_df.filter(is_labelled).isEmpty()
    assert candidates_df.filter(~is_labelled).count() < corpus_df.count() / 1000
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)
