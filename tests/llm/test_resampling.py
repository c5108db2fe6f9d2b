"""Tests for importance weights and Gumbel top-k sampling."""

import math

import pytest
from pyspark.sql.functions import col, when

from skyledger.llm.resampling import (
    gumbel_top_k,
    filter_by_resampling,
    resample_for_quality,
)
from tests.llm.support import (
    make_docs_df,
    make_df,
    make_labels_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_corrupted_text(seed: int) -> str:
    """Generate text with one of three types of corruption, selected by the seed."""
    words = generate_text(seed, 120).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:4] * 30)),
    ]
    return variants[seed % 3]


def test_filter_generalizes_to_unlabelled_documents(spark):
    texts = [
        generate_text(n, 60 + n) if n % 5 else generate_corrupted_text(n)
        for n in range(400)
    ]
    texts += [generate_text("long", 50_000), None, " "]
    docs = add_conflicting_columns(
        make_docs_df(spark, texts), "label log_weight kept before"
    )
    labels = make_labels_df(
        spark, "quality", [*(int(n % 5 > 0) for n in range(200)), None]
    )

    filtered_df = filter_by_resampling(docs, labels)

    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(401) if n % 5 or n == 400
    ]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    log_weight = (
        when(col("id") % 2 == 0, math.log(3)).otherwise(0.0).alias("log_weight")
    )
    weighted_df = spark.range(40_000).select(col("id").alias("doc_id"), log_weight)

    sampled_rows = collect_sorted_rows(
        gumbel_top_k(weighted_df, 1000).filter("kept"), "rank", "doc_id"
    )

    assert [rank for rank, _ in sampled_rows] == list(range(1, 1001))
    assert sum(doc_id % 2 == 0 for _, doc_id in sampled_rows) == pytest.approx(
        750, abs=45
    )
    rerun_df = gumbel_top_k(weighted_df.repartition(3), 1000)
    assert (
        collect_sorted_rows(rerun_df.filter("kept"), "rank", "doc_id") == sampled_rows
    )


def test_keeps_all_nonempty_documents_when_there_are_no_labels(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (None, "c"), (2, "")],
    )

    result_df = resample_for_quality(docs, make_labels_df(spark, "quality", []))

    expected = [(None, 0, True), (1, 0, True), (1, 0, True), (2, None, False)]
    assert collect_sorted_rows(result_df, "doc_id", "log_weight", "kept") == expected
