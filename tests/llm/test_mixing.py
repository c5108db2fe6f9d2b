"""Tests for weighted mixing of data sources."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from skyledger.llm.mixing import plan_mix, compute_source_targets, round_robin_weights
from tests.llm.support import make_df, generate_text, add_conflicting_columns, words_of
from tests.support import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    source_sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 50}
    weights = {"a": 5, "b": 2, "c": 1, "d": 9}

    assert compute_source_targets(source_sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }
    assert sum(compute_source_targets(source_sizes, weights, 10**6, 3).values()) == 3000
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets(source_sizes, {"a": -1}, 1, 3)


def test_shares_match_sequential_allocation_per_source_in_hash_order(spark):
    sources = ["é", "Z", "a", None, *["hot"] * 9]
    rows = [
        (n, sources[n % 13], generate_text(n, n % 23).replace(" ", " \n", 2))
        for n in range(260)
    ]
    rows += [(300, "hot", generate_text(0, 3000)), (301, "a", None), (302, "void", " ")]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "size place epoch epochs target row"
    )

    mix = plan_mix(docs_df, round_robin_weights(5, 2, 1), seed=3)

    word_counts = {doc_id: len(words_of(text)) for doc_id, _, text in rows}
    sorted_sources = ["Z", "a", "hot", "void", "é", None]
    totals = {
        name: sum(word_counts[n] for n, source, _ in rows if source == name)
        for name in sorted_sources
    }
    targets = compute_source_targets(
        totals, dict(zip(sorted_sources, [5, 2, 1] * 2)), sum(totals.values()), 3
    )
    remaining = {name: round(target) for name, target in targets.items()}
    allocated = Counter()
    for _, doc_id, source in (
        collect_sorted_rows(docs_df, xxhash64(lit(3), "doc_id"), "doc_id", "source") * 3
    ):
        num_words = min(word_counts[doc_id], remaining[source])
        allocated[doc_id] += num_words
        remaining[source] -= num_words
    assert collect_sorted_rows(mix.shares()) == [
        (
            n,
            word_counts[n],
            totals[source],
            float(targets[source]),
            allocated[n],
            source,
        )
        for n, source, _ in rows
    ]

    mixed_df = mix.apply(docs_df)
    texts = {n: text for n, _, text in rows}
    emitted = Counter()
    for doc_id, epoch, text, size in collect_sorted_rows(
        mixed_df, "doc_id", "epoch", "text", "size"
    ):
        assert texts[doc_id].startswith(text) and size == "clash"
        assert emitted[doc_id] == epoch * word_counts[doc_id] and words_of(text)
        emitted[doc_id] += len(words_of(text))
    assert emitted == allocated and mixed_df.columns == docs_df.columns


def test_rows_with_duplicate_ids_split_allocation_evenly(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, "a", "w x y z")] * 2 + [(None, "b", "w x"), (2, "c", "w")],
    )

    mix = plan_mix(docs_df, {"a": 4, "b": 3}, total_words=7)

    assert collect_sorted_rows(mix.shares(), "doc_id", "taken") == [
        (None, 3),
        (1, 2),
        (1, 2),
        (2, 0),
    ]
