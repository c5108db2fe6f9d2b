"""Tests for the HNSW index against brute-force search."""

import math

import numpy as np
import pytest

from skyledger.llm import hnsw
from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.llm.neighbours import VectorIndex, build_index, recall
from tests.llm.support import make_df, add_conflicting_columns
from tests.support import collect_sorted_rows


def generate_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 48))
    if kind == "clustered":
        vectors = rng.normal(size=(12, 48))[rng.integers(12, size=count)] + vectors / 20
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        vectors * rng.lognormal(0, 0.5, (count, 1))
        if kind == "of any length"
        else vectors
    )


@pytest.mark.parametrize("kind", ["uniform", "clustered", "of any length"])
def test_single_graph_recall_is_at_least_90_percent(kind):
    vectors = generate_vectors(kind, 3000).astype(np.float32)
    queries = vectors[::30]

    layers = hnsw.build_graph(vectors, degree=16, beam=64)
    approx_neighbours = hnsw.search(vectors, layers, queries, beam=96)[:, :10]

    exact_neighbours = np.argsort(-queries @ vectors.T)[:, :10]
    assert [links.shape for links in layers] == [(3000, 32), (187, 16), (11, 16)]
    assert (
        np.mean(
            [np.isin(*pair).mean() for pair in zip(exact_neighbours, approx_neighbours)]
        )
        >= 0.9
    )


def test_reloaded_index_returns_exact_scores_for_batched_queries(spark, tmp_path):
    vectors = generate_vectors("of any length", 4000)
    embeddings_df = make_df(
        spark, TABLE_SCHEMAS["embeddings"], enumerate(vectors.tolist())
    )
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    build_index(add_conflicting_columns(embeddings_df, "shard vector score node")).save(
        f"{tmp_path}/index"
    )
    index = VectorIndex.load(spark, f"{tmp_path}/index")

    approx_df = index.search(queries_df, 20, block_rows=15)
    exact_df = index.search_exactly(queries_df, 20)

    scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    assert collect_sorted_rows(exact_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 4000, 100)
        for rank, vec_id in enumerate(np.argsort(-scores[query_id])[:20], 1)
    ]
    hits = collect_sorted_rows(approx_df, "query_id", "vec_id", "score")
    assert [score for *_, score in hits] == pytest.approx(
        [scores[q, v] for q, v, _ in hits], 1e-12
    )
    assert (
        index.rows.count() == 4000
        and len(hits) == 800
        and recall(approx_df, exact_df) >= 0.9
    )


def test_large_norm_outliers_do_not_degrade_shard_recall(spark):
    vectors = generate_vectors("of any length", 4000)
    vectors[1::250] *= 1e80
    embeddings_df = make_df(
        spark, TABLE_SCHEMAS["embeddings"], enumerate(vectors.tolist())
    )
    index = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")

    assert (
        recall(index.search(queries_df, 20), index.search_exactly(queries_df, 20))
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *((n, [1.0, 2.0]) for n in range(300)),
        *((n, vector) for n, vector in enumerate(invalid_vectors, 1000)),
        *[
            (2000, [1e150, 0.0, 0.0]),
            (2001, [-2.0, 0.0, 1.0]),
            (2001, [-2.0, 0.0, 1.0]),
        ],
        *[(None, [9.0, 9.0]), (3000, [1.0])],
    ]
    embeddings_df = make_df(spark, TABLE_SCHEMAS["embeddings"], rows)

    neighbours_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 1000"), 3
    )

    tied_hits = [(1, rank, vec_id, 5) for rank, vec_id in enumerate([0, 2, 3], 1)]
    assert collect_sorted_rows(neighbours_df) == [
        *tied_hits,
        (2000, 1, 2001, -2e150),
        (2001, 1, 2000, -2e150),
    ]
