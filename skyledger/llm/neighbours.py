"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so a very common vector is spread
across all shards. The index is a regular table with one row per vector. A search sends every query
block to every shard, rescores the candidates in double precision, and merges the results into each
query's top k.

Vectors that are null, empty or all zero, or contain a null or non-finite component, are ignored, as
are rows with a null ``vec_id``. A query is compared only with vectors of the same dimension. Results
are deduplicated by ``vec_id``, keeping the highest score. Ties go to the smaller ``vec_id``.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from skyledger.llm import arrays, hnsw
from skyledger.scratch import materialize

_MIN_SHARDS = 8
# Maximum number of vector components per shard or query block, regardless of dimension.
_MAX_FLOATS = 4 << 20
_QUERY_BATCH_SIZE = 256
# Base-2 exponent limits for a shard's largest component and for gaps between vector magnitudes.
_MAX_EXPONENT = 50
_MAX_EXPONENT_GAP = 16
_INDEX_SCHEMA = (
    "dimension int, shard int, vec_id long, vector array<double>, node int, degree int,"
    " neighbours array<int>"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index storing each vector's ``shard``, ``node`` and ``neighbours`` in all layers.

    Identical vectors in a shard share a node. Its neighbours are stored in the row with the
    smallest id.
    """

    rows: DataFrame

    def save(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        self.rows.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by :meth:`save`."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def search(
        self, queries: DataFrame, k: int, beam: int = 96, block_rows: int = 20_000
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours.

        The result has ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. Queries use the
        same columns as the indexed embeddings and never match their own ``vec_id``. A wider
        ``beam`` improves recall.
        """

        def search_graph(shard: _Shard, vectors: np.ndarray) -> np.ndarray:
            normalized = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
                np.float32
            )
            candidates = hnsw.search(
                shard.points, shard.layers, normalized, max(beam, 2 * k)
            )
            return candidates[:, : 2 * k]

        return self._merged_hits(queries, k, block_rows, search_graph)

    def search_exactly(
        self, queries: DataFrame, k: int, block_rows: int = 20_000
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search` to get the ground truth for :func:`recall`."""

        def search_brute_force(shard: _Shard, vectors: np.ndarray) -> np.ndarray:
            id_order = np.argsort(shard.ids[shard.bounds[:-1]])
            return id_order[
                np.argsort(-vectors @ shard.vectors[id_order].T, kind="stable")[
                    :, : 2 * k
                ]
            ]

        return self._merged_hits(queries, k, block_rows, search_brute_force)

    def _merged_hits(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        find_candidates: Callable[["_Shard", np.ndarray], np.ndarray],
    ) -> DataFrame:
        def search_shard(rows: pa.Table, query_block: pa.Table) -> pa.Table:
            if not rows.num_rows or not query_block.num_rows:
                return _HIT_SCHEMA.empty_table()
            shard = _Shard(rows)
            hits = pa.concat_tables(
                shard.hits(batch, find_candidates(shard, _to_matrix(batch)), k)
                for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
            )
            pairs = hits.group_by(["query_id", "vec_id"], use_threads=False)
            return pairs.aggregate([("score", "max")]).rename_columns(
                {"score_max": "score"}
            )

        queries = _filter_valid_embeddings(queries)
        num_blocks = _compute_num_partitions(queries, block_rows)
        last_shard = self.rows.agg(F.max("shard")).first()[0] or 0
        group_keys = ("dimension", "shard", "block")
        rows = self.rows.withColumn("block", _explode_range(num_blocks - 1))
        replicated_queries = queries.withColumns(
            {
                "shard": _explode_range(last_shard),
                "block": _assign_partition(num_blocks),
            }
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            rows.groupBy(*group_keys)
            .cogroup(replicated_queries.groupBy(*group_keys))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def build_index(
    embeddings: DataFrame, shard_rows: int = 16_384, degree: int = 16, beam: int = 64
) -> VectorIndex:
    """Build an index over the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    Each node has ``degree`` neighbours per layer, and twice as many in the base layer. They are
    selected from the ``beam`` nearest candidates found when the node is inserted.
    """
    if degree < 2:
        raise ValueError("a node needs at least two neighbours")

    def build_shard(rows: pa.Table) -> pa.Table:
        return _build_shard_graph(rows, degree, max(beam, 2 * degree))

    vectors = _filter_valid_embeddings(embeddings)
    shard = _assign_partition(
        max(_compute_num_partitions(vectors, shard_rows), _MIN_SHARDS)
    )
    sharded = vectors.select(
        "dimension",
        shard.alias("shard"),
        "vec_id",
        "vector",
        xxhash64("vector").alias("lot"),
    )
    return VectorIndex(
        materialize(
            sharded.groupBy("dimension", "shard").applyInArrow(
                build_shard, _INDEX_SCHEMA
            )
        )
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours in ``results``, or 1 if ``ground_truth`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


class _Shard:
    """A shard's in-memory graph, with each node's vector and sorted ``ids`` (offsets in ``bounds``)."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self.ids = rows["vec_id"].to_numpy()
        self.bounds = arrays.counts_to_offsets(np.bincount(rows["node"].to_numpy()))
        [nodes] = rows.take(self.bounds[:-1]).combine_chunks().to_batches()
        self.vectors = _to_matrix(nodes)
        self.points = _rescale_to_float32(self.vectors)

        flat_neighbours = nodes["neighbours"].values.to_numpy()
        offsets = nodes["neighbours"].offsets.to_numpy()
        self.layers = []
        for size, width in hnsw.compute_layer_shapes(
            len(nodes), nodes["degree"][0].as_py()
        ):
            self.layers.append(flat_neighbours[offsets[:size, None] + np.arange(width)])
            offsets = offsets + width

    def hits(self, queries: pa.RecordBatch, candidates: np.ndarray, k: int) -> pa.Table:
        """Rescore each query's candidate nodes and return its top ``k`` rows."""
        query_ids = queries["vec_id"].to_numpy()
        node_scores = (
            (self.vectors[candidates] * _to_matrix(queries)[:, None, :])
            .sum(axis=2)
            .ravel()
        )
        id_counts = np.where(
            candidates == hnsw.NO_NODE, 0, np.diff(self.bounds)[candidates]
        ).clip(max=k + 1)
        query_indices = arrays.counts_to_row_indices(id_counts.sum(axis=1))
        scores = np.repeat(node_scores, id_counts.ravel())
        ids = self.ids[
            arrays.concat_ranges(self.bounds[candidates].ravel(), id_counts.ravel())
        ]

        order = np.lexsort((ids, -scores, query_indices))
        order = order[ids[order] != query_ids[query_indices[order]]]
        top_k = order[arrays.concat_ranges(0, np.bincount(query_indices[order])) < k]
        return pa.table(
            [query_ids[query_indices[top_k]], ids[top_k], scores[top_k]],
            schema=_HIT_SCHEMA,
        )


def _build_shard_graph(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    sort_keys = [("lot", "ascending"), ("vec_id", "ascending")]
    [rows] = rows.sort_by(sort_keys).drop_columns("lot").combine_chunks().to_batches()
    vectors = _to_matrix(rows)
    is_first = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
    node_ids = np.cumsum(is_first, dtype=np.int32) - 1
    layers = hnsw.build_graph(_rescale_to_float32(vectors[is_first]), degree, beam)

    first_rows = np.flatnonzero(is_first)
    row_indices = np.concatenate(
        [np.repeat(first_rows[: len(layer)], layer.shape[1]) for layer in layers]
    )
    flat_neighbours = np.concatenate([layer.ravel() for layer in layers])[
        np.argsort(row_indices, kind="stable")
    ]
    neighbours = arrays.to_list_array(
        flat_neighbours,
        arrays.counts_to_offsets(np.bincount(row_indices, minlength=len(rows))),
    )
    is_duplicate = (
        pd.DataFrame({"node": node_ids, "id": rows["vec_id"]}).duplicated().to_numpy()
    )
    return (
        pa.table(rows)
        .append_column("node", [node_ids])
        .append_column("degree", [np.full(len(rows), degree, np.int32)])
        .append_column("neighbours", [neighbours])
        .filter(~is_duplicate)
    )


def _to_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["vector"].flatten().to_numpy().reshape(len(rows), -1)


def _rescale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert a shard's vectors to float32 for its graph, scaled so products cannot overflow.

    Large gaps in magnitude are compressed so that one huge vector does not make the others
    underflow to zero.
    """
    exponents, exponent_indices = np.unique(
        np.frexp(np.abs(vectors).max(axis=1))[1], return_inverse=True
    )
    compressed = (
        np.diff(exponents, prepend=exponents[0]).clip(max=_MAX_EXPONENT_GAP).cumsum()
    )
    shifts = compressed - compressed[-1] + _MAX_EXPONENT - exponents
    return np.ldexp(vectors, shifts[exponent_indices, None]).astype(np.float32)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return embeddings.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    ).select(
        F.size(vector).alias("dimension"),
        col("vec_id").cast("long"),
        vector.alias("vector"),
    )


def _compute_num_partitions(vectors: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_floats = vectors.agg(count("*"), F.sum("dimension")).first()
    return max(
        math.ceil(num_rows / rows_per_partition),
        math.ceil((num_floats or 0) / _MAX_FLOATS),
        1,
    )


def _assign_partition(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_range(last: int) -> Column:
    return explode(sequence(lit(0), lit(last)))
