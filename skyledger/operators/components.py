"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every
node merges into the neighbour with the lowest random rank, which shrinks any graph by a constant
factor per step. This version extends the neighbourhood to all nodes that union-find connects within
one task's batch of edges. Edges are range-partitioned by node ID, so star graphs and graphs whose
IDs have spatial or temporal locality converge in few steps.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from skyledger.operators.joins import lookup_join
from skyledger.scratch import materialize, materialize_with_count
from skyledger.session import get_shuffle_partitions


def connected_components(edges: DataFrame, batch_edges: int = 500_000) -> DataFrame:
    """Return the ``component`` of each ``node`` in the 64-bit (``source``, ``target``) edge list.

    A component is identified by one of its node IDs. Regardless of graph size, edges are split into
    at least the session's number of shuffle partitions and contracted until none remain. Each task
    holds at most about ``batch_edges`` edges at once, and each step is materialized before the next.
    """
    return connected_components_with_count(edges, batch_edges)[0]


def connected_components_with_count(
    edges: DataFrame, batch_edges: int = 500_000
) -> tuple[DataFrame, int]:
    """Return the result of :func:`connected_components` and its row count."""
    edges, edge_count = materialize_with_count(edges.select("source", "target"))
    steps = []
    while edge_count:
        leaders, node_count = _choose_leaders(
            edges, edge_count, len(steps), batch_edges
        )
        steps.append((leaders, node_count))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, leaders, node_count)
        )

    components, row_count = steps.pop() if steps else (edges, 0)
    for leaders, node_count in reversed(steps):
        leader_components = components.toDF("leader", "component")
        components = lookup_join(
            leaders, leader_components, ["leader"], table_rows=row_count
        ).select("node", coalesce("component", "leader"))
        row_count = node_count
    components = components.toDF("node", "component")
    return materialize(components) if steps else components, row_count


def union_find(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Union the (left, right) pairs and map each of ``range(size)`` to its set's smallest member."""
    parent = np.arange(size)
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _choose_leaders(
    edges: DataFrame, edge_count: int, step: int, batch_edges: int
) -> tuple[DataFrame, int]:
    """Return each node's ``leader`` and the node count."""
    find_leaders = partial(_leaders_per_batch, step=step, batch_edges=batch_edges)
    num_partitions = max(
        math.ceil(edge_count / batch_edges), get_shuffle_partitions(edges.sparkSession)
    )
    return materialize_with_count(
        edges.repartitionByRange(num_partitions, "source", "target")
        .sortWithinPartitions("source")
        .mapInPandas(find_leaders, "node long, leader long, rank long")
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, node_count: int) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for key in ("source", "target"):
        edges = lookup_join(
            edges,
            leaders.toDF(key, f"{key}_leader"),
            [key],
            "inner",
            table_rows=node_count,
        )
    endpoints = (col("source_leader"), col("target_leader"))
    return (
        edges.where(endpoints[0] != endpoints[1])
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _leaders_per_batch(
    frames: Iterator[pd.DataFrame], step: int, batch_edges: int
) -> Iterator[pd.DataFrame]:
    batch, edge_count = [], 0
    for frame in frames:
        batch.append(frame.to_numpy())
        edge_count += len(frame)
        if edge_count >= batch_edges:
            yield _find_batch_leaders(np.concatenate(batch), step)
            batch, edge_count = [], 0
    if edge_count:
        yield _find_batch_leaders(np.concatenate(batch), step)


def _find_batch_leaders(edges: np.ndarray, step: int) -> pd.DataFrame:
    """Map each node to the lowest-ranked node in its connected component within the batch."""
    endpoints = edges.ravel()
    # The hash is one-to-one on 64-bit integers, so no two nodes share a rank.
    endpoint_ranks = pd.util.hash_array(endpoints + step).view(np.int64)
    ranks, first_idx, inverse_idx = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    leader_idx = union_find(*inverse_idx.reshape(-1, 2).T, len(ranks))
    nodes = endpoints[first_idx]
    return pd.DataFrame(
        {"node": nodes, "leader": nodes[leader_idx], "rank": ranks[leader_idx]}
    )
