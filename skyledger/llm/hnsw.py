"""Per-shard hierarchical navigable small-world (HNSW) graph for maximum inner product search.

Based on Malkov and Yashunin (2018). Nodes are in random order and each layer contains a prefix of
them, so a layer is an adjacency array with one row per node, and node 0 is the entry point.
Searches and inserts are batched so that the inner loops are vectorized with NumPy.

Each candidate's score, node ID and "expanded" bit are packed into a 64-bit key that sorts best
first.
"""

import numpy as np

from skyledger.llm import arrays

NO_NODE = -1

_NO_KEY = np.iinfo(np.int64).max
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_MAX_GATHER_FLOATS = 1 << 17


def compute_layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return the node count and neighbours per node for each layer, bottom layer first."""
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Return the graph layers, bottom first, for distinct, shuffled float32 ``vectors``."""
    layers: list[np.ndarray] = []
    for num_nodes, max_neighbours in reversed(
        compute_layer_shapes(len(vectors), degree)
    ):
        links = np.full((num_nodes, max_neighbours), NO_NODE, np.int32)
        for start in range(0, num_nodes, _BATCH_SIZE):
            # Route through the upper layers only once all their nodes are linked in this layer.
            upper_layers = layers if layers and len(layers[0]) <= start else []
            _insert_nodes(
                vectors,
                [links, *upper_layers],
                np.arange(start, min(start + _BATCH_SIZE, num_nodes)),
                beam,
            )
        layers.insert(0, links)
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the top ``beam`` nodes found per query, best first and padded with ``NO_NODE``."""
    return _unpack_nodes(_search_all_layers(vectors, layers, queries, beam))


def _insert_nodes(
    vectors: np.ndarray, layers: list[np.ndarray], new_nodes: np.ndarray, beam: int
) -> None:
    links = layers[0]
    candidates = _pack_keys(vectors[new_nodes] @ vectors[new_nodes].T, new_nodes)
    np.fill_diagonal(candidates, _NO_KEY)
    if new_nodes[0]:
        candidates = np.hstack(
            [candidates, _search_all_layers(vectors, layers, vectors[new_nodes], beam)]
        )
    selected = _select_neighbours(
        vectors, np.sort(candidates)[:, :beam], links.shape[1]
    )
    links[new_nodes, : selected.shape[1]] = _unpack_nodes(selected)

    # Consider reverse links from existing nodes in the top half of the selected neighbours.
    selected = selected[:, : links.shape[1] // 2]
    row, column = np.nonzero(
        (_unpack_nodes(selected) != NO_NODE) & (_unpack_nodes(selected) < new_nodes[0])
    )
    link_targets = _unpack_nodes(selected[row, column])
    reverse_keys = _pack_keys(_unpack_scores(selected[row, column]), new_nodes[row])
    order = np.lexsort((reverse_keys, link_targets))
    targets, counts = np.unique(link_targets, return_counts=True)
    reverse_candidates = np.full((len(targets), counts.max(initial=0)), _NO_KEY)
    reverse_candidates[
        arrays.counts_to_row_indices(counts), arrays.concat_ranges(0, counts)
    ] = reverse_keys[order]
    count_order = np.argsort(counts, kind="stable")
    for start in range(0, len(targets), _BATCH_SIZE):
        batch = count_order[start : start + _BATCH_SIZE]
        _update_neighbours(
            vectors,
            links,
            targets[batch],
            reverse_candidates[batch, : min(counts[batch].max(), beam)],
        )


def _update_neighbours(
    vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    existing_keys = _score_candidates(
        vectors, vectors[nodes], links[nodes], links[nodes] != NO_NODE
    )
    links[nodes] = _unpack_nodes(
        _select_neighbours(
            vectors, np.sort(np.hstack([existing_keys, candidates])), links.shape[1]
        )
    )


def _select_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, max_neighbours: int
) -> np.ndarray:
    """Select neighbours from sorted candidates using the HNSW diversity heuristic.

    Prefer candidates that are closer to the node than to any higher-ranked preferred candidate.
    """
    points = vectors[_unpack_nodes(candidates)]
    is_diverse = (
        points @ points.transpose(0, 2, 1) <= _unpack_scores(candidates)[:, None, :]
    )
    preferred = candidates != _NO_KEY
    for rank in range(candidates.shape[1] - 1):
        preferred[:, rank + 1 :] &= (
            is_diverse[:, rank, rank + 1 :] | ~preferred[:, rank, None]
        )
    order = np.argsort(~preferred, kind="stable")[:, :max_neighbours]
    return np.take_along_axis(candidates, order, axis=1)


def _search_all_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    entry_points = np.zeros((len(queries), 1), np.int64)
    for links in reversed(layers[1:]):
        entry_points = _unpack_nodes(
            _search_layer(vectors, links, queries, entry_points, _EXPANSIONS_PER_STEP)
        )
    return _search_layer(vectors, layers[0], queries, entry_points, beam)


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run beam search on one layer until each query's top ``beam`` candidates are all expanded."""
    best_keys = np.full((len(queries), beam), _NO_KEY)
    # One row per query. Column 0 is a sentinel for NO_NODE and is always marked visited.
    visited = np.zeros((len(queries), len(links) + 1), np.int16)
    visited[:, 0] = -1
    visited_flat = visited.reshape(-1)
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        flat_idx = frontier + (active * visited.shape[1] + 1)[:, None]
        is_new = visited_flat[flat_idx] == 0
        # Deduplicate nodes within a step: only the occurrence whose marker is stored gets scored.
        markers = np.arange(1, flat_idx.shape[1] + 1, dtype=np.int16)
        visited_flat[flat_idx] = markers
        new_keys = _score_candidates(
            vectors,
            queries[active],
            frontier,
            is_new & (visited_flat[flat_idx] == markers),
        )
        beam_keys = np.sort(np.hstack([best_keys[active], new_keys]))[:, :beam]

        unexpanded = beam_keys & 1 == 0
        row, rank = np.nonzero(
            unexpanded & (unexpanded.cumsum(axis=1) <= _EXPANSIONS_PER_STEP)
        )
        beam_keys[row, rank] |= 1
        best_keys[active] = beam_keys
        counts = np.bincount(row, minlength=len(active))
        frontier = np.full((len(active), _EXPANSIONS_PER_STEP, links.shape[1]), NO_NODE)
        frontier[row, arrays.concat_ranges(0, counts)] = links[
            _unpack_nodes(beam_keys[row, rank])
        ]
        active, frontier = (
            active[counts > 0],
            frontier.reshape(len(active), -1)[counts > 0],
        )
    return best_keys


def _score_candidates(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Score each query's ``nodes`` as packed keys, using ``_NO_KEY`` where ``mask`` is false."""
    query_idx = np.nonzero(mask)[0]
    node_ids = nodes[mask]
    scores = np.empty(len(node_ids), np.float32)
    step = max(_MAX_GATHER_FLOATS // vectors.shape[1], 1)
    for chunk in (
        slice(start, start + step) for start in range(0, len(node_ids), step)
    ):
        pairs = vectors.take(node_ids[chunk], axis=0), queries.take(
            query_idx[chunk], axis=0
        )
        scores[chunk] = np.einsum("ij,ij->i", *pairs)
    keys = np.full(nodes.shape, _NO_KEY)
    keys[mask] = _pack_keys(scores, node_ids)
    return keys


def _pack_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        _convert_sortable_bits((-scores).view(np.int32)).astype(np.int64) << 32
        | nodes << 1
    )


def _unpack_scores(keys: np.ndarray) -> np.ndarray:
    return -_convert_sortable_bits((keys >> 32).astype(np.int32)).view(np.float32)


def _unpack_nodes(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


def _convert_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to order-preserving integers. This function is its own inverse."""
    return bits ^ (bits >> 31) & 0x7FFFFFFF
