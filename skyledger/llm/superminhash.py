"""Shingle sets, SuperMinHash signatures and exact intersection sizes.

Based on Ertl, "SuperMinHash: a new minwise hashing algorithm for Jaccard similarity estimation"
(2017). Each element has its own permutation of the signature slots. Its hash value for a slot is
that slot's rank in the permutation plus a random fraction, and each slot keeps the minimum. An
element that is the minimum in one slot is less likely to be in others, which reduces variance. A
set can stop early once all its slots are filled, since later ranks cannot produce a smaller value.

Each permutation is defined by a random start and stride modulo a prime number of slots. Any two
slots then have the same rank distribution as under a uniformly random permutation, which is all
the variance depends on, and no permutation has to be stored in memory.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm import arrays
from skyledger.llm.words import split_words

SIGNATURE_LENGTH = 251

_EMPTY_SLOT = np.uint64(2**64 - 1)
_FRACTION_BITS = 56
_MATRIX_COLUMNS = 2048


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's shingle doesn't extend into the next text.
    starts = words.bounds[:-1] + np.arange(len(texts)) * shingle_words
    padded_hashes = np.zeros(words.bounds[-1] + len(texts) * shingle_words, np.uint64)
    padded_hashes[arrays.concat_ranges(starts, words.counts)] = words.hashes()
    rolling_hashes = padded_hashes
    for shift in range(1, shingle_words):
        rolling_hashes = (
            rolling_hashes[:-1] * arrays.GOLDEN_RATIO_64 + padded_hashes[shift:]
        )

    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    shingles = arrays.hash_uint64(rolling_hashes[arrays.concat_ranges(starts, counts)])
    offsets = arrays.counts_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one signature row of ``SIGNATURE_LENGTH`` values per set of hashed elements."""
    sizes = np.diff(offsets)
    signatures = np.full((len(sizes), SIGNATURE_LENGTH), _EMPTY_SLOT)
    active_sets = np.flatnonzero(sizes)
    row_offset = np.repeat(active_sets * SIGNATURE_LENGTH, sizes[active_sets])
    slot = (((elements >> 32) * SIGNATURE_LENGTH) >> 32).astype(np.uint16)
    stride = (((elements & 0xFFFFFFFF) * (SIGNATURE_LENGTH - 1)) >> 32).astype(
        np.uint16
    ) + 1
    rng_state = arrays.hash_uint64(elements)
    for rank in range(SIGNATURE_LENGTH):
        hash_values = rng_state >> (64 - _FRACTION_BITS) | np.uint64(
            rank << _FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), row_offset + slot, hash_values)
        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active = np.repeat(has_empty_slots, sizes[active_sets])
            row_offset, slot, stride, rng_state = (
                arr[is_active] for arr in (row_offset, slot, stride, rng_state)
            )
            active_sets = active_sets[has_empty_slots]
        slot += stride
        slot -= (slot >= SIGNATURE_LENGTH) * np.uint16(SIGNATURE_LENGTH)
        rng_state *= arrays.GOLDEN_RATIO_64
    return signatures


def choose_rows_per_band(similarity: float, max_false_negative_rate: float) -> int:
    """Return the most rows per LSH band that meet the false negative limit at ``similarity``."""
    for rows in range(SIGNATURE_LENGTH, 0, -1):
        if (1 - similarity**rows) ** (
            SIGNATURE_LENGTH // rows
        ) <= max_false_negative_rate:
            return rows
    raise ValueError(
        f"{SIGNATURE_LENGTH} slots miss pairs of similarity {similarity} too often"
    )


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key."""
    num_bands = SIGNATURE_LENGTH // rows_per_band
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = arrays.hash_uint64(
            keys * arrays.GOLDEN_RATIO_64
            + signatures[:, row * num_bands : (row + 1) * num_bands]
        )
    return keys.view(np.int64)


def compute_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each set in ``left`` with each other set in ``right``.

    Only elements that occur in at least two sets contribute. Near-duplicates have few distinct such
    elements, so multiplying their incidence matrices gives all intersection sizes at once.
    """
    sort_order = np.argsort(elements)
    equals_previous = np.concatenate(
        [[False], np.diff(elements[sort_order]) == 0, [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = arrays.counts_to_row_indices(np.diff(offsets))[sort_order[is_shared]]
    col_indices = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    num_cols = col_indices[-1] + 1 if len(col_indices) else 0

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, num_cols, _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, num_cols - start)
        block = slice(*np.searchsorted(col_indices, [start, start + width]))
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[set_indices[block], col_indices[block] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes.astype(np.int64)
