"""Split batches of text into words as UTF-8 byte spans, without a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm import arrays

WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_classes(separators: bytes, *groups: bytes) -> bytes:
    """Build a byte class lookup table: 0 for separators, 2 and up for ``groups``, 1 otherwise."""
    byte_classes = dict.fromkeys(separators, 0)
    for class_id, group in enumerate(groups, 2):
        byte_classes |= dict.fromkeys(group, class_id)
    return bytes(byte_classes.get(value, 1) for value in range(256))


WHITESPACE_BYTE_CLASSES = build_byte_classes(WHITESPACE)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` spans ``lengths[i]`` bytes from ``starts[i]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        binary_words = arrays.to_binary(
            self.data[self.in_word], arrays.counts_to_offsets(self.lengths)
        )
        return binary_words.view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return arrays.hash_uint64(
                arrays.hash_uint64(blocks) + remaining.view(np.uint64)
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * arrays.concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_word_idx] += arrays.row_sums(
            tail_hashes, arrays.counts_to_offsets(tail_counts)
        )
        return hashes


def split_words(
    texts: pa.Array,
    byte_classes: bytes = WHITESPACE_BYTE_CLASSES,
    boundary_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.not_equal,
) -> WordSpans:
    """Split texts between adjacent bytes whose classes satisfy ``boundary_fn``, dropping separators."""
    data, text_offsets = arrays.from_binary(texts, np.uint8)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_fn(class_ids[:-1], class_ids[1:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    in_word = class_ids != 0
    word_idx = np.flatnonzero(in_word[boundaries[:-1]])
    starts = boundaries[word_idx]
    lengths = boundaries[word_idx + 1] - starts
    return WordSpans(
        data, in_word, starts, lengths, np.searchsorted(starts, text_offsets)
    )
