"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm import arrays
from skyledger.llm.tasks import WorkerSingleton
from skyledger.llm.words import WHITESPACE, build_byte_classes, split_words

# Size limit for each worker's cache of words and token IDs (about 800,000 words).
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256

_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_BYTE_CLASSES = build_byte_classes(
    WHITESPACE, string.ascii_letters.encode(), _TRAILING_PUNCTUATION.encode()
)
_SPACE, _LETTER, _MARK = 0, 2, 3


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def broadcast_encoder(spark: SparkSession, path: str) -> WorkerSingleton:
    """Make an :class:`Encoder` available on every worker. Only the driver needs the file."""
    return WorkerSingleton(spark, Encoder, Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens.

    Many tokenizers drop whitespace and encode each word independently. For those, each distinct
    word is encoded once and cached, which gives the same token IDs at a tenth of the cost.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = _TokenCache()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.by_word = self._encodes_words_alone()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token IDs and the offsets of each text within it."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return token_ids, arrays.counts_to_offsets(
            [len(encoding) for encoding in encodings]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, _BYTE_CLASSES, _is_word_boundary)
        dict_encoded = words.strings().dictionary_encode()
        packed_ids = self._memo.recall(dict_encoded.dictionary)
        if packed_ids.null_count:
            cache_misses = dict_encoded.dictionary.filter(packed_ids.is_null())
            batch_starts = range(0, len(cache_misses), _WORDS_PER_CALL)
            batches = (
                cache_misses.slice(start, _WORDS_PER_CALL) for start in batch_starts
            )
            new_ids = pa.concat_arrays([self._encode_each(batch) for batch in batches])
            self._memo.remember(cache_misses, new_ids)
            packed_ids = pc.replace_with_mask(packed_ids, packed_ids.is_null(), new_ids)

        ids, offsets = arrays.from_binary(packed_ids, np.uint32)
        word_idx = dict_encoded.indices.to_numpy()
        counts = np.diff(offsets)[word_idx]
        return (
            ids[arrays.concat_ranges(offsets[word_idx], counts)],
            arrays.counts_to_offsets(counts)[words.bounds],
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return arrays.to_binary(np.array(encoding.ids, np.uint32), offsets)

    def _encodes_words_alone(self) -> bool:
        """Check whether per-word and whole-text encoding agree on every type of word boundary."""
        punctuation_cases = [
            f"Word{mark} a{mark}{mark}b x{mark}'s É{mark}1"
            for mark in _TRAILING_PUNCTUATION
        ]
        whitespace_cases = [
            f"a{space}b{space}{space}.{space}.{space}" for space in WHITESPACE.decode()
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join(punctuation_cases + whitespace_cases + added_tokens)]
        )
        return np.array_equal(
            self._encode_texts(probe)[0], self._encode_words(probe)[0]
        )


class _TokenCache:
    """Array-backed cache of packed token IDs, looked up by word hash and verified by text."""

    def __init__(self) -> None:
        # The empty word is a sentinel entry for lookups below the smallest cached hash.
        self._sorted_hashes = np.zeros(1, np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word, or null on a cache miss."""
        hashes = split_words(words).hashes()
        entries = self._entries[
            np.searchsorted(self._sorted_hashes, hashes, "right") - 1
        ]
        return pc.if_else(
            pc.equal(self._words.take(entries), words), self._ids.take(entries), None
        )

    def remember(self, words: pa.Array, packed_ids: pa.Array) -> None:
        """Cache new words, skipping the whole batch if it would exceed the size limit."""
        if (
            sum(array.nbytes for array in (self._words, self._ids, words, packed_ids))
            > _MAX_CACHE_BYTES
        ):
            return
        hashes = split_words(words).hashes()
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order], "right")
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._entries = np.insert(
            self._entries, insert_positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, packed_ids])


def _is_word_boundary(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (
        (before == _SPACE)
        | (after == _SPACE)
        | ((before == _LETTER) & (after == _MARK))
    )
