"""Pack documents into training sequences, ordered along a Hilbert curve.

Each document's token frequencies are projected onto a few dimensions by hashing each token to a
point. Documents are range-sorted by the Hilbert key of their projection, so adjacent documents use
similar tokens, and the resulting token stream is split into sequences. Only the last needs padding.
The sort and prefix sums shuffle only keys and lengths, and each text is tokenized once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from skyledger.llm import arrays
from skyledger.llm.hilbert import compute_hilbert_keys
from skyledger.llm.prefix_sums import with_positions, with_prefix_sums
from skyledger.llm.tasks import WorkerSingleton, map_slices
from skyledger.llm.tokens import broadcast_encoder
from skyledger.operators.joins import lookup_join
from skyledger.scratch import materialize_with_count

_DIMENSIONS = 4
_BITS = 15
# Larger text batches have a higher proportion of repeated words.
_TOKENIZE_BATCH_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each, and split them into chunks that fill sequences.

    A chunk holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores the token ids as little-endian
    unsigned 32-bit integers. Empty or null text produces only ``end_id``, and long text spans
    several sequences. Documents with the same Hilbert key are ordered by ``doc_id``, nulls first.

    Rows with a duplicate ``doc_id``, as in a multi-epoch mix, are all packed and are distinguished
    by ``copy``. Each copy number gets a separate pass over the curve, which keeps duplicates apart.
    Rows with a null id are numbered the same way, but are not duplicates and all go in the first pass.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must have room for a token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    tokenized, count = materialize_with_count(
        map_slices(
            docs.select(col("doc_id").cast("long"), "text"),
            partial(_tokenize, encoder=encoder, end_id=end_id),
            "doc_id long, curve_key long, doc_tokens long, ids binary",
            max_bytes=_TOKENIZE_BATCH_BYTES,
        ).withColumn("row_id", monotonically_increasing_id())
    )
    token_offsets = _compute_token_offsets(tokenized.drop("ids"))
    docs_with_offsets = lookup_join(
        tokenized, token_offsets, ["row_id"], "inner", table_rows=count, hot_keys=False
    )
    return map_slices(
        docs_with_offsets.select("doc_id", "copy", "before", "doc_tokens", "ids"),
        partial(_split_at_sequence_boundaries, sequence_length=sequence_length),
        "doc_id long, copy long, start long, length long, doc_tokens long,"
        " sequence_id long, offset long, ids binary",
        column="ids",
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    The lengths let a trainer mask attention between documents. A short sequence is padded with
    ``pad_id``, unless its ``n_tokens`` is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_length - col("n_tokens")
    ).otherwise(0)
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a Hilbert key per non-empty row of token ids from the mean of their hashed points."""
    hashes = arrays.hash_uint64(
        np.arange(int(ids.max()) + 1, dtype=np.uint64) + arrays.GOLDEN_RATIO_64
    )
    points = (hashes.view(np.uint16) >> (16 - _BITS)).view(np.uint64).take(ids)
    coordinates = points.view(np.uint16).reshape(-1, _DIMENSIONS).T
    sums = [np.add.reduceat(axis, offsets[:-1], dtype=np.int64) for axis in coordinates]
    return compute_hilbert_keys(
        np.column_stack(sums) // np.diff(offsets)[:, None], _BITS
    )


def _compute_token_offsets(keys: DataFrame) -> DataFrame:
    """Return the ``copy`` number and token offset in curve order (``before``) for each ``row_id``."""
    longest_first = [desc("doc_tokens"), "curve_key", "row_id"]
    numbered = with_positions(keys, "doc_id", longest_first).withColumnRenamed(
        "position", "copy"
    )
    pass_index = when(col("doc_id").isNull(), 0).otherwise(col("copy"))
    token_offsets = with_prefix_sums(
        numbered, [pass_index, "curve_key", "doc_id", "copy"], col("doc_tokens")
    )
    return token_offsets.select("row_id", "copy", "before")


def _tokenize(
    docs: pa.RecordBatch, encoder: WorkerSingleton, end_id: int
) -> Iterator[pa.RecordBatch]:
    ids, offsets = encoder.get().encode(docs["text"])
    min_dtype = np.min_scalar_type(max(encoder.get().vocabulary_size - 1, end_id))
    ids = np.insert(ids.astype(min_dtype), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "curve_key": compute_curve_keys(ids, offsets),
            "doc_tokens": np.diff(offsets),
            "ids": arrays.to_binary(ids, offsets),
        }
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    doc_starts = docs["before"].to_numpy()
    token_counts = docs["doc_tokens"].to_numpy()
    doc_ends = doc_starts + token_counts
    chunk_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = arrays.counts_to_row_indices(chunk_counts)
    sequence_ids = arrays.concat_ranges(doc_starts // sequence_length, chunk_counts)
    chunk_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    chunk_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - chunk_starts
    )

    token_bytes, _ = arrays.from_binary(docs["ids"], np.uint8)
    ids = token_bytes.view(f"u{len(token_bytes) // token_counts.sum()}").astype("<u4")
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "copy": docs["copy"].take(doc_indices),
            "start": chunk_starts - doc_starts[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": sequence_ids,
            "offset": chunk_starts % sequence_length,
            "ids": arrays.to_binary(ids, arrays.counts_to_offsets(chunk_lengths)),
        }
    )
