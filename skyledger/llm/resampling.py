"""Select high-quality documents by importance resampling.

Based on Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling" (2023). Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the
target set (documents labelled high quality) and one on the full raw corpus. A document's weight is
its likelihood ratio under the two models, and the Gumbel top-k trick samples by those weights
without replacement.

A token is a case-sensitive alphanumeric run or a run of punctuation. All bigrams of two identical
tokens map to one feature, which captures repetition regardless of the word repeated.

Weights are cross-fitted: texts are hashed into folds and scored by models fitted on the other
folds. Otherwise a document in the target set would outscore an equally good unlabelled one.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.llm import arrays
from skyledger.llm.corpus import with_label
from skyledger.llm.prefix_sums import with_prefix_sums
from skyledger.llm.tasks import limit_arrow_batch_size, iter_slices, make_text_udf
from skyledger.llm.thresholds import find_best_threshold
from skyledger.llm.words import WHITESPACE, build_byte_classes, split_words
from skyledger.scratch import materialize

_TOKEN_BYTE_CLASSES = build_byte_classes(WHITESPACE, string.punctuation.encode())
_NUM_FOLDS = 4
_COUNT_COLUMNS = [
    f"{model}_{fold}" for model in ("raw", "target") for fold in range(_NUM_FOLDS)
]
# Additive smoothing: the pseudocount per bucket, on the target set's scale for both models.
_SMOOTHING = 4
# Longer texts have their log weight normalized to this many n-grams, so that length alone does not
# determine the ranking.
_WINDOW_NGRAMS = 256


def estimate_log_ratios(
    docs_df: DataFrame, labels_df: DataFrame, bucket_bits: int = 16
) -> np.ndarray:
    """Estimate the log of the target-to-corpus probability ratio per fold and hash bucket.

    The target set is the documents labelled ``quality`` 1. If it is empty, all ratios are 1.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    labelled_df = with_label(
        docs_df.select("doc_id", "text"), labels_df, "quality", "left"
    )
    schema = ", ".join(f"{name} long" for name in ("bucket", *_COUNT_COLUMNS))
    bucket_totals = (
        labelled_df.select("text", coalesce("label", lit(False)).alias("in_target"))
        .mapInArrow(partial(_count_buckets, bucket_bits=bucket_bits), schema)
        .groupBy("bucket")
        .sum(*_COUNT_COLUMNS)
        .toArrow()
    )
    bucket_ids, *count_arrays = (column.to_numpy() for column in bucket_totals.columns)
    counts = np.zeros((len(_COUNT_COLUMNS), 1 << bucket_bits))
    counts[:, bucket_ids] = count_arrays
    raw, target = (
        fold_counts.sum(axis=0) - fold_counts for fold_counts in np.split(counts, 2)
    )
    expected = (
        raw * target.sum(axis=1, keepdims=True) / raw.sum(axis=1, keepdims=True).clip(1)
    )
    return np.log((target + _SMOOTHING) / (expected + _SMOOTHING))


def log_weight(spark: SparkSession, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of the ``text`` column, or null if it has no tokens."""
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios.ravel())
    bucket_bits = log_ratios.shape[1].bit_length() - 1

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        feature_ids, offsets = _hash_ngrams(texts, bucket_bits)
        num_windows = np.maximum(np.diff(offsets) / _WINDOW_NGRAMS, 1)
        weights = (
            arrays.row_sums(broadcast_ratios.value[feature_ids], offsets) / num_windows
        )
        return pa.array(weights, mask=np.diff(offsets) == 0)

    return make_text_udf(compute_log_weights, "double")("text")


def gumbel_top_k(weighted_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``rank`` by ``log_weight`` plus Gumbel noise, and flag the top ``k`` rows as ``kept``.

    Rows with a null weight are never kept. The noise is derived from a hash of ``doc_id``, so rows
    with the same id and weight get consecutive ranks. ``weighted_df`` is read twice.
    """
    perturbed_df = weighted_df.withColumn(
        "_key", col("log_weight") + _gumbel_noise(seed)
    )
    ranked_df = with_prefix_sums(
        perturbed_df, [desc_nulls_last("_key"), "doc_id"], lit(1)
    )
    is_sampled = (col("before") < k) & col("log_weight").isNotNull()
    return ranked_df.withColumns({"rank": col("before") + 1, "kept": is_sampled}).drop(
        "_key", "before"
    )


def resample_for_quality(
    docs_df: DataFrame, labels_df: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each document's ``log_weight``, sampling ``rank`` and ``kept`` flag.

    ``k`` defaults to the estimated number of high-quality documents: those at or above the weight
    threshold that best separates the positive and negative labels. If there is no such threshold,
    every document with at least one token is sampled.
    """
    weight = log_weight(docs_df.sparkSession, estimate_log_ratios(docs_df, labels_df))
    return _sample_documents(docs_df, weight, labels_df, k, seed)


def filter_by_resampling(
    docs_df: DataFrame, labels_df: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Filter ``docs_df`` to the rows :func:`resample_for_quality` keeps, plus ties at the cutoff.

    Weights are recomputed and compared with the lowest sampled key to avoid shuffling the texts.
    """
    weight = log_weight(docs_df.sparkSession, estimate_log_ratios(docs_df, labels_df))
    noise = _gumbel_noise(seed)
    sampled_df = _sample_documents(docs_df, weight, labels_df, k, seed).filter("kept")
    cutoff = sampled_df.agg(F.min(col("log_weight") + noise)).first()[0]
    return docs_df.filter(weight + noise >= cutoff)


def _sample_documents(
    docs_df: DataFrame, weight: Column, labels_df: DataFrame, k: int | None, seed: int
) -> DataFrame:
    weighted_df = materialize(docs_df.select("doc_id", weight.alias("log_weight")))
    if k is None:
        weight_col = col("log_weight")
        threshold = find_best_threshold(
            with_label(weighted_df, labels_df, "quality"), weight_col, col("label")
        )
        k = weighted_df.filter(
            weight_col.isNotNull() if threshold is None else weight_col >= threshold
        ).count()
    return gumbel_top_k(weighted_df, k, seed)


def _hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (fold, bucket) id for each unigram and bigram, and the per-text offsets."""
    words = split_words(texts, _TOKEN_BYTE_CLASSES)
    token_hashes = words.hashes()
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), token_hashes])
    prev_hashes[words.bounds] = 0
    bigram_hashes = arrays.hash_uint64(
        prev_hashes[:-1] * arrays.GOLDEN_RATIO_64 + token_hashes
    )
    bigram_hashes[prev_hashes[:-1] == token_hashes] = 0
    feature_ids = np.column_stack([token_hashes, bigram_hashes]).ravel() >> (
        64 - bucket_bits
    )
    folds = arrays.row_sums(token_hashes, words.bounds) % _NUM_FOLDS
    feature_ids |= np.repeat(folds << bucket_bits, 2 * words.counts)
    return feature_ids.view(np.int64), 2 * words.bounds


def _count_buckets(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    raw, target = counts = np.zeros((2, _NUM_FOLDS << bucket_bits), np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            feature_ids, offsets = _hash_ngrams(batch["text"][row_slice], bucket_bits)
            in_target = batch["in_target"][row_slice].to_numpy(zero_copy_only=False)
            raw += np.bincount(feature_ids, minlength=len(raw))
            target += np.bincount(
                feature_ids[np.repeat(in_target, np.diff(offsets))], minlength=len(raw)
            )
    counts = counts.reshape(len(_COUNT_COLUMNS), -1)
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [nonempty_buckets, *counts[:, nonempty_buckets]], ["bucket", *_COUNT_COLUMNS]
    )


def _gumbel_noise(seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit("gumbel"), lit(seed), "doc_id"), 12)
    return -log(-log((bits + 0.5) / 2**52))
