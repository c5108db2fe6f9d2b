"""Word-based language identification with character n-gram backoff.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. Out-of-vocabulary words use the mean score of their known n-grams, starting with the
longest and backing off to shorter ones. A language that lacks a feature gets a fixed floor score.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit

from skyledger.llm import arrays
from skyledger.llm.tasks import WorkerSingleton, map_slices, make_text_udf
from skyledger.llm.words import WordSpans, build_byte_classes, split_words
from skyledger.scratch import materialize

UNDETERMINED = "und"

# A feature's order is its n-gram length. Whole words use this sentinel value.
_WORD_FEATURE_ORDER = 0
_MAX_NGRAM_ORDER = 4
_COUNT_BATCH_BYTES = 4 << 20
# Missing features are scored as this many times rarer than the rarest feature of the same order.
_FLOOR_RATIO = 10
_LETTERS_ONLY = build_byte_classes(
    bytes(set(range(128)) - set(string.ascii_letters.encode()))
)
_MODEL_SCHEMA = "lang string, order int, key long, frequency double"


@dataclass(frozen=True)
class LanguageModel:
    """The relative ``frequency`` of each hashed feature ``key``, by ``lang`` and ``order``."""

    features: pa.Table

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        spark.createDataFrame(self.features).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow())


def train_language_model(docs: DataFrame, model_size: int = 1_000_000) -> LanguageModel:
    """Train on word and n-gram counts from ``docs`` with a non-null ``lang``, including duplicates.

    The budget of ``model_size`` features is split evenly across (language, order) pairs, and each
    pair keeps its most frequent features. Rarer words are scored by n-gram backoff.
    """
    labelled_docs = docs.where(col("lang").isNotNull()).select("lang", "text")
    word_counts = (
        map_slices(
            labelled_docs,
            _count_words,
            "lang string, word string, count long",
            max_bytes=_COUNT_BATCH_BYTES,
        )
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    feature_counts = materialize(
        map_slices(
            word_counts,
            _count_features,
            "lang string, order int, key long, count long",
            "word",
        )
        .groupBy("lang", "order", "key")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = broadcast(_select_top_counts(feature_counts, model_size))
    top_features = feature_counts.join(top_counts, ["lang", "order", "count"])
    return LanguageModel(
        top_features.select("lang", "order", "key", "frequency").toArrow()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``score`` in [0, 1].

    Text with no letters gets ``und`` and score 0, as does all text if the model is empty. Ties,
    such as text in an unknown script, go to the language that sorts first and score at most 0.5.
    """
    prediction = _make_language_udf(docs.sparkSession, model)("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) that score above ``min_score``."""
    prediction = _make_language_udf(docs.sparkSession, model)("text")
    is_allowed = lit(True) if languages is None else prediction["lang"].isin(languages)
    return docs.where(is_allowed & (prediction["score"] > min_score))


def _make_language_udf(
    spark: SparkSession, model: LanguageModel
) -> Callable[[str], Column]:
    scorer = WorkerSingleton(spark, _LanguageScorer, model.features)
    return make_text_udf(
        lambda texts: scorer.get().identify(texts), "lang string, score double"
    )


class _LanguageScorer:
    def __init__(self, features: pa.Table):
        self._languages = sorted(features["lang"].unique().to_pylist())
        lang_ids = pc.index_in(
            features["lang"], pa.array(self._languages, pa.string())
        ).to_numpy()
        orders = features["order"].to_numpy()
        keys = features["key"].to_numpy()
        frequency = features["frequency"].to_numpy()
        self._tables = {}
        for order in range(_MAX_NGRAM_ORDER + 1):
            rows = np.flatnonzero(orders == order)
            rows = rows[np.argsort(keys[rows])]
            unique_keys, counts = np.unique(keys[rows], return_counts=True)
            weights = np.log(
                frequency[rows] * _FLOOR_RATIO / frequency[rows].min(initial=1)
            )
            self._tables[order] = (
                pd.Index(unique_keys),
                arrays.counts_to_offsets(counts),
                lang_ids[rows],
                weights,
            )

    def identify(self, texts: pa.Array) -> pa.Array:
        if not self._languages:
            return arrays.to_struct_array(
                lang=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        words = _extract_words(texts)
        encoded = words.strings().dictionary_encode()
        scores = self._score_words(encoded.dictionary).take(
            encoded.indices.to_numpy(), axis=0
        )
        # Words in a text are highly correlated, so divide their summed scores by sqrt(word count).
        logits = (
            arrays.row_sums(scores, words.bounds)
            / np.sqrt(words.counts.clip(1))[:, None]
        )
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predicted_lang = pa.array(self._languages).take(logits.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return arrays.to_struct_array(
            lang=pc.if_else(has_letter, predicted_lang, UNDETERMINED),
            score=pc.if_else(has_letter, confidence, 0.0),
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's log frequency relative to the floor, per language."""
        num_langs = len(self._languages)
        scores = np.zeros((len(words), num_langs))
        unscored = np.arange(len(words))
        for order in (_WORD_FEATURE_ORDER, *range(_MAX_NGRAM_ORDER, 0, -1)):
            key_index, offsets, lang_ids, weights = self._tables[order]
            word_idx, keys = _hash_features(words.take(unscored), order)
            feature_idx = key_index.get_indexer(keys)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            langs_per_feature = offsets[feature_idx + 1] - offsets[feature_idx]
            entry_idx = arrays.concat_ranges(offsets[feature_idx], langs_per_feature)
            flat_idx = (
                np.repeat(word_idx * num_langs, langs_per_feature) + lang_ids[entry_idx]
            )
            sums = np.bincount(
                flat_idx, weights[entry_idx], len(unscored) * num_langs
            ).reshape(-1, num_langs)
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            scores[unscored] = sums / match_counts.clip(1)[:, None]
            unscored = unscored[match_counts == 0]
        return scores


def _extract_words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase sequences of letters and combining marks."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]+", " "
    )
    return split_words(normalized, _LETTERS_ONLY)


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of the given order.

    For orders above 1, words are padded with a space on each side.
    """
    if order == _WORD_FEATURE_ORDER:
        return np.arange(len(words)), split_words(words).hashes().view(np.int64)
    if order > 1:
        words = pc.binary_join_element_wise("", words, "", " ")
    text = arrays.from_binary(words, np.uint8)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy()
    keys = code_points
    for shift in range(1, order):
        keys = keys[:-1] * arrays.GOLDEN_RATIO_64 + code_points[shift:]
    ngram_counts = (lengths - order + 1).clip(0)
    starts = arrays.concat_ranges(arrays.counts_to_offsets(lengths)[:-1], ngram_counts)
    return arrays.counts_to_row_indices(ngram_counts), keys[starts].view(np.int64)


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(docs):
        words, counts = _extract_words(batch["text"]).strings().value_counts().flatten()
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(words)), "word": words, "count": counts}
        )


def _count_features(words: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(words):
        for order in range(_MAX_NGRAM_ORDER + 1):
            word_idx, keys = _hash_features(batch["word"], order)
            feature_idx, keys = pd.factorize(keys)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(keys)),
                    "order": np.full(len(keys), order, np.int32),
                    "key": keys,
                    "count": np.bincount(
                        feature_idx, batch["count"].to_numpy()[word_idx]
                    ).astype(np.int64),
                }
            )


def _select_top_counts(feature_counts: DataFrame, model_size: int) -> DataFrame:
    """Return each ``count`` within the model budget and its ``frequency``, per language and order.

    Counts that sum to n have at most sqrt(2n) distinct values, which bounds window partition size.
    """
    num_groups = (
        feature_counts.select("lang", "order").distinct().agg(count("*")).scalar()
    )
    window = Window.partitionBy("lang", "order")
    total = F.sum(col("count") * col("features")).over(window)
    cumulative_features = F.sum("features").over(window.orderBy(desc("count")))
    return (
        feature_counts.groupBy("lang", "order", "count")
        .agg(count("*").alias("features"))
        .withColumns(
            {"frequency": col("count") / total, "as_frequent": cumulative_features}
        )
        .where(col("as_frequent") * num_groups <= model_size)
    )
