"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A term is a word, a phrase, or a stem ending in ``*``. Matches inside an allowlisted phrase are
ignored, and when several terms start at the same word only the highest weight counts. Weights are
summed and divided by the text length. A lexicon can be written by hand or trained from labels.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    left,
    lit,
    when,
)

from skyledger.llm import arrays
from skyledger.llm.corpus import with_label
from skyledger.llm.folding import fold
from skyledger.llm.tasks import WorkerSingleton, map_slices, make_text_udf
from skyledger.llm.thresholds import best_cut, compute_histograms
from skyledger.llm.words import split_words
from skyledger.scratch import materialize

# Harmless English phrases that contain a common insult.
ALLOWLISTED_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
)

_LENGTH_SMOOTHING_GRID = (25, 100, 200, 400, 800)
_STEM_LENGTHS = range(4, 9)
_WORDS_PER_STEM = 3
_MIN_WEIGHT = 0.5
_MIN_CLEAN_OCCURRENCES = 2


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases, and the weight per 1,000 words that scores 0.5.

    ``extra_words`` is a smoothing term added to every word count, so that a single ambiguous
    word does not flag a short text as toxic.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    threshold: float = 4.0
    extra_words: int = 100


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``matches`` count, their weighted ``density`` per 1,000 words and a ``score`` in [0, 1].

    Texts with no matches, including empty texts, score 0. Rows are scored independently.
    """
    match_stats = _compute_match_stats(docs, lexicon)
    density = _compute_match_density(match_stats, lexicon.extra_words)
    score = 1 - 1 / (1 + (density / lexicon.threshold) ** 2)
    return docs.withColumns(
        {"matches": match_stats["matches"], "density": density, "score": score}
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    allowlist: Sequence[str] = ALLOWLISTED_PHRASES,
    max_terms: int = 100_000,
) -> Lexicon:
    """Train a lexicon on all ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    A term's weight is the share of its occurrences in toxic documents, corrected for chance. Toxic
    occurrences are deduplicated by context (previous and next word), so duplicates of a toxic text
    don't inflate the weights of its other words. A stem must match several toxic words, and matching
    words that occur only in clean documents are allowlisted. The lexicon keeps the ``max_terms``
    terms with the most toxic contexts and at most as many learned allowlist entries. ``threshold``
    and ``extra_words`` are tuned to best separate the two classes.

    Returns an empty lexicon unless both classes contain words.
    """
    labelled_docs = with_label(docs.select("doc_id", "text"), labels, "toxic").drop(
        "doc_id"
    )
    word_stats = _aggregate_word_stats(labelled_docs)
    toxic_total, clean_total = word_stats.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return Lexicon({}, allowlist)

    weights = _compute_term_weights(word_stats, toxic_total / clean_total, max_terms)
    stems = [term for term in weights if term.endswith("*")]
    lexicon = Lexicon(
        weights,
        (*allowlist, *_find_clean_words_matching_stems(stems, word_stats, max_terms)),
    )
    doc_stats = labelled_docs.select(
        "label", _compute_match_stats(labelled_docs, lexicon).alias("found")
    )
    densities = [
        _compute_match_density(col("found"), smoothing)
        for smoothing in _LENGTH_SMOOTHING_GRID
    ]
    grid_results = zip(
        map(best_cut, compute_histograms(doc_stats, densities, col("label"))),
        _LENGTH_SMOOTHING_GRID,
    )
    if candidates := [
        (best[0], -best[1].margin, best[1].threshold, n)
        for best, n in grid_results
        if best
    ]:
        *_, threshold, extra_words = min(candidates)
        return replace(lexicon, threshold=threshold, extra_words=extra_words)
    return lexicon


def _compute_match_stats(docs: DataFrame, lexicon: Lexicon) -> Column:
    matcher_args = dict(lexicon.weights), list(lexicon.exceptions)
    matcher = WorkerSingleton(docs.sparkSession, _LexiconMatcher, *matcher_args)

    def match_batch(texts: pa.Array) -> pa.Array:
        match_counts, weights, word_counts = zip(
            *map(matcher.get().measure, texts.to_pylist())
        )
        return arrays.to_struct_array(
            matches=match_counts, weight=np.array(weights, float), words=word_counts
        )

    return make_text_udf(match_batch, "matches long, weight double, words long")("text")


def _compute_match_density(match_stats: Column, extra_words: int) -> Column:
    return (
        1000
        * match_stats["weight"]
        / greatest(match_stats["words"] + extra_words, lit(1))
    )


class _LexiconMatcher:
    def __init__(self, weights: Mapping[str, float], allowlist: Sequence[str]):
        patterns: dict[str, float | None] = {}
        for term, weight in sorted(weights.items(), key=lambda entry: entry[1]):
            patterns[fold(term).removesuffix(" " if term.endswith("*") else "")] = (
                weight
            )
        patterns |= dict.fromkeys(map(fold, allowlist))
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def measure(self, text: str | None) -> tuple[int, float, int]:
        """Return the number of scored matches, their total weight, and the word count."""
        normalized = fold(text)
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        spans = [
            (end - length, weight is not None, end, weight)
            for end, (length, weight) in matches
        ]
        max_weight_by_start: dict[int, float] = {}
        allowlisted_end = -1
        for start, is_term, end, weight in sorted(spans):
            if not is_term:
                allowlisted_end = max(allowlisted_end, end)
            elif end > allowlisted_end:
                max_weight_by_start[start] = max(
                    max_weight_by_start.get(start, 0.0), weight
                )
        return (
            len(max_weight_by_start),
            sum(max_weight_by_start.values()),
            normalized.count(" ") - 1,
        )


def _aggregate_word_stats(labelled_docs: DataFrame) -> DataFrame:
    """Count distinct ``toxic`` contexts and ``clean`` occurrences per normalized ``word``."""
    occurrences = map_slices(
        labelled_docs, _count_occurrences, "word string, context long, uses long"
    )
    return materialize(
        occurrences.groupBy("word", "context")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("word")
        .agg(
            count("context").alias("toxic"),
            F.sum(when(col("context").isNull(), col("uses")).otherwise(0)).alias(
                "clean"
            ),
        )
    )


def _count_occurrences(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_words(pa.array(map(fold, docs["text"].to_pylist()), pa.string()))
    is_toxic = np.repeat(docs["label"].to_numpy(zero_copy_only=False), words.counts)
    # Pad each text with a zero on both sides so contexts never cross document boundaries.
    padded = np.insert(words.hashes(), words.bounds, 0)
    positions = (
        np.arange(len(is_toxic)) + arrays.counts_to_row_indices(words.counts) + 1
    )
    context = (
        padded[positions - 1] * arrays.GOLDEN_RATIO_64 + padded[positions + 1]
    ).view(np.int64)
    occurrences = pa.table(
        {"word": words.strings(), "context": pa.array(context, mask=~is_toxic)}
    )
    counts = occurrences.group_by(["word", "context"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    yield from counts.rename_columns({"count_all": "uses"}).to_batches()


def _explode_stems(word_stats: DataFrame) -> DataFrame:
    """Explode each word into one row per prefix stem, stored in ``term``."""
    stem_length = explode(lit(list(_STEM_LENGTHS)))
    return (
        word_stats.withColumn("length", stem_length)
        .filter(col("length") <= F.length("word"))
        .withColumn("term", concat(left("word", "length"), lit("*")))
        .drop("length")
    )


def _compute_term_weights(
    word_stats: DataFrame, prior_odds: float, max_terms: int
) -> dict[str, float]:
    toxic_count = col("toxic")
    clean_count = col("clean")
    stem_stats = (
        _explode_stems(word_stats)
        .groupBy("term")
        .agg(
            F.sum(toxic_count).alias("toxic"),
            F.sum(clean_count).alias("clean"),
            count_if(toxic_count > 0).alias("toxic_words"),
        )
        .filter(col("toxic_words") >= _WORDS_PER_STEM)
        .drop("toxic_words")
    )
    weight = (toxic_count - prior_odds * clean_count - 1) / (
        toxic_count + clean_count + 1
    )
    terms = stem_stats.unionByName(word_stats.withColumnRenamed("word", "term")).filter(
        weight >= _MIN_WEIGHT
    )
    return dict(
        terms.orderBy(toxic_count.desc(), "term").select("term", weight).take(max_terms)
    )


def _find_clean_words_matching_stems(
    stems: list[str], word_stats: DataFrame, max_words: int
) -> list[str]:
    stem_lookup = word_stats.sparkSession.createDataFrame(
        pa.table({"term": pa.array(stems, pa.string())})
    )
    clean_words = word_stats.filter(
        (col("toxic") == 0) & (col("clean") >= _MIN_CLEAN_OCCURRENCES)
    )
    matched = (
        _explode_stems(clean_words)
        .join(broadcast(stem_lookup), "term")
        .select("word", "clean")
        .distinct()
    )
    return [row.word for row in matched.orderBy(desc("clean"), "word").take(max_words)]
