"""Text quality statistics, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.corpus import WORD_PATTERN

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts per row, all 0 for empty or null text.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    - ``n_lines``: non-blank lines.
    - ``n_distinct_words``, ``n_capitals``: distinct words, and uppercase ASCII letters.

    Words and n-grams are compared by their 64-bit hashes.
    """
    text = coalesce("text", lit(""))

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(hashes),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words_and_lines = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = _evaluate_once(
        words_and_lines,
        lambda parsed: _evaluate_once(
            transform(parsed["words"], lambda word: xxhash64(word)),
            lambda hashes: build_counts(parsed["words"], hashes, parsed["lines"]),
        ),
    )
    return docs_df.select("doc_id", inline(array(counts)))


def _count_repeated_words(hashes: Column) -> Column:
    starts = sequence(lit(1), size(hashes) - _WINDOW_WORDS + 1)
    window_hashes = transform(
        starts, lambda start: xxhash64(F.slice(hashes, start, _WINDOW_WORDS))
    )

    def compute_coverage(window_hashes: Column) -> Column:
        # Most texts have no duplicate windows, so skip the sort for them.
        has_duplicates = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_duplicates,
            _evaluate_once(
                _find_repeated_window_starts(window_hashes), _count_covered_words
            ),
        ).otherwise(0)

    return when(
        size(hashes) > _WINDOW_WORDS, _evaluate_once(window_hashes, compute_coverage)
    ).otherwise(0)


def _find_repeated_window_starts(window_hashes: Column) -> Column:
    """Return the ordered start positions of duplicate windows, found by sorting their hashes."""

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window["hash"] == get(sorted_windows, i - 1)["hash"])
            | (window["hash"] == get(sorted_windows, i + 1)["hash"]),
        )

    indexed_windows = transform(
        window_hashes, lambda key, i: struct(key.alias("hash"), i.alias("start"))
    )
    return sort_array(
        _evaluate_once(sort_array(indexed_windows), find_duplicates)["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at the sorted positions ``starts``."""
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``; in a lambda Spark recomputes it per element."""
    return transform(array(expr), lambda value: func(value))[0]
