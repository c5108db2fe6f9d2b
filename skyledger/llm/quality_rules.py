"""Interpretable quality filters: two fixed base rules and a decision list trained on labels.

Both training and inference run as DataFrame operations in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from skyledger.llm.corpus import with_label
from skyledger.llm.decision_list import DecisionList, fit_decision_list
from skyledger.llm.text_statistics import compute_text_statistics
from skyledger.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio features available to the rules, as (scale, numerator column, denominator column).
_RATIOS = {
    "symbols_per_100_words": (100, "n_symbols", "n_words"),
    "capitals_per_100_chars": (100, "n_capitals", "word_chars"),
    "repeats_per_100_words": (100, "n_repeat_words", "n_words"),
    "duplicates_per_100_lines": (100, "n_dup_lines", "n_lines"),
    "distinct_per_100_words": (100, "n_distinct_words", "n_words"),
    "chars_per_word": (1, "word_chars", "n_words"),
    "words_per_line": (1, "n_words", "n_lines"),
}
FEATURES = (*_RATIOS, "n_words")


def train_and_apply_rules(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute statistics once, train rules on the labelled documents and apply them to all."""
    stats_df = materialize(compute_text_statistics(docs_df))
    return apply_rules(stats_df, train_rules(stats_df, labels_df))


def train_rules(stats_df: DataFrame, labels_df: DataFrame) -> DecisionList:
    """Train rules to reject documents that pass the base rules but are labelled ``quality`` 0.

    No rules are learned unless both classes are present.
    """
    passed_df = _with_features(stats_df.filter(~_fails_base_rules())).select(
        "doc_id", *FEATURES
    )
    train_df = materialize(with_label(passed_df, labels_df, "quality"))
    return fit_decision_list(train_df, FEATURES, ~col("label"))


def apply_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first learned rule to reject the row, if any) and ``kept``.

    The base rules reject texts with fewer than 20 words, including empty and null texts, and texts
    with over 30% of their words in repeated n-grams. Each row is evaluated independently.
    """
    rule_cols = {"base_failed": _fails_base_rules(), "rule": rules.first_match()}
    return (
        _with_features(stats_df)
        .withColumns(rule_cols)
        .withColumn("kept", ~col("base_failed") & col("rule").isNull())
        .drop(*_RATIOS)
    )


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _with_features(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumns(
        {
            name: scale * try_divide(num, denom)
            for name, (scale, num, denom) in _RATIOS.items()
        }
    )
