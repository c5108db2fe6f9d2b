"""Tests for text statistics (against a brute-force reference) and learned quality rules."""

import random
from collections import Counter

from pyspark.sql.functions import col, expr

from skyledger.llm.decision_list import fit_decision_list
from skyledger.llm.quality_rules import train_and_apply_rules
from skyledger.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    make_docs_df,
    make_df,
    make_labels_df,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_quality_metrics(text: str | None) -> tuple[int, ...]:
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(words)),
        sum("A" <= character <= "Z" for character in text),
    )


def test_statistics_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(2)
    long_text = generate_text(0, 40_000)
    texts = [
        *(
            None,
            "",
            " \n\n\t",
            "a " * 8,
            "a " * 9,
            "😀É\xa0x <b>#\x0bA",
            "a\na\r\na\n\n \n \na",
        ),
        *(
            "".join(rng.choices(["a ", "b\n", "c "], [6, 3, 1], k=n))
            for n in range(5, 200, 3)
        ),
        f"{long_text} {long_text[:5000]}",
    ]

    stats_df = compute_text_statistics(
        add_conflicting_columns(make_docs_df(spark, texts), "n_words words")
    )

    assert collect_sorted_rows(stats_df) == [
        (n, *brute_force_quality_metrics(text)) for n, text in enumerate(texts)
    ]
    assert not any(
        node in get_physical_plan(stats_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels(
    spark,
):
    rng = random.Random(3)
    points = [
        [rng.uniform(0, 10) for _ in "xyz"] + [rng.random() < 0.02] for _ in range(3000)
    ]
    df = make_df(
        spark, "x double, y double, z double, noise boolean", [*points, [None] * 4]
    )
    true_label = ((col("x") > 6) & (col("y") < 4)) | (col("z") < 1)

    model = fit_decision_list(df, ["x", "y", "z"], true_label != col("noise"))

    rule_conditions = sorted(
        sorted((c.feature, c.comparison) for c in rule) for rule in model.rules[:2]
    )
    assert rule_conditions == [[("x", ">="), ("y", "<")], [("z", "<")]]
    assert df.filter(expr(model.sql()).isNotNull() != true_label).count() < 45


def test_learned_rules_reject_unlabelled_corrupt_docs_and_base_rules_take_precedence(
    spark,
):
    # Every fourth text is deliberately corrupted.
    texts = [
        generate_text(n, 40 + n).replace(" ", " " if n % 4 else "### ")
        for n in range(120)
    ]
    texts += [
        generate_text(0, 19),
        generate_text(0, 20),
        f"{generate_text(0, 20)} " * 2,
        None,
    ]
    docs = make_docs_df(spark, texts)
    labels = make_labels_df(
        spark, "quality", [*(int(n % 4 > 0) for n in range(60)), None]
    )

    result_df = train_and_apply_rules(docs.union(docs.filter("doc_id = 123")), labels)

    flags = [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "base_failed", "kept")
    ]
    assert flags[:120] == [(False, n % 4 > 0) for n in range(120)]
    assert flags[120:] == [(True, False), (False, True), *[(True, False)] * 3]
    assert train_and_apply_rules(docs, labels.limit(0)).filter("kept").count() == 121
