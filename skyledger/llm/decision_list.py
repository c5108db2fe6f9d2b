"""Learn an ordered list of threshold rules by sequential covering.

Based on Fürnkranz and Widmer's IREP (1994) and Cohen's RIPPER (1995). Each rule is grown on two
thirds of the rows, one condition at a time by FOIL gain, and pruned on the remaining third. Covered
rows are removed before learning the next rule. Each step is one Spark aggregation over all labelled
rows, and only a histogram or a few counts are collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, pmod, xxhash64

from skyledger.llm.thresholds import Bin, iter_splits, compute_histograms


@dataclass(frozen=True)
class Condition:
    """A threshold comparison on one feature. Null values never match."""

    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions that classifies a row as positive."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return a SQL expression for the first matching rule's text, or null if none matches."""
        branches = [
            f"WHEN {_format_rule(rule)} THEN '{_format_rule(rule)}'"
            for rule in self.rules
        ]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        """Return the :meth:`sql` expression as a Column."""
        return expr(self.sql())


def fit_decision_list(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Fit rules over the numeric ``features`` columns that cover rows where ``label`` is true.

    Training stops when the next rule has no more true positives than false positives on the pruning
    set. Rows with a null ``label`` are ignored. Rows with identical features fall on the same side
    of the grow/prune split to prevent leakage from duplicates. Ties in gain are broken by the wider
    margin, then by feature order. ``df`` is read many times, so it should be a plain scan.
    """
    in_prune_set = pmod(xxhash64(*features), lit(3)) == 0
    rules: list[Rule] = []
    while len(rules) < max_rules:
        uncovered_df = df.filter(DecisionList(tuple(rules)).first_match().isNull())
        grown_rule = _grow_rule(
            uncovered_df.filter(~in_prune_set), features, label, max_conditions
        )
        rule = grown_rule and _prune_rule(
            uncovered_df.filter(in_prune_set), grown_rule, label
        )
        if not rule:
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _grow_rule(
    df: DataFrame, features: Sequence[str], label: Column, max_conditions: int
) -> Rule:
    """Greedily add up to ``max_conditions`` conditions by gain, until no negatives are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        histograms = compute_histograms(
            df.filter(_matches_rule(rule)), list(map(col, features)), label
        )
        candidates = [
            candidate
            for pair in zip(features, histograms)
            for candidate in _iter_candidate_conditions(*pair)
        ]
        if not candidates:
            break
        _, condition, false_positives = max(candidates, key=operator.itemgetter(0))
        rule += (condition,)
        if not false_positives:
            break
    return rule


def _iter_candidate_conditions(
    feature: str, bins: list[Bin]
) -> Iterator[tuple[tuple[float, int], Condition, int]]:
    """Yield ``((gain, margin), condition, false_positives)`` for conditions with positive gain."""
    positives, negatives = (sum(counts[i] for counts in bins) for i in (1, 2))
    non_null_counts = [
        sum(counts[i] for counts in bins if counts[0] is not None) for i in (1, 2)
    ]
    for split in iter_splits(bins):
        below = split.positives_below, split.negatives_below
        above = non_null_counts[0] - below[0], non_null_counts[1] - below[1]
        for comparison, (tp, fp) in {"<": below, ">=": above}.items():
            if tp * negatives > fp * positives:
                gain = tp * math.log(
                    tp / (tp + fp) * (positives + negatives) / positives
                )
                yield (gain, split.margin), Condition(
                    feature, comparison, split.threshold
                ), fp


def _prune_rule(df: DataFrame, rule: Rule, label: Column) -> Rule:
    """Return the shortest prefix of ``rule`` that maximizes true positives minus false positives.

    Return an empty rule if no prefix has a positive gain.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    gains = df.agg(
        *(
            count_if(_matches_rule(prefix) & label)
            - count_if(_matches_rule(prefix) & ~label)
            for prefix in prefixes
        )
    ).first()
    return prefixes[gains.index(max(gains))] if max(gains) > 0 else ()


def _matches_rule(rule: Rule) -> Column:
    return reduce(
        operator.and_, (expr(str(condition)) for condition in rule), lit(True)
    )


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
