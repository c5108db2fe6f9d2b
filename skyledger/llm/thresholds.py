"""Select a classification threshold from a histogram that Spark aggregates over all labelled rows.

Bins are linear near zero and logarithmic beyond one. They are independent of the data, and fewer
than 50,000 bins cover all finite doubles, so the histogram is safe to collect to the driver.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, col, count_if, floor, posexplode

_BINS_PER_UNIT = 32

# (bin index, positive count, negative count). The index is None for null values.
Bin = tuple[int | None, int, int]


class Split(NamedTuple):
    """A threshold centred in a gap of ``margin`` empty bins, with the class counts below it."""

    threshold: float
    margin: int
    positives_below: int
    negatives_below: int


def compute_histograms(
    df: DataFrame, values: Sequence[Column], is_positive: Column
) -> list[list[Bin]]:
    """Compute a histogram for each column in ``values`` in a single pass over ``df``."""
    exploded_values = posexplode(array(*(value.cast("double") for value in values)))
    counts_df = (
        df.filter(is_positive.isNotNull())
        .select(is_positive.alias("positive"), exploded_values.alias("index", "value"))
        .groupBy("index", floor(asinh("value") * _BINS_PER_UNIT))
        .agg(count_if("positive"), count_if(~col("positive")))
    )
    histograms: list[list[Bin]] = [[] for _ in values]
    for index, *entry in counts_df.collect():
        histograms[index].append(tuple(entry))
    return histograms


def iter_splits(bins: Iterable[Bin]) -> Iterator[Split]:
    """Yield a candidate split between each pair of consecutive non-empty bins."""
    sorted_bins = sorted(entry for entry in bins if entry[0] is not None)
    positives = negatives = 0
    for (low, bin_positives, bin_negatives), (high, _, _) in pairwise(sorted_bins):
        positives += bin_positives
        negatives += bin_negatives
        threshold = math.sinh((low + 1 + high) / 2 / _BINS_PER_UNIT)
        yield Split(threshold, high - low - 1, positives, negatives)


def best_cut(bins: Iterable[Bin]) -> tuple[int, Split] | None:
    """Return the error count and split for which ``value >= threshold`` misclassifies fewest rows.

    Ties are broken by the widest margin. Return None if no split beats the majority-class
    baseline, for example when all rows belong to one class.
    """
    bins = [entry for entry in bins if entry[0] is not None]
    positives, negatives = (sum(entry[i] for entry in bins) for i in (1, 2))
    scored_splits = [
        (split.positives_below + negatives - split.negatives_below, split)
        for split in iter_splits(bins)
    ]
    candidates = [
        (errors, split)
        for errors, split in scored_splits
        if errors < min(positives, negatives)
    ]
    return min(
        candidates,
        key=lambda candidate: (candidate[0], -candidate[1].margin),
        default=None,
    )


def find_best_threshold(
    df: DataFrame, value: Column, is_positive: Column
) -> float | None:
    """Return the :func:`best_cut` threshold over all rows of ``df``, or None if there is none."""
    best = best_cut(*compute_histograms(df, [value], is_positive))
    return best[1].threshold if best else None
