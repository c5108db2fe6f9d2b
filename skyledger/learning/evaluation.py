"""Shared ML utilities for feature clamping and evaluation against a naive baseline."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when


@dataclass(frozen=True)
class Evaluation:
    """Out-of-sample predictions, with model and baseline scores."""

    predictions: DataFrame = field(repr=False)
    metric: str
    model: float | None
    baseline: float | None


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` so outliers cannot dominate a fit. Preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
