"""Helpers for parsing numbers and timestamps from untrusted text and handling NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    get,
    lit,
    nanvl,
    size,
    try_divide,
    unix_millis,
    when,
)

from skyledger.functions.clock import from_epoch_millis

# Spark's casts alone are too permissive: they accept "1d" as a number and "2026" as a timestamp.
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+$"
_TIMESTAMP_PATTERN = r"^\s*+\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return nanvl(value, lit(None).cast("double"))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer ("7" or "7.0"), returning null if invalid."""
    number = parse_number(text)
    return when(number % 1 == 0, number.try_cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse a complete ISO 8601 timestamp to UTC, or null if invalid. No offset means UTC."""
    offset_ts = from_epoch_millis(unix_millis(text.try_cast("timestamp_ltz")))
    return when(
        text.rlike(_TIMESTAMP_PATTERN + r"Z?\s*$"), text.try_cast("timestamp_ntz")
    ).when(text.rlike(_TIMESTAMP_PATTERN + r"[+-]\d\d:?\d\d\s*$"), offset_ts)


def percentile_of_sorted(values: Column, quantile: float) -> Column:
    """Return the exact percentile of a sorted, non-empty array using linear interpolation."""
    position = (size(values) - 1) * lit(float(quantile))
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position % 1)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the weighted mean, ignoring null values."""
    effective_weight = when(col(value_col).isNotNull(), col(weight_col))
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(effective_weight))
