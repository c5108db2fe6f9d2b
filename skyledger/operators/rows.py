"""Schema enforcement, surrogate keys and deduplication for incoming rows."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from skyledger.functions.values import nan_to_null

# The most recently fetched version of an hour takes precedence; landing order breaks ties.
ARRIVAL_ORDER = ("fetched_at", "landing_id")


def plain_name(name: str) -> str:
    """Normalize a column name for the warehouse: ``t_2m:C`` and ``T_2M_C`` become ``t_2m_c``."""
    return name.lower().replace(":", "_")


def conform_to_schema(
    rows: DataFrame, schema: StructType, keep_nan: bool = False
) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, matching them by normalized name.

    NaN becomes null unless ``keep_nan`` is set. Raises ``ValueError`` if a required column is
    missing or ambiguous.
    """
    normalized_names = [plain_name(name) for name in rows.columns]
    name_counts = Counter(normalized_names)
    if missing := [name for name in schema.names if not name_counts[name]]:
        raise ValueError(f"input lacks the columns {missing}")
    if ambiguous := [name for name in schema.names if name_counts[name] > 1]:
        raise ValueError(f"input has several columns named {ambiguous}")

    def cast_column(name: str) -> Column:
        data_type = schema[name].dataType
        value = col(name).cast(data_type)
        return (
            nan_to_null(value) if data_type == DoubleType() and not keep_nan else value
        ).alias(name)

    return rows.toDF(*normalized_names).select(*map(cast_column, schema.names))


def null_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null, or null if none are."""
    names = concat_ws(",", *(when(col(column).isNull(), column) for column in columns))
    return nullif(names, lit(""))


def filter_incomplete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing those in ``missing_columns``."""
    any_null = lit(False)
    for column in columns:
        any_null |= col(column).isNull()
    return rows.filter(any_null).withColumn("missing_columns", null_columns(columns))


def get_max_key(rows: DataFrame, name: str) -> int:
    """Return the maximum value of the key column ``name``, or 0 if the table is empty."""
    return rows.agg(F.max(name)).first()[0] or 0


def with_surrogate_key(rows: DataFrame, name: str, above: int = 0) -> DataFrame:
    """Prepend a unique, positive 64-bit surrogate key greater than ``above``.

    Keys are generated per partition, so there is no shuffle but they are not consecutive. They may
    change on re-evaluation: write the result once and read the keys back from the output.
    """
    key = monotonically_increasing_id() + (max(above, 0) + 1)
    return rows.select(key.alias(name), "*")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order``, discarding older rows map-side."""
    value_columns = [column for column in rows.columns if column not in keys]
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct(*value_columns), struct(*order)).alias("latest"))
        .select(*keys, "latest.*")
    )
