"""Read and parse the store seed data: CSV files with a header and one record per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, nullif, struct, when

from skyledger.functions.values import parse_number
from skyledger.operators.layout import with_column_once
from skyledger.schemas import STORES

_COORDINATES = ("latitude", "longitude")

# Spark's CSV parser silently closes unterminated quotes and pads short lines. These patterns
# detect such malformed lines. Possessive quantifiers keep matching linear in the field length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_CSV_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_STORE_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD}){{{len(STORES) - 1}}}\z"


def read_seed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines after the header of each CSV file as ``file_name`` and ``line_text``."""
    raw_line_options = {"header": True, "sep": "￿", "quote": ""}
    lines = spark.read.schema("line_text string").options(**raw_line_options).csv(path)
    return lines.select("_metadata.file_name", "line_text")


def drop_headers(numbered_lines: DataFrame) -> DataFrame:
    """Drop the header lines of files landed as a table with a 1-based ``line_no``."""
    return numbered_lines.filter(col("line_no") != 1)


def parse_seed(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into a typed ``store`` and a ``reject_reason`` (null if valid)."""
    text = col("line_text")
    string_schema = ", ".join(f"{name} string" for name in STORES.names)

    def get_field(name: str) -> Column:
        return nullif(col("fields")[name], lit(""))

    def parse_field(name: str) -> Column:
        return (
            parse_number(get_field(name)) if name in _COORDINATES else get_field(name)
        )

    reason = when(~text.rlike(_CSV_LINE_PATTERN), "broken_quotes")
    reason = reason.when(~text.rlike(_STORE_LINE_PATTERN), "wrong_field_count")
    for name in _COORDINATES:
        reason = reason.when(
            get_field(name).isNotNull() & parse_field(name).isNull(),
            f"unreadable_{name}",
        )

    fields = from_csv(text, string_schema, {"escape": '"'})
    store = struct(*(parse_field(name).alias(name) for name in STORES.names))
    return (
        with_column_once(lines.filter(text != ""), "fields", fields)
        .withColumns({"store": store, "reject_reason": reason})
        .drop("fields")
    )
