"""Parse the JSON messages that carry the point load path's readings.

Each object is parsed into a map of strings. To distinguish the string "1" from the number 1, a
marker is first inserted after the opening quote of every string in the payload, including keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    bool_and,
    col,
    concat,
    count,
    explode,
    forall,
    from_json,
    get,
    left,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

from skyledger.functions.clock import from_epoch_millis
from skyledger.operators.layout import repartition_small_scan, with_column_once
from skyledger.schemas import POINT_MEASURES, PROVIDER_NAMES
from skyledger.scratch import materialize

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARK = "~"
_REST_OF_STRING = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``records``: the parsed objects, or null unless the whole payload is an array of objects.

    Duplicate keys keep their last value. Spark ignores anything after the first JSON value, so to
    detect trailing content the payload is wrapped in an array and followed by a sentinel element
    that the parser must reach.
    """
    marked = regexp_replace("payload", f'"{_REST_OF_STRING}', f'"{_MARK}$1')
    wrapped = concat(lit("["), marked, lit(',[{"seal":0}]]'))
    parts = from_json(wrapped, "array<array<map<string,string>>>", _STRICT_JSON)
    records = get("parts", 0)
    has_sentinel = map_contains_key(get(get("parts", 1), 0), "seal")
    is_valid = has_sentinel & forall(records, lambda record: record.isNotNull())
    return (
        with_column_once(repartition_small_scan(messages), "parts", parts)
        .withColumn("records", when(is_valid, transform(records, _deduplicate_keys)))
        .drop("parts")
    )


def get_typed_value(record: Column, key: str, value_type: str) -> Column:
    """Return the value for ``key`` if :func:`infer_value_type` gives ``value_type``, else null."""
    text = record[_MARK + key]
    if value_type != "string":
        return when(infer_value_type(text) == value_type, text.try_cast(value_type))
    nested_json = regexp_replace(text, f'"{_MARK}{_REST_OF_STRING}', '"$1')
    string_value = substr(text, lit(2))
    return when(text.startswith(_MARK), string_value).when(
        infer_value_type(text) == value_type, nested_json
    )


def infer_value_type(text: Column) -> Column:
    """Infer a value's type: bigint, double, boolean, string (also nested JSON), or null if null."""
    return (
        when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"^-?\d+$") & text.try_cast("bigint").isNotNull(), "bigint")
        .when(_is_number(text), "double")
        .when(text.isNotNull(), "string")
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode each ``record`` into one row per key, with its ``field_name`` and type (``kind``)."""
    entries = records.select("*", explode("record").alias("key", "value"))
    field_columns = {
        "field_name": substr("key", lit(2)),
        "kind": infer_value_type(col("value")),
    }
    return entries.withColumns(field_columns).drop("record", "key", "value")


def parse_reading(record: Column) -> list[Column]:
    """Extract a reading's columns from a JSON object. Missing or non-numeric values become null."""

    def get_number(key: str, data_type: str = "double") -> Column:
        text = record[_MARK + key]
        return when(_is_number(text), text.try_cast(data_type))

    return [
        get_number("lat").alias("lat"),
        get_number("lon").alias("lon"),
        from_epoch_millis(get_number("validdate", "decimal(18,3)")).alias("validdate"),
        *(
            get_number(PROVIDER_NAMES[measure]).alias(measure)
            for measure in POINT_MEASURES
        ),
    ]


def infer_fields(messages: DataFrame) -> DataFrame:
    """Profile each key in the valid messages: inferred type, counts, and first and last seen."""
    records = parse_messages(messages).select(
        "run_ts", explode("records").alias("record")
    )
    # Append a null key to every record to get the total record count in the same pass.
    keys = array_append(map_keys("record"), lit(None).cast("string"))
    type_counts = materialize(
        records.withColumn("key", explode(keys))
        .groupBy(
            substr("key", lit(2)).alias("field_name"),
            infer_value_type(col("record")[col("key")]).alias("kind"),
        )
        .agg(
            count("*").alias("n"),
            F.min("run_ts").alias("first"),
            F.max("run_ts").alias("last"),
        )
    )
    record_count = (
        type_counts.filter(col("field_name").isNull()).agg(F.sum("n")).scalar()
    )

    value_type = col("kind")
    inferred_type = (
        when(F.min(value_type) == F.max(value_type), F.min(value_type))
        .when(bool_and(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        type_counts.filter(col("field_name").isNotNull())
        .withColumn("objects", record_count)
        .groupBy("field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("n").alias("present_count"),
            F.sum(when(value_type.isNull(), col("n")).otherwise(0)).alias("null_count"),
            (F.max("objects") - F.sum("n")).alias("absent_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _is_number(text: Column) -> Column:
    return left(text, lit(1)).between("-", "9")


def _deduplicate_keys(record: Column) -> Column:
    keys = map_keys(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(record)
