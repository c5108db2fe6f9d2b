"""Load the provider's JSON records into a table with automatic schema evolution.

Each value is stored in a column of its own type, so a key that changes type gains a second column
and existing files are never rewritten. Users query a view with one column per key, cast to the
narrowest type that holds all its values. The view does not depend on how messages were batched.
"""

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from skyledger.operators.joins import lookup_join
from skyledger.plans.handover import REJECTED_MESSAGES
from skyledger.plans.retry import RETRY_DELAY_S, with_one_retry
from skyledger.scratch import materialize, materialize_with_count
from skyledger.sources.messages import explode_fields, parse_messages, get_typed_value
from skyledger.warehouse import LOAD_ID, Warehouse, new_load_id

log = logging.getLogger(__name__)

EVOLVING_TABLE = "point_records"
STORED_VALUES = "point_record_values"
STAGED_MESSAGES = "point_record_messages"

# Loads that would exceed this limit are rejected: their keys are data rather than field names.
MAX_COLUMNS = 5000

_PENDING_RECORDS = "records-to-load"
_NUMERIC_TYPES = {"bigint", "double"}
_CELL = (
    "struct<field_name string, stored_type string, has_value boolean, number double>"
)
_FIXED_COLUMNS = ("message_id", LOAD_ID)


@dataclass(frozen=True)
class Field:
    """A JSON key with its column name and data type."""

    key: str
    column: str
    kind: str


@dataclass(frozen=True)
class EvolutionResult:
    """Result of :func:`load_with_schema_evolution`."""

    rows_loaded: int
    retries_skipped: int
    columns_added: tuple[str, ...]
    columns_widened: tuple[str, ...]


def load_with_schema_evolution(
    warehouse: Warehouse, messages: DataFrame, retry_delay_s: float = RETRY_DELAY_S
) -> EvolutionResult:
    """Append one row per JSON object in each valid message, adding and widening columns as needed.

    A message with the same run and payload as one with a lower id, or one from an earlier call, is
    skipped as a retry. Malformed messages go to the rejected messages table. New messages are first
    staged with their parsed records and stay pending in the ledger until loaded, so any later call
    resumes an interrupted load.
    """
    old_types = {field.column: field.kind for field in table_fields(warehouse)}
    retries_skipped = _stage_messages(warehouse, messages)
    rows_loaded = sum(
        with_one_retry("load", partial(_load, warehouse, load_id), retry_delay_s)
        for load_id in warehouse.notes(_PENDING_RECORDS)
    )
    new_types = {field.column: field.kind for field in table_fields(warehouse)}
    columns_added = tuple(column for column in new_types if column not in old_types)
    columns_widened = tuple(
        column for column in old_types if old_types[column] != new_types[column]
    )
    result = EvolutionResult(
        rows_loaded, retries_skipped, columns_added, columns_widened
    )
    log.info("%s", result)
    return result


def table_fields(warehouse: Warehouse) -> list[Field]:
    """Return the view's fields, named by key with a numeric suffix on case-insensitive clashes."""
    types_by_key = defaultdict(set)
    used_names = set(_FIXED_COLUMNS)
    for field in _stored_fields(warehouse):
        types_by_key[field.key].add(field.kind)
    return [
        Field(
            key, _reserve_column_name(key, used_names), _widest_type(types_by_key[key])
        )
        for key in types_by_key
    ]


def field_summary(warehouse: Warehouse) -> DataFrame:
    """Return the column type, value count and numeric sum per message and key, ignoring nulls."""

    def build_field_struct(field: Field) -> Column:
        value = col(_quote_identifier(field.column))
        numeric_value = value if field.kind in _NUMERIC_TYPES else lit(None)
        return struct(
            lit(field.key), lit(field.kind), value.isNotNull(), numeric_value
        ).cast(_CELL)

    field_structs = array(*map(build_field_struct, table_fields(warehouse))).cast(
        f"array<{_CELL}>"
    )
    return (
        warehouse.read(EVOLVING_TABLE)
        .select("message_id", inline(field_structs))
        .filter("has_value")
        .groupBy("message_id", "field_name", "stored_type")
        .agg(F.count("*").alias("value_count"), F.sum("number").alias("number_sum"))
    )


def _stage_messages(warehouse: Warehouse, messages: DataFrame) -> int:
    """Deduplicate and stage new messages, and return the number of duplicates skipped."""
    dedup_keys = ["run_ts", "digest"]
    messages = messages.select("message_id", "run_ts", "payload").withColumn(
        "digest", coalesce(sha2("payload", 256), lit(""))
    )
    deduplicated = messages.groupBy(dedup_keys).agg(
        F.min("message_id").alias("message_id")
    )
    if warehouse.exists(STAGED_MESSAGES):
        deduplicated = deduplicated.join(
            warehouse.read(STAGED_MESSAGES), dedup_keys, "left_anti"
        )
    new_ids, new_count = materialize_with_count(deduplicated.select("message_id"))
    new_messages = lookup_join(
        messages,
        new_ids,
        ["message_id"],
        "left_semi",
        table_rows=new_count,
        hot_keys=False,
    )
    parsed = parse_messages(materialize(new_messages))

    load_id = new_load_id()
    warehouse.note(_PENDING_RECORDS, load_id)
    malformed_payload = when(col("records").isNull(), col("payload"))
    warehouse.append(
        STAGED_MESSAGES, parsed.withColumn("payload", malformed_payload), load_id
    )
    return messages.count() - new_count


def _load(warehouse: Warehouse, load_id: str) -> int:
    messages = warehouse.read(STAGED_MESSAGES, [load_id])
    rejected_messages = messages.filter(col("records").isNull()).select(
        "message_id", "run_ts", "payload"
    )
    warehouse.append(REJECTED_MESSAGES, rejected_messages, load_id)

    rows_loaded = 0
    initial_load_id = f"{load_id}-first"
    if not warehouse.exists(EVOLVING_TABLE) or warehouse.has_taken(
        STORED_VALUES, initial_load_id
    ):
        first_message_id = (
            messages.filter(size("records") > 0).agg(F.min("message_id")).first()[0]
        )
        is_first = col("message_id").eqNullSafe(first_message_id)
        rows_loaded += _append(warehouse, messages.filter(is_first), initial_load_id)
        messages = messages.filter(~is_first)
    rows_loaded += _append(warehouse, messages, load_id)
    warehouse.strike(_PENDING_RECORDS, load_id)
    return rows_loaded


def _append(warehouse: Warehouse, messages: DataFrame, load_id: str) -> int:
    records = messages.select("message_id", explode("records").alias("record"))
    incoming_fields = (
        explode_fields(records).select("field_name", "kind").dropna().distinct()
    )
    _evolve_schema(warehouse, sorted(map(tuple, incoming_fields.take(MAX_COLUMNS + 1))))
    value_columns = (
        get_typed_value(col("record"), field.key, field.kind).alias(field.column)
        for field in _stored_fields(warehouse)
    )
    return warehouse.append(
        STORED_VALUES, records.select("message_id", *value_columns), load_id
    )


def _evolve_schema(
    warehouse: Warehouse, incoming_fields: Collection[tuple[str, str]]
) -> None:
    """Add a column for each new (key, type), with the key in its comment, and update the view."""
    base_schema = StructType.fromDDL(f"message_id long, {LOAD_ID} string")
    warehouse.declare(STORED_VALUES, base_schema, [LOAD_ID])
    existing_fields = {(field.key, field.kind) for field in _stored_fields(warehouse)}
    if len(existing_fields.union(incoming_fields)) > MAX_COLUMNS:
        raise ValueError(f"the messages need more than {MAX_COLUMNS} columns")
    new_columns = StructType()
    used_names = set(map(str.lower, warehouse.stored(STORED_VALUES).columns))
    for key, data_type in incoming_fields:
        if (key, data_type) not in existing_fields:
            metadata = {"comment": quote(key, safe=":")}
            new_columns.add(
                _reserve_column_name(key, used_names),
                DataType.fromDDL(data_type),
                metadata=metadata,
            )
    warehouse.add_columns(STORED_VALUES, new_columns)

    select_exprs = ["message_id"]
    stored_fields = _stored_fields(warehouse)
    for field in table_fields(warehouse):
        cast_exprs = (
            f"CAST({_quote_identifier(s.column)} AS {field.kind})"
            for s in stored_fields
            if s.key == field.key
        )
        select_exprs.append(
            f"coalesce({', '.join(cast_exprs)}) AS {_quote_identifier(field.column)}"
        )
    source_table = warehouse.full_name(STORED_VALUES)
    warehouse.publish(
        EVOLVING_TABLE, f"SELECT {', '.join(select_exprs)} FROM {source_table}"
    )


def _stored_fields(warehouse: Warehouse) -> list[Field]:
    if not warehouse.exists(STORED_VALUES):
        return []
    return [
        Field(
            unquote(field.metadata.get("comment", "")),
            field.name,
            field.dataType.simpleString(),
        )
        for field in warehouse.stored(STORED_VALUES).drop(*_FIXED_COLUMNS).schema
    ]


def _widest_type(data_types: set[str]) -> str:
    return (
        min(data_types)
        if len(data_types) == 1
        else "double" if data_types == _NUMERIC_TYPES else "string"
    )


def _reserve_column_name(key: str, used_names: set[str]) -> str:
    """Return a case-insensitively unique column name for ``key`` and add it to ``used_names``."""
    candidates = chain([key] if key else [], (f"{key}_{suffix}" for suffix in count(2)))
    name = next(name for name in candidates if name.lower() not in used_names)
    used_names.add(name.lower())
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
