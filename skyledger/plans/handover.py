"""Secondary load path: ingest readings from staged JSON records and JSON messages."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, struct, when
from pyspark.sql.types import StructType

from skyledger.functions.clock import epoch_millis, wall_time
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.rows import conform_to_schema
from skyledger.plans.retry import RETRY_DELAY_S, with_one_retry
from skyledger.schemas import POINT_RECORD, RUN_READING
from skyledger.scratch import materialize
from skyledger.sources.messages import parse_messages, parse_reading
from skyledger.sources.points import (
    fetch_points,
    readings_of,
    record_fields,
    run_outcomes,
)
from skyledger.sources.provider import Provider
from skyledger.warehouse import Warehouse, new_load_id

log = logging.getLogger(__name__)

POINT_TABLE = "point_weather"
FAILED_POINT_RUNS = "point_failed_runs"
MESSAGE_TABLE = "message_readings"
REJECTED_MESSAGES = "rejected_messages"


@dataclass(frozen=True)
class PointLoadResult:
    """Result of :func:`load_point_runs`."""

    runs_failed: int
    rows_loaded: int


@dataclass(frozen=True)
class MessageLoadResult:
    """Result of :func:`load_messages`."""

    rows_loaded: int
    messages_rejected: int


def write_records(readings: DataFrame, folder: str) -> None:
    """Write readings and their ``run_id`` as JSON Lines, replacing NaN with null.

    A folder holds one batch. Each attempt writes to its own subfolder, and the first completed
    attempt is the one used. Once it exists, further calls are no-ops.
    """
    if not find_completed_attempt(readings.sparkSession, folder):
        records = conform_to_schema(readings, RUN_READING).select(
            "run_id", *record_fields()
        )
        records.write.json(
            f"{folder.rstrip('/')}/{new_load_id()}", ignoreNullFields=False
        )


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the first subfolder of ``folder``, by name, with a ``_SUCCESS`` marker, if any."""
    marker_glob = spark._jvm.org.apache.hadoop.fs.Path(
        f"{folder.rstrip('/')}/*/_SUCCESS"
    )
    markers = marker_glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        marker_glob
    )
    return min(
        (marker.getPath().getParent().toString() for marker in markers or ()),
        default=None,
    )


def load_records(warehouse: Warehouse, folder: str, table: str = POINT_TABLE) -> int:
    """Append the JSON records in ``folder``, or its completed attempt, and return the row count.

    Each folder is loaded only once, as is each ``run_id``, even across folders. The schema is
    inferred on every load: new fields become new columns, and a value incompatible with its column
    type fails the load. The type of an all-null field cannot be inferred, so the field uses its
    declared type or is omitted until it has a value.
    """
    source_path = find_completed_attempt(warehouse.spark, folder) or folder

    def read_json(**options: object) -> DataFrame:
        return warehouse.spark.read.json(source_path, mode="FAILFAST", **options)

    inferred_schema = read_json(dropFieldIfAllNull=True).schema
    if warehouse.exists(table):
        warehouse.add_columns(
            table, _missing_fields(warehouse.read(table).schema, inferred_schema)
        )
        records = _filter_new_runs(
            warehouse, table, read_json(schema=warehouse.read(table).schema)
        )
    else:
        declared_schema = StructType([RUN_READING["run_id"], *POINT_RECORD])
        records = read_json(
            schema=StructType(
                [*inferred_schema, *_missing_fields(inferred_schema, declared_schema)]
            )
        )
    loaded_count = warehouse.append(table, records, _folder_load_id(folder))
    log.info("loaded %d records into %s", loaded_count, table)
    return loaded_count


def load_point_runs(
    warehouse: Warehouse,
    fetches: DataFrame,
    folder: str,
    retry_delay_s: float = RETRY_DELAY_S,
) -> PointLoadResult:
    """Stage each recorded run's first successful attempt as JSON in ``folder`` and load it.

    Runs with no successful attempt are recorded as failed and do not block the others. Rerunning
    after an interruption completes the job without loading or recording any run twice.
    """
    outcomes = materialize(run_outcomes(fetches))
    failures = outcomes.filter(col("fetch_id").isNull()).drop("fetch_id")
    new_failures = _filter_new_runs(warehouse, FAILED_POINT_RUNS, failures)
    failed_count = warehouse.append(FAILED_POINT_RUNS, new_failures, new_load_id())
    get_readings = partial(readings_of, fetches, outcomes.select("fetch_id"))
    result = PointLoadResult(
        failed_count,
        _stage_and_load(warehouse, get_readings, folder, POINT_TABLE, retry_delay_s),
    )
    log.info("%s", result)
    return result


def load_live_points(
    warehouse: Warehouse,
    provider: Provider,
    coordinates: Sequence[tuple[float, float]],
    run_time: datetime,
    folder: str,
    table: str = POINT_TABLE,
    retry_delay_s: float = RETRY_DELAY_S,
) -> int:
    """Fetch and load readings for fixed coordinates, and return the row count.

    The fetch is skipped if the readings are already staged in ``folder``. The run ID is
    ``run_time`` in epoch milliseconds.
    """

    def fetch_readings() -> DataFrame:
        readings = fetch_points(warehouse.spark, provider, coordinates, run_time)
        return readings.withColumn("run_id", epoch_millis(wall_time(run_time)))

    return _stage_and_load(warehouse, fetch_readings, folder, table, retry_delay_s)


def load_messages(
    warehouse: Warehouse, messages: DataFrame, load_id: str | None = None
) -> MessageLoadResult:
    """Append readings from JSON messages to a typed table and quarantine malformed messages."""
    load_id = load_id or new_load_id()
    malformed_message = when(col("records").isNull(), struct("run_ts", "payload"))
    parsed_df = materialize(
        parse_messages(messages)
        .select("message_id", "records", malformed_message.alias("broken"))
        .select(
            "message_id", "broken", posexplode_outer("records").alias("index", "record")
        )
        .select(
            "message_id",
            (col("index") + 1).alias("record_no"),
            *parse_reading(col("record")),
            "broken",
        )
    )
    rejected_df = filter_not_null(parsed_df, "broken").select("message_id", "broken.*")
    rejected_count = warehouse.append(REJECTED_MESSAGES, rejected_df, load_id)
    loaded_count = warehouse.append(
        MESSAGE_TABLE, filter_not_null(parsed_df, "record_no").drop("broken"), load_id
    )
    result = MessageLoadResult(loaded_count, rejected_count)
    log.info("%s", result)
    return result


def _stage_and_load(
    warehouse: Warehouse,
    readings: Callable[[], DataFrame],
    folder: str,
    table: str,
    delay_s: float,
) -> int:
    if not find_completed_attempt(warehouse.spark, folder):
        with_one_retry("fetch", lambda: write_records(readings(), folder), delay_s)
    return with_one_retry(
        "load", partial(load_records, warehouse, folder, table), delay_s
    )


def _filter_new_runs(warehouse: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    if not warehouse.exists(table):
        return rows
    return lookup_join(
        rows, warehouse.read(table).select("run_id").distinct(), ["run_id"], "left_anti"
    )


def _missing_fields(schema: StructType, other: StructType) -> StructType:
    return StructType([field for field in other if field.name not in schema.names])


def _folder_load_id(folder: str) -> str:
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:32]
