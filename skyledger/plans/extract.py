"""Daily extract: append each location's last 24 hours to the hourly fact table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, map_from_arrays, when

from skyledger.functions.clock import as_utc
from skyledger.scratch import materialize_with_count
from skyledger.sources.responses import fetched_rows, match_calls, filter_by_runs
from skyledger.sources.runs import run_array
from skyledger.warehouse import LOAD_ID, FactTable, Warehouse
from skyledger.warehouse.names import FACT, LOCATIONS

log = logging.getLogger(__name__)

SKIPPED_LOCATIONS = "extract_skipped_locations"


@dataclass(frozen=True)
class ExtractResult:
    """Result of :func:`extract_and_load`. Locations are counted once per run."""

    load_ids: tuple[str, ...]
    locations_found: int
    locations_skipped: int
    rows_loaded: int


def run_load_id(run_time: datetime) -> str:
    """Return the load ID that identifies a run's rows in the fact table."""
    return f"run-{as_utc(run_time):%Y%m%dT%H%M%S.%f}"


def extract_and_load(
    warehouse: Warehouse, run_times: Sequence[datetime], responses: DataFrame
) -> ExtractResult:
    """Append the readings in ``responses`` for the given runs and the warehouse's locations.

    Locations whose call failed or has no response are recorded and skipped; the rest are loaded. A
    run that yields no rows leaves the fact table unchanged and can be retried. A loaded run is
    never appended again, even if its rows have since been replaced by an upsert or archived.
    """
    fact = FactTable(warehouse)
    fact.declare()
    runs = sorted(set(map(as_utc, run_times)))
    pending_runs = [
        run_time
        for run_time in runs
        if not warehouse.has_taken(FACT, run_load_id(run_time))
    ]
    load_ids = [run_load_id(run_time) for run_time in pending_runs]
    if not pending_runs:
        log.info("every run was loaded before")
        return ExtractResult((), 0, 0, 0)
    load_id_col = map_from_arrays(run_array(pending_runs), lit(load_ids))[col("run_ts")]

    calls, call_count = materialize_with_count(
        match_calls(warehouse.read(LOCATIONS), responses, pending_runs)
    )
    skipped_result = warehouse.replace_partitions(
        SKIPPED_LOCATIONS,
        _get_skipped_calls(calls).withColumn(LOAD_ID, load_id_col),
        [LOAD_ID],
        replacing=[f"{LOAD_ID}={load_id}" for load_id in load_ids],
    )

    readings = fetched_rows(calls, call_count, filter_by_runs(responses, pending_runs))
    loaded_count = fact.append_loads(readings.withColumn(LOAD_ID, load_id_col))

    result = ExtractResult(
        tuple(load_ids), call_count, skipped_result.rows, loaded_count
    )
    log.info("%s", result)
    return result


def _get_skipped_calls(calls: DataFrame) -> DataFrame:
    reason = (
        when(col("outcome") == "unanswered", "unanswered")
        .when(col("http_status").isNull(), "timed_out")
        .otherwise(concat(lit("http_"), "http_status"))
    )
    return calls.filter(col("outcome") != "fetched").select(
        "run_ts",
        "location_id",
        "latitude",
        "longitude",
        "response_id",
        reason.alias("reason"),
    )
