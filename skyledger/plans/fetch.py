"""Land raw responses from the live provider for the extract job to load into the fact table."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.rows import get_max_key, with_surrogate_key
from skyledger.plans.extract import run_load_id
from skyledger.schemas import API_RESPONSES
from skyledger.scratch import materialize_with_count
from skyledger.sources.provider import Provider, call_provider
from skyledger.sources.responses import OK, get_latest_responses
from skyledger.warehouse import LOAD_ID, Warehouse, new_load_id
from skyledger.warehouse.names import LOCATIONS, RESPONSES

log = logging.getLogger(__name__)

RUN = "run"

_POSITION = ["latitude", "longitude"]


def land_responses(
    warehouse: Warehouse,
    provider: Provider,
    run_time: datetime,
    positions_per_wave: int = 50_000,
) -> DataFrame:
    """Fetch the run's window for every location, store each response or error, and return them.

    API calls are billed, so coordinates are deduplicated and invalid ones are skipped. Responses
    are stored in batches: after an interruption, a rerun with the same ``run_time`` requests only
    the positions with no successful response yet. The table is partitioned by run, so a daily
    fetch does not scan responses from earlier days.
    """
    schema = StructType(list(API_RESPONSES)).add(RUN, "string").add(LOAD_ID, "string")
    warehouse.declare(RESPONSES, schema, [RUN, LOAD_ID])
    run_key = lit(run_load_id(run_time))

    def read_run_responses() -> DataFrame:
        return warehouse.read(RESPONSES).filter(col(RUN) == run_key).drop(RUN)

    latest_responses = get_latest_responses(read_run_responses())
    pending_positions, pending_count = materialize_with_count(
        warehouse.read(LOCATIONS)
        .filter(is_valid_coordinate(*_POSITION))
        .select(_POSITION)
        .distinct()
        .join(latest_responses.filter(col("http_status") == OK), _POSITION, "left_anti")
    )

    batch_count = math.ceil(pending_count / positions_per_wave)
    for batch_index in range(batch_count):
        # Response IDs increase with every load, so the latest load contains the maximum ID.
        latest_load = warehouse.read(RESPONSES, sorted(warehouse.loads(RESPONSES))[-1:])
        positions = pending_positions.filter(
            pmod(xxhash64(*_POSITION), lit(batch_count)) == batch_index
        )
        responses = call_provider(positions, provider, run_time).withColumn(
            RUN, run_key
        )
        keyed_df = with_surrogate_key(
            responses, "response_id", get_max_key(latest_load, "response_id")
        )
        landed_count = warehouse.append(RESPONSES, keyed_df, new_load_id(), [RUN])
        log.info(
            "wave %d of %d landed %d answers",
            batch_index + 1,
            batch_count,
            landed_count,
        )
    return read_run_responses()
