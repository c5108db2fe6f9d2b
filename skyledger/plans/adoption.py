"""Migrate a legacy fact table and backfill its missing location ids."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.rows import conform_to_schema
from skyledger.plans.maintenance import resume_interrupted_jobs
from skyledger.schemas import FACT_COLUMNS, WEATHER_FACT
from skyledger.scratch import materialize_with_count, materialize_with_metrics
from skyledger.warehouse import FactTable, Warehouse, new_load_id
from skyledger.warehouse.catalog import in_partitions, format_partition_name
from skyledger.warehouse.fact import PARTITION_COLUMNS
from skyledger.warehouse.names import FACT, LOCATIONS

log = logging.getLogger(__name__)

LEGACY_FACT = "weather_fact_before_adoption"
OUTCOMES = ("restored", "ambiguous", "unknown")

_POSITION = ["lat", "lon"]


@dataclass(frozen=True)
class RestoreResult:
    """Result of :func:`restore_location_ids`, including the ``rows`` that were missing an id."""

    rows_per_outcome: dict[str, int]
    rows: DataFrame = field(repr=False)


def migrate_fact(warehouse: Warehouse) -> int:
    """Migrate the schema's legacy fact table to the layout the jobs need and return its row count.

    Columns are matched by name; a missing column raises ``ValueError`` before anything is written.
    Rows are copied to a staging table, which is then swapped in with two renames. The original,
    including any extra columns, is kept as ``weather_fact_before_adoption`` until its owner drops
    it. Returns 0 without changes if the table is already migrated.
    """
    fact = FactTable(warehouse)
    if not fact.needs_adoption():
        return 0
    staging = fact.successor
    if warehouse.exists(FACT):
        rows = conform_to_schema(warehouse.stored(FACT), WEATHER_FACT, keep_nan=True)
        warehouse.drop_partitions(staging.table, warehouse.partitions(staging.table))
        staging.append(rows, new_load_id())
        warehouse.rename(FACT, LEGACY_FACT)
    warehouse.rename(staging.table, FACT)
    row_count = fact.read().count()
    log.info("took over %d rows", row_count)
    return row_count


def restore_location_ids(warehouse: Warehouse) -> RestoreResult:
    """Backfill each null ``location_id`` where the fact row's coordinates match exactly one id.

    The ``candidates`` are the ids at those exact coordinates in the location dimension or, if it
    has none (e.g. the location has moved), in other fact rows. Only partitions with a restored row
    are rewritten, each atomically, so an interrupted job is safe to rerun.
    """
    fact = FactTable(warehouse)
    fact.declare()
    resume_interrupted_jobs(warehouse)
    missing_id_rows = (
        fact.stored().filter(col("location_id").isNull()).drop("location_id")
    )
    candidates, position_count = _find_candidate_ids(
        missing_id_rows, warehouse.read(LOCATIONS), fact.read()
    )

    candidate_count = coalesce("candidates", lit(0))
    outcome = (
        when(candidate_count == 1, "restored")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("unknown")
    )
    backfilled, (partitions, *outcome_counts) = materialize_with_metrics(
        lookup_join(
            missing_id_rows, candidates, _POSITION, table_rows=position_count
        ).withColumns({"candidates": candidate_count, "outcome": outcome}),
        collect_set(when(col("outcome") == "restored", struct(*PARTITION_COLUMNS))),
        *(count_if(col("outcome") == outcome_name) for outcome_name in OUTCOMES),
    )
    if affected_partitions := {
        format_partition_name(PARTITION_COLUMNS, values) for values in partitions
    }:
        valid_rows = filter_not_null(
            fact.in_partitions(affected_partitions), "location_id"
        )
        affected_rows = backfilled.filter(
            in_partitions(PARTITION_COLUMNS, affected_partitions)
        ).select(valid_rows.columns)
        fact.rewrite(affected_partitions, valid_rows.union(affected_rows))

    rows = backfilled.select(*FACT_COLUMNS, "candidates", "outcome")
    result = RestoreResult(dict(zip(OUTCOMES, outcome_counts, strict=True)), rows)
    log.info("%s", result)
    return result


def _find_candidate_ids(
    missing_id_rows: DataFrame, locations: DataFrame, fact: DataFrame
) -> tuple[DataFrame, int]:
    """Count the ``candidates`` for each position missing an id, and resolve the id if unique.

    Returns the lookup table and an upper bound on its row count.
    """
    positions, position_count = materialize_with_count(
        filter_not_null(missing_id_rows, *_POSITION).select(_POSITION).distinct()
    )
    dimension_ids = locations.select("latitude", "longitude", "location_id", lit(True))
    fact_ids = fact.select(*_POSITION, "location_id", lit(False).alias("is_listed"))
    known_ids = filter_not_null(fact_ids.union(dimension_ids), "location_id").distinct()

    def aggregate_preferred_source(
        agg_func: Callable[[Column | str], Column],
    ) -> Column:
        dimension_agg = agg_func(when(col("is_listed"), col("location_id")))
        return when(bool_or("is_listed"), dimension_agg).otherwise(
            agg_func("location_id")
        )

    candidate_count = aggregate_preferred_source(count)
    unique_id = when(candidate_count == 1, aggregate_preferred_source(F.min))
    candidates = (
        lookup_join(
            known_ids,
            positions,
            _POSITION,
            "left_semi",
            table_rows=position_count,
            hot_keys=False,
        )
        .groupBy(_POSITION)
        .agg(candidate_count.alias("candidates"), unique_id.alias("location_id"))
    )
    return candidates, position_count
