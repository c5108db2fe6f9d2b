"""Fact table maintenance: compaction, archiving and promotion to production."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit

from skyledger.functions.clock import as_utc, date_of, month_start, wall_time
from skyledger.operators.hours import compact, filter_not_null
from skyledger.operators.rows import filter_incomplete_rows
from skyledger.schemas import FACT_COLUMNS, HOUR_KEY, REQUIRED_COLUMNS
from skyledger.warehouse import FactTable, Warehouse, new_load_id
from skyledger.warehouse.batches import finish_compaction, merge_batches
from skyledger.warehouse.catalog import collect_partition_names, write_folder_column
from skyledger.warehouse.dated import OBSERVATION_DATE
from skyledger.warehouse.fact import FACT_DATE, PARTITION_COLUMNS
from skyledger.warehouse.names import FACT

log = logging.getLogger(__name__)

COMPACT_FACT = "weather_fact_compact"
COMPACT_QUARANTINE = "weather_compact_set_aside"
ARCHIVE = "weather_fact_archive"

_MONTH = "fact_month"
_ORIGIN = "origin"
_ARCHIVING = "archiving"
_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class CompactionResult:
    """Result of :func:`compact_fact`."""

    hours_written: int
    rows_set_aside: int


@dataclass(frozen=True)
class PromotionResult:
    """Result of :func:`promote`."""

    load_id: str
    rows_promoted: int


def compact_fact(warehouse: Warehouse, fact: DataFrame) -> CompactionResult:
    """Rewrite ``fact`` as ``weather_fact_compact``: one row per location-hour, filed by date."""
    quarantine_result = warehouse.replace(
        COMPACT_QUARANTINE, filter_incomplete_rows(fact.select(*FACT_COLUMNS), HOUR_KEY)
    )
    compacted_df = compact(fact).withColumn(OBSERVATION_DATE, date_of("validdate"))
    write_result = warehouse.replace_partitions(
        COMPACT_FACT,
        compacted_df,
        [OBSERVATION_DATE],
        replacing=warehouse.partitions(COMPACT_FACT),
    )
    result = CompactionResult(write_result.rows, quarantine_result.rows)
    log.info("%s", result)
    return result


def archive_old_hours(
    warehouse: Warehouse, cutoff: datetime, folder: str | None = None
) -> int:
    """Move fact rows older than ``cutoff`` to the archive in ``folder`` and return the row count.

    The archive is fully written before any fact rows are deleted. It is partitioned by month and
    origin (the source fact partition and its folder). Deleting rows moves a partition to a new
    folder, so archived rows whose origin is still live must come from an interrupted run. Those
    rows are overwritten, so a rerun creates no duplicates, even with a different cutoff.
    Other jobs also move partitions to new folders, so each run keeps a marker in the ledger until
    it completes, and those jobs call :func:`resume_interrupted_jobs` first.
    """
    fact = FactTable(warehouse)
    fact.declare()
    finish_compaction(warehouse, FACT)
    live_df = fact.stored().withColumns(
        {
            _MONTH: month_start(FACT_DATE),
            _ORIGIN: concat_ws(
                "-", write_folder_column(PARTITION_COLUMNS), *PARTITION_COLUMNS
            ),
        }
    )
    is_expired = col("validdate") < wall_time(cutoff)
    expired_df = live_df.filter((col(FACT_DATE) <= as_utc(cutoff).date()) & is_expired)
    archive_df = expired_df.select(*FACT_COLUMNS, _MONTH, _ORIGIN)
    archive_partition_cols = (_MONTH, _ORIGIN)

    warehouse.declare(
        ARCHIVE, archive_df.schema, archive_partition_cols, location=folder
    )
    pending_markers = warehouse.notes(_ARCHIVING)
    run_marker = _build_archive_marker(cutoff)
    warehouse.note(_ARCHIVING, run_marker)
    write_result = warehouse.replace_partitions(
        ARCHIVE,
        archive_df,
        archive_partition_cols,
        replacing=_get_live_partitions(warehouse, live_df) if pending_markers else (),
        under=folder or warehouse.location_of(ARCHIVE),
    )
    if write_result.rows:
        affected_partitions = collect_partition_names(expired_df, PARTITION_COLUMNS)
        fact.rewrite(
            affected_partitions,
            fact.in_partitions(affected_partitions).filter(~is_expired),
        )
    warehouse.strike(_ARCHIVING, *pending_markers, run_marker)
    log.info("archived %d rows", write_result.rows)
    return write_result.rows


def resume_interrupted_jobs(warehouse: Warehouse) -> None:
    """Finish any interrupted archive run or batch compaction before the fact table is rewritten."""
    finish_compaction(warehouse, FACT)
    if pending_markers := warehouse.notes(_ARCHIVING):
        log.warning("finishing a stopped archive run first")
        archive_old_hours(
            warehouse,
            datetime.strptime(pending_markers[-1].partition("-")[2], _CUTOFF_FORMAT),
        )


def merge_fact_batches(warehouse: Warehouse) -> int:
    """Compact each date's streaming micro-batch partitions and return how many were merged."""
    resume_interrupted_jobs(warehouse)
    return merge_batches(warehouse, FACT, FACT_DATE)


def archive_manifest(warehouse: Warehouse) -> DataFrame:
    """Summarize the archive and the live fact table by ``tier`` and month."""
    archive_df = FactTable(warehouse, ARCHIVE).read().withColumn("tier", lit("archive"))
    live_df = FactTable(warehouse).read().withColumn("tier", lit("live"))
    return (
        archive_df.unionByName(live_df)
        .groupBy("tier", month_start("validdate").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("location_id").alias("locations"),
            F.min("validdate").alias("first_hour"),
            F.max("validdate").alias("last_hour"),
        )
    )


def promote(staging: Warehouse, production: Warehouse) -> PromotionResult:
    """Append to production one row for each valid staging location-hour that it is missing.

    Existing production rows are never modified, so a rerun adds only what is still missing.
    """
    target = FactTable(production)
    load_id = new_load_id()
    target.declare()
    missing_df = compact(
        filter_not_null(FactTable(staging).read(), *REQUIRED_COLUMNS),
        without=target.read(),
    )
    result = PromotionResult(load_id, target.append(missing_df, load_id, grouped=True))
    log.info("%s", result)
    return result


def _build_archive_marker(cutoff: datetime) -> str:
    return f"{new_load_id()}-{as_utc(cutoff):{_CUTOFF_FORMAT}}"


def _get_live_partitions(warehouse: Warehouse, live_df: DataFrame) -> set[str]:
    """Return the archive partition names that map to the fact table's current folders."""
    latest_month = warehouse.stored(ARCHIVE).agg(F.max(_MONTH)).first()[0]
    return collect_partition_names(
        live_df.filter(col(_MONTH) <= latest_month), [_MONTH, _ORIGIN]
    )
