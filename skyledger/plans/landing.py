"""Load landed rows into the fact table, either by appending or by upserting on location-hour."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, lit, struct, when
from pyspark.sql.types import StructType

from skyledger.functions.clock import date_of
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import (
    fits_broadcast,
    split_by_possible_match,
    estimate_size_bytes,
)
from skyledger.operators.rows import (
    conform_to_schema,
    filter_incomplete_rows,
    latest_per_key,
    null_columns,
    plain_name,
)
from skyledger.plans.maintenance import resume_interrupted_jobs
from skyledger.schemas import (
    FACT_COLUMNS,
    HOUR_KEY,
    REQUIRED_COLUMNS,
    WEATHER_FACT,
    WEATHER_LANDING,
)
from skyledger.scratch import materialize_with_count, materialize_with_metrics
from skyledger.warehouse import LOAD_ID, FactTable, Warehouse, new_load_id
from skyledger.warehouse.catalog import in_partitions, format_partition_name
from skyledger.warehouse.fact import PARTITION_COLUMNS
from skyledger.warehouse.names import QUARANTINE

log = logging.getLogger(__name__)

MERGE_QUARANTINE = "weather_merge_set_aside"

_SUPERSEDED = "_superseded"


@dataclass(frozen=True)
class AppendResult:
    """Result of :func:`validated_append`."""

    load_id: str
    rows_loaded: int
    rows_rejected: int


@dataclass(frozen=True)
class MergeResult:
    """Result of :func:`upsert_fact`."""

    load_id: str
    keys_inserted: int
    keys_updated: int
    rows_set_aside: int
    updated_keys: DataFrame = field(repr=False)


def validate(landing_df: DataFrame) -> DataFrame:
    """Return the fact columns of ``landing_df`` with ``outcome`` and ``missing_columns`` added.

    Columns are matched by name, and a missing column raises ``ValueError``. Extra columns are
    dropped, except for ``landing_id``, which is kept so that rejected rows can be traced.
    """
    has_landing_id = "landing_id" in map(plain_name, landing_df.columns)
    lineage_fields = [WEATHER_LANDING["landing_id"]] if has_landing_id else []
    missing_columns = null_columns(REQUIRED_COLUMNS)
    return conform_to_schema(
        landing_df, StructType([*lineage_fields, *WEATHER_FACT])
    ).withColumns(
        {
            "outcome": when(missing_columns.isNull(), "loaded").otherwise("rejected"),
            "missing_columns": missing_columns,
        }
    )


def validated_append(
    warehouse: Warehouse, landing_df: DataFrame, load_id: str | None = None
) -> AppendResult:
    """Append rows that satisfy the fact table's not-null constraints and quarantine the rest.

    Rows are not deduplicated, but the call is idempotent for a given ``load_id``.
    """
    load_id = load_id or new_load_id()
    fact = FactTable(warehouse)
    validated_df = validate(landing_df)
    fact.declare()
    rejected_count = quarantine(warehouse, validated_df, load_id)
    loaded_count = fact.append(validated_df.filter(col("outcome") == "loaded"), load_id)
    result = AppendResult(load_id, loaded_count, rejected_count)
    log.info("%s", result)
    return result


def quarantine(warehouse: Warehouse, validated_df: DataFrame, load_id: str) -> int:
    """Quarantine the rows rejected by :func:`validate` and return the row count."""
    landing_id = (
        col("landing_id")
        if "landing_id" in validated_df.columns
        else lit(None).cast("long")
    )
    rejected_df = validated_df.filter(col("outcome") == "rejected").select(
        landing_id.alias("landing_id"), *FACT_COLUMNS, "missing_columns"
    )
    return warehouse.append(QUARANTINE, rejected_df, load_id)


def upsert_fact(warehouse: Warehouse, landing_df: DataFrame) -> MergeResult:
    """Upsert the latest landed version of each location-hour, replacing all fact rows for that key.

    New rows are appended before partitions are rewritten to remove superseded rows. An interruption
    between the two steps leaves both versions rather than losing data, and rerunning the upsert
    completes it. Partitions with no superseded rows are not rewritten, and existing location-days
    with no incoming rows are filtered out before any shuffle.
    """
    fact = FactTable(warehouse)
    load_id = new_load_id()
    landing_df = conform_to_schema(landing_df, WEATHER_LANDING)
    fact.declare()
    resume_interrupted_jobs(warehouse)
    required_cols = ("location_id", *REQUIRED_COLUMNS)
    incomplete_df = filter_new_landed_rows(
        warehouse, MERGE_QUARANTINE, filter_incomplete_rows(landing_df, required_cols)
    )
    quarantined_count = warehouse.append(MERGE_QUARANTINE, incomplete_df, load_id)
    upserted_count = fact.append(
        latest_per_key(filter_not_null(landing_df, *required_cols), HOUR_KEY), load_id
    )

    existing_df = fact.on_dates(fact.dates_of(load_id)).filter(col(LOAD_ID) != load_id)
    flagged_df, unmatched_df = _match_stored_hours(
        existing_df, fact.read([load_id]).select(*HOUR_KEY), upserted_count
    )
    flagged_df, (partition_values,) = materialize_with_metrics(
        flagged_df, collect_set(when(col(_SUPERSEDED), struct(*PARTITION_COLUMNS)))
    )
    superseded_df = flagged_df.filter(_SUPERSEDED)
    updated_keys, updated_count = materialize_with_count(
        superseded_df.select(*HOUR_KEY).distinct()
    )

    if affected_partitions := {
        format_partition_name(PARTITION_COLUMNS, values) for values in partition_values
    }:
        if unmatched_df is None or fits_broadcast(
            estimate_size_bytes(updated_keys, updated_count)
        ):
            retained_df = _exclude_hours(
                fact.in_partitions(affected_partitions), updated_keys
            )
        else:
            unchanged_df = (
                flagged_df.filter(~col(_SUPERSEDED))
                .drop(_SUPERSEDED)
                .hint("rebalance", *PARTITION_COLUMNS)
            )
            retained_df = unmatched_df.unionByName(unchanged_df).filter(
                in_partitions(PARTITION_COLUMNS, affected_partitions)
            )
        fact.retain(affected_partitions, retained_df)

    result = MergeResult(
        load_id,
        upserted_count - updated_count,
        updated_count,
        quarantined_count,
        updated_keys,
    )
    log.info("%s", result)
    return result


def read_merged_fact(warehouse: Warehouse, merge_result: MergeResult) -> DataFrame:
    """Read the fact table with each row's merge ``outcome``: kept, updated or inserted."""
    fact = FactTable(warehouse)
    unchanged_df = fact.stored().filter(col(LOAD_ID) != merge_result.load_id)
    upserted_df = (
        fact.read([merge_result.load_id])
        .join(
            merge_result.updated_keys.withColumn("outcome", lit("updated")),
            list(HOUR_KEY),
            "left",
        )
        .fillna({"outcome": "inserted"})
    )
    return unchanged_df.select(*FACT_COLUMNS, lit("kept").alias("outcome")).unionByName(
        upserted_df
    )


def filter_new_landed_rows(
    warehouse: Warehouse, table: str, landing_df: DataFrame
) -> DataFrame:
    """Return the landed rows whose ``landing_id`` is not yet in ``table``."""
    if not warehouse.exists(table):
        return landing_df
    return landing_df.join(warehouse.read(table), "landing_id", "left_anti")


def _match_stored_hours(
    existing_df: DataFrame, hour_keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Match existing rows to ``key_count`` distinct keys; return flagged and filtered-out rows.

    If the keys can be broadcast, there is no prefilter and only key and partition columns are read.
    Otherwise every row that passes the prefilter is returned with all columns and a superseded
    flag, so the rewrite does not have to scan and join those rows again. Adaptive query execution
    handles skewed keys.
    """
    if fits_broadcast(estimate_size_bytes(hour_keys, key_count)):
        matched_df = existing_df.join(broadcast(hour_keys), list(HOUR_KEY), "left_semi")
        return (
            matched_df.select(
                *HOUR_KEY, *PARTITION_COLUMNS, lit(True).alias(_SUPERSEDED)
            ),
            None,
        )
    candidate_df, unmatched_df = _split_by_day_match(existing_df, hour_keys)
    flagged_keys = hour_keys.withColumn(_SUPERSEDED, lit(True)).hint("merge")
    return (
        candidate_df.join(flagged_keys, list(HOUR_KEY), "left").fillna(
            {_SUPERSEDED: False}
        ),
        unmatched_df,
    )


def _exclude_hours(existing_df: DataFrame, hour_keys: DataFrame) -> DataFrame:
    """Remove a small set of location-hours with a broadcast anti join, preserving partitioning."""
    return existing_df.join(broadcast(hour_keys), list(HOUR_KEY), "left_anti")


def _split_by_day_match(
    existing_df: DataFrame, hour_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into possible matches and non-matches by location-day.

    Data lands a day at a time, so the filter needs far fewer day keys than hour keys.
    """
    return split_by_possible_match(
        existing_df, hour_keys, ["location_id", date_of("validdate")]
    )
