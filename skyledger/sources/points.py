"""The point load path, which fetches three measures for a fixed list of coordinates."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from skyledger.functions.clock import epoch_millis
from skyledger.operators.hours import filter_not_null
from skyledger.operators.layout import repartition_small_scan
from skyledger.operators.rows import conform_to_schema, with_surrogate_key
from skyledger.schemas import (
    FACT_COLUMNS,
    POINT_MEASURES,
    POINT_READING,
    PROVIDER_NAMES,
    RUN_READING,
)
from skyledger.scratch import materialize
from skyledger.sources.provider import Provider, call_provider
from skyledger.sources.responses import OK, get_latest_responses, parse_bodies

# Each run is allowed one retry.
COUNTED_ATTEMPTS = (1, 2)


class FetchError(RuntimeError):
    """Raised when the provider request fails for any coordinate."""


def fetch_points(
    spark: SparkSession,
    provider: Provider,
    coordinates: Sequence[tuple[float, float]],
    run_time: datetime,
) -> DataFrame:
    """Fetch live readings for all ``coordinates``. Raise :class:`FetchError` if any fails."""
    positions = spark.createDataFrame(
        coordinates, "latitude double, longitude double"
    ).distinct()
    raw_responses = call_provider(positions, provider, run_time, POINT_MEASURES)
    responses = materialize(with_surrogate_key(raw_responses, "response_id"))
    if (
        failure := get_latest_responses(responses)
        .filter(~col("http_status").eqNullSafe(OK))
        .first()
    ):
        raise FetchError(
            f"status {failure.http_status} for ({failure.latitude}, {failure.longitude})"
        )
    return conform_to_schema(parse_bodies(responses), POINT_READING)


def run_outcomes(fetches: DataFrame) -> DataFrame:
    """Return each recorded run with its first successful ``fetch_id``, or null if it failed."""
    is_counted_success = (col("http_status") == OK) & col("attempt").isin(
        *COUNTED_ATTEMPTS
    )
    first_success = F.min(when(is_counted_success, struct("attempt", "fetch_id")))
    return fetches.groupBy("run_id").agg(
        F.min("run_ts").alias("run_ts"),
        count("*").alias("attempts"),
        first_success["fetch_id"].alias("fetch_id"),
    )


def readings_of(fetches: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Explode fetches into one row per reading with its ``run_id``, converting NaN to null.

    If ``only`` is given, restrict the result to the fetch IDs it contains.
    """
    attempts = repartition_small_scan(fetches)
    if only is not None:
        attempts = attempts.join(only, "fetch_id", "left_semi")
    readings = attempts.select("run_id", explode("readings").alias("reading"))
    return conform_to_schema(
        filter_not_null(readings, "reading").select("run_id", "reading.*"), RUN_READING
    )


def record_fields() -> list[Column]:
    """Return a reading's JSON output columns, using provider names and epoch milliseconds."""
    return [
        col("lat"),
        col("lon"),
        epoch_millis(col("validdate")).alias("validdate"),
        *(col(measure).alias(PROVIDER_NAMES[measure]) for measure in POINT_MEASURES),
    ]


def union_load_paths(fact: DataFrame, fetches: DataFrame) -> DataFrame:
    """Union both load paths by column name. Columns missing from the point path are null."""
    points = readings_of(fetches.filter(col("http_status") == OK)).drop("run_id")
    return fact.select(lit("locations").alias("load_path"), *FACT_COLUMNS).unionByName(
        points.withColumn("load_path", lit("points")), allowMissingColumns=True
    )
