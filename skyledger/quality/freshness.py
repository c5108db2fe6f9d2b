"""Data freshness checks per source and per location."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from skyledger.functions.clock import hour_number, wall_time
from skyledger.schemas import MEASURES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """A table with a ``validdate`` column, and its freshness thresholds in hours."""

    name: str
    rows: DataFrame
    warn_after: int | None = None
    error_after: int | None = None


def source_freshness(sources: Sequence[Source], checked_at: datetime) -> DataFrame:
    """Return each source's latest hour, its age, and a ``status`` of pass, warn or error.

    A source with no timestamps gets the error status. A source with no thresholds is skipped
    without being read.
    """
    return reduce(
        DataFrame.unionByName,
        (_check_source_freshness(source, checked_at) for source in sources),
    )


def location_freshness(
    locations: DataFrame, fact: DataFrame, checked_at: datetime, stale_after: int = 24
) -> DataFrame:
    """Return each known location's latest hour with a non-null measure, its age and its status.

    ``status`` is fresh, stale, or never if no such hour has been loaded.
    """
    latest_df = (
        fact.filter(coalesce(*MEASURES).isNotNull())
        .groupBy("location_id")
        .agg(F.max("validdate").alias("latest_hour"))
    )
    age = _age_hours(checked_at)
    status = (
        when(age.isNull(), "never").when(age > stale_after, "stale").otherwise("fresh")
    )
    return (
        locations.select("location_id")
        .distinct()
        .join(latest_df, "location_id", "left")
        .withColumns({"age_hours": age, "status": status})
    )


def _check_source_freshness(source: Source, checked_at: datetime) -> DataFrame:
    age = _age_hours(checked_at)
    status = (
        when(age.isNull() | (age > lit(source.error_after)), "error")
        .when(age > lit(source.warn_after), "warn")
        .otherwise("pass")
    )
    result = source.rows.agg(F.max("validdate").alias("latest_hour")).select(
        lit(source.name).alias("source_name"),
        "latest_hour",
        age.alias("age_hours"),
        status.alias("status"),
    )
    if source.warn_after is None and source.error_after is None:
        log.info("source %s has no thresholds and is skipped", source.name)
        return result.filter(lit(False))
    return result


def _age_hours(checked_at: datetime) -> Column:
    return hour_number(wall_time(checked_at)) - hour_number("latest_hour")
