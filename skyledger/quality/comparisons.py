"""Reconciliation of hourly readings between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, struct

from skyledger.functions.clock import date_of
from skyledger.functions.values import nan_to_null
from skyledger.operators.hours import filter_not_null, merge_repeats
from skyledger.operators.rows import ARRIVAL_ORDER, latest_per_key
from skyledger.schemas import (
    HOUR_KEY,
    MEASURES,
    PRECIPITATION,
    PRESSURE,
    TEMPERATURE,
    WIND_SPEED,
)


def reconcile_environments(staging: DataFrame, production: DataFrame) -> DataFrame:
    """Count staging-only, production-only, equal and differing hours per location and date."""

    def deduplicate_and_pack(fact: DataFrame, name: str) -> DataFrame:
        return merge_repeats(fact, MEASURES).select(
            *HOUR_KEY, struct(*MEASURES).alias(name)
        )

    staging_col = col("staging")
    prod_col = col("production")
    return (
        deduplicate_and_pack(staging, "staging")
        .join(deduplicate_and_pack(production, "production"), list(HOUR_KEY), "full")
        .groupBy("location_id", date_of("validdate").alias("observation_date"))
        .agg(
            count_if(prod_col.isNull()).alias("only_staging"),
            count_if(staging_col.isNull()).alias("only_prod"),
            # Struct comparison treats null fields as equal.
            count_if(staging_col == prod_col).alias("equal_hours"),
            count_if(staging_col != prod_col).alias("differing_hours"),
            F.max(F.abs(staging_col[TEMPERATURE] - prod_col[TEMPERATURE])).alias(
                "max_t_gap_c"
            ),
        )
    )


def revision_report(
    fact: DataFrame,
    landing_df: DataFrame,
    measures: Sequence[str] = (TEMPERATURE, PRESSURE, PRECIPITATION, WIND_SPEED),
) -> DataFrame:
    """Compare the latest landing values with the fact table, per location and measure."""
    landing_df = filter_not_null(landing_df, *HOUR_KEY).select(
        *HOUR_KEY, *ARRIVAL_ORDER, *measures
    )
    # Safe to broadcast: one row per date, regardless of the landing table's size.
    dates = landing_df.select(date_of("validdate").alias("day")).distinct()
    affected_df = fact.join(
        broadcast(dates), date_of("validdate") == col("day"), "left_semi"
    )

    old_df = merge_repeats(affected_df, measures).alias("old")
    new_df = latest_per_key(landing_df, HOUR_KEY).alias("new")
    changes = [(nan_to_null(f"new.{m}") - col(f"old.{m}")).alias(m) for m in measures]
    change = col("change")
    return (
        old_df.join(new_df, list(HOUR_KEY))
        .select("location_id", *changes)
        .unpivot("location_id", list(measures), "measure_name", "change")
        .filter(change.isNotNull())
        .groupBy("location_id", "measure_name")
        .agg(
            count("*").alias("compared_hours"),
            count_if(change != 0).alias("changed_hours"),
            avg(change).alias("mean_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )
