"""Data profiling statistics for detecting drift and load errors."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)

from skyledger.functions.clock import month_start
from skyledger.operators.dimensions import location_countries
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.schemas import MEASURES, PRESSURE, TEMPERATURE, WIND_SPEED

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and distinct counts for each column of each table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(column.lower()).alias("column_name"),
                count("*").alias("row_count"),
                count_if(df[column].isNull()).alias("null_count"),
                count_distinct(df[column]).alias("distinct_count"),
            )
            for column in df.columns
        )
        return df.agg(array(*column_stats).alias("counts")).select(
            lit(name).alias("table_name"), inline("counts")
        )

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def fact_profile(fact: DataFrame) -> DataFrame:
    """Profile each measure by month: row, null and exact distinct counts, range, mean, stddev."""
    return (
        fact.select(month_start("validdate").alias("month_start"), *MEASURES)
        .unpivot("month_start", list(MEASURES), "measure_name", "value")
        .groupBy("month_start", "measure_name")
        .agg(
            count("*").alias("row_count"),
            count_if(col("value").isNull()).alias("null_count"),
            count_distinct("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
        )
    )


def measure_quantiles(
    fact: DataFrame,
    locations: DataFrame,
    measures: Sequence[str] = (TEMPERATURE, PRESSURE, WIND_SPEED),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles per country, month and measure.

    Fact rows are not deduplicated. Each percentile is an actual value from its group, with a
    relative rank error of at most ``1 / accuracy``.
    """
    summaries = (
        struct(
            count(measure).alias("value_count"),
            percentile_approx(measure, list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        ).alias(measure)
        for measure in measures
    )
    readings = filter_not_null(fact, "validdate").select(
        "location_id", month_start("validdate").alias("month_start"), *measures
    )
    return (
        lookup_join(readings, location_countries(locations), ["location_id"])
        .groupBy("country", "month_start")
        .agg(*summaries)
        .unpivot(["country", "month_start"], list(measures), "measure_name", "summary")
        .filter(col("summary.value_count") > 0)
        .select(
            "country",
            "month_start",
            "measure_name",
            "summary.value_count",
            *(
                col("summary.quantiles")[i].alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )
