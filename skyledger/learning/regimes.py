"""Identify weather regimes by clustering location-days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from skyledger.operators.hours import deduplicate_hours, filter_not_null
from skyledger.schemas import (
    DAY_KEY,
    MIN_HOURS_PER_DAY,
    PRECIPITATION,
    PRESSURE,
    TEMPERATURE,
    WIND_SPEED,
)
from skyledger.scratch import materialize_with_count

FEATURES = ("avg_t_c", "avg_pressure_hpa", "total_precip_mm", "avg_wind_ms")


def build_daily_features(fact_df: DataFrame) -> DataFrame:
    """Aggregate features for each location-day with enough hours that have all four measures."""
    measures = (TEMPERATURE, PRESSURE, PRECIPITATION, WIND_SPEED)
    agg_exprs = (avg(TEMPERATURE), avg(PRESSURE), F.sum(PRECIPITATION), avg(WIND_SPEED))
    return (
        filter_not_null(deduplicate_hours(fact_df, measures), *measures)
        .groupBy(*DAY_KEY)
        .agg(count("*"), *agg_exprs)
        .toDF(*DAY_KEY, "hours", *FEATURES)
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .drop("hours")
    )


def cluster_weather_regimes(fact_df: DataFrame, num_regimes: int = 6) -> DataFrame:
    """Assign a ``regime`` to each location-day using k-means on its standardised features."""
    daily_df, row_count = materialize_with_count(build_daily_features(fact_df))
    if not row_count:
        return daily_df.withColumn("regime", lit(0))

    stats = daily_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    features_df = daily_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_regimes, predictionCol="regime", maxIter=100, tol=0.01, seed=0
    ).fit(features_df)
    return model.transform(features_df).drop("features")
