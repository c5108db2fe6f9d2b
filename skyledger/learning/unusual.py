"""Seasonal anomaly scores for each location-day.

Each daily feature is standardized against the location's other days in the same season, across all
years. The z-scores are then combined using Mahalanobis distance, so a combination such as heavy
rain under high pressure can be anomalous even if neither feature is on its own.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    dayofyear,
    explode,
    greatest,
    lit,
    pandas_udf,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.learning.evaluation import clamp
from skyledger.operators.hours import deduplicate_hours
from skyledger.operators.series import location_window
from skyledger.schemas import (
    DAY_KEY,
    MIN_HOURS_PER_DAY,
    PRECIPITATION,
    PRESSURE,
    TEMPERATURE,
    WIND_SPEED,
)
from skyledger.scratch import materialize

FEATURES = (
    "avg_t_c",
    "t_range_c",
    "avg_pressure_hpa",
    "total_precip_mm",
    "avg_wind_ms",
)

_DAYS_PER_YEAR = 365

# Weight of the global variance prior, expressed in days of a location's own data.
_VARIANCE_PRIOR_DAYS = 10
_MIN_VARIANCE = 0.01

# Clamp values to this magnitude so an outlier cannot destroy the precision of a running sum.
_MAX_ABS_FEATURE_VALUE = 1e5


def score_daily_anomalies(fact_df: DataFrame, season_days: int = 20) -> DataFrame:
    """Return each location-day with its features, anomaly ``score`` and most anomalous feature.

    The seasonal window spans ``season_days`` on either side of the day of year. The score is on a
    z-score scale regardless of missing features: about 0 is normal, and above 4 is worth reviewing.
    It is null only if the location has no other day in the window to use as a baseline.
    """
    daily_df = materialize(
        _with_seasonal_stats(_build_daily_features(fact_df), season_days)
    )
    daily_df = daily_df.withColumns(_compute_z_scores(daily_df))
    correlation = _estimate_correlation(daily_df)

    @pandas_udf("double")
    def score_udf(z_scores: pd.DataFrame) -> pd.Series:
        return pd.Series(
            _compute_mahalanobis_score(z_scores.to_numpy(dtype=float), correlation)
        )

    def build_ranking_struct(name: str) -> Column:
        z_score = col(f"{name}_z")
        return struct(F.abs(z_score), lit(name).alias("name"), z_score.alias("z"))

    top_feature = greatest(*map(build_ranking_struct, FEATURES))
    return daily_df.select(
        *DAY_KEY,
        "hour_count",
        *FEATURES,
        greatest(*(f"{name}_peers" for name in FEATURES)).alias("baseline_days"),
        score_udf(struct(*(f"{name}_z" for name in FEATURES))).alias("score"),
        when(top_feature["z"].isNotNull(), top_feature["name"]).alias(
            "leading_feature"
        ),
        top_feature["z"].alias("leading_z"),
    )


def _build_daily_features(fact_df: DataFrame) -> DataFrame:
    has_enough_hours = count(TEMPERATURE) >= MIN_HOURS_PER_DAY
    return (
        deduplicate_hours(fact_df, [TEMPERATURE, PRESSURE, PRECIPITATION, WIND_SPEED])
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("hour_count"),
            avg(TEMPERATURE).alias("avg_t_c"),
            when(has_enough_hours, F.max(TEMPERATURE) - F.min(TEMPERATURE)).alias(
                "t_range_c"
            ),
            avg(PRESSURE).alias("avg_pressure_hpa"),
            F.sum(PRECIPITATION).alias("total_precip_mm"),
            avg(WIND_SPEED).alias("avg_wind_ms"),
        )
    )


def _with_seasonal_stats(daily_df: DataFrame, season_days: int) -> DataFrame:
    """Add leave-one-out seasonal statistics for each feature.

    ``peers`` is the number of baseline days, ``scatter`` is their sum of squared deviations, and
    ``excess`` is the current day's deviation from their mean.
    """
    day_of_year = dayofyear("observation_date")
    shift = col("shift")
    # Duplicate days near the year boundary with a one-year shift so seasonal windows wrap around.
    shifts = (
        when(day_of_year <= season_days, lit([0, _DAYS_PER_YEAR]))
        .when(day_of_year > _DAYS_PER_YEAR - season_days, lit([0, -_DAYS_PER_YEAR]))
        .otherwise(lit([0]))
    )

    def sum_over_season(value: Column) -> Column:
        # Subtract two cumulative sums: Spark recomputes a sliding frame for every row, but
        # updates an expanding frame incrementally.
        sum_through_end, sum_before_start = (
            F.sum(value).over(
                location_window("day").rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (season_days, -season_days - 1)
        )
        return sum_through_end - zeroifnull(sum_before_start)

    value_cols = {
        f"{name}_value": clamp(
            col(name), -_MAX_ABS_FEATURE_VALUE, _MAX_ABS_FEATURE_VALUE
        )
        for name in FEATURES
    }
    # Precipitation is heavily skewed, so compare it on a log-like scale.
    value_cols["total_precip_mm_value"] = asinh("total_precip_mm")

    stat_cols = {}
    for name in FEATURES:
        value = col(f"{name}_value")
        # Exclude the current day so an anomaly cannot bias its own baseline.
        baseline_count, total, sum_squares = (
            sum_over_season(term) - term
            for term in (value.isNotNull().cast("int"), value, value * value)
        )
        mean = try_divide(total, baseline_count)
        stat_cols[f"{name}_peers"] = baseline_count
        stat_cols[f"{name}_excess"] = value - mean
        stat_cols[f"{name}_scatter"] = sum_squares - total * mean
    return (
        daily_df.withColumn("shift", explode(shifts))
        .withColumns({"day": day_of_year + shift, **value_cols})
        .withColumns(stat_cols)
        .where(shift == 0)
        .select(*daily_df.columns, *stat_cols)
    )


def _compute_z_scores(daily_df: DataFrame) -> dict[str, Column]:
    """Build z-scores, shrinking variances toward the global median to stabilize short histories."""
    variances = (
        try_divide(f"{name}_scatter", col(f"{name}_peers") - 1) for name in FEATURES
    )
    medians = daily_df.agg(
        *(percentile_approx(variance, 0.5) for variance in variances)
    ).first()

    def z_score(name: str, median_variance: float | None) -> Column:
        baseline_count = col(f"{name}_peers")
        prior = _VARIANCE_PRIOR_DAYS * max(median_variance or 0.0, _MIN_VARIANCE)
        sum_sq_deviations = greatest(f"{name}_scatter", lit(0.0))
        variance = (sum_sq_deviations + prior) / (
            baseline_count - 1 + _VARIANCE_PRIOR_DAYS
        )
        return col(f"{name}_excess") * sqrt(
            baseline_count / (baseline_count + 1) / variance
        )

    return {
        f"{n}_z": z_score(n, variance)
        for n, variance in zip(FEATURES, medians, strict=True)
    }


def _estimate_correlation(daily_df: DataFrame) -> np.ndarray:
    """Estimate the correlation matrix of the z-scores, clamped to limit the effect of outliers.

    Eigenvalues are floored to keep the matrix invertible.
    """
    z_scores = [clamp(col(f"{name}_z"), -4.0, 4.0) for name in FEATURES]
    pairwise = (
        try_divide(avg(a * b), sqrt(avg(a * a) * avg(b * b)))
        for a, b in combinations(z_scores, 2)
    )
    matrix = np.eye(len(FEATURES))
    matrix[np.triu_indices_from(matrix, 1)] = [
        r or 0.0 for r in daily_df.agg(*pairwise).first()
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="U")
    return eigenvectors * np.maximum(eigenvalues, 0.05) @ eigenvectors.T


def _compute_mahalanobis_score(
    z_scores: np.ndarray, correlation: np.ndarray
) -> np.ndarray:
    """Compute Mahalanobis distance over non-null features, on the Wilson-Hilferty normal scale."""
    is_observed = ~np.isnan(z_scores)
    scores = np.full(len(z_scores), np.nan)
    observed_bitmasks = is_observed @ 2 ** np.arange(is_observed.shape[1])
    for bitmask in np.unique(observed_bitmasks[observed_bitmasks > 0]):
        row_mask = observed_bitmasks == bitmask
        col_mask = is_observed[row_mask.argmax()]
        z = z_scores[np.ix_(row_mask, col_mask)]
        sq_dist = (z @ np.linalg.inv(correlation[np.ix_(col_mask, col_mask)]) * z).sum(
            axis=1
        )
        variance = 2 / (9 * col_mask.sum())
        scores[row_mask] = (np.cbrt(sq_dist / col_mask.sum()) - 1 + variance) / np.sqrt(
            variance
        )
    return scores
