"""Extract the leading temperature patterns across locations and reconstruct histories from them.

A location's daily mean is modelled as an intercept plus a few shared daily patterns, weighted by
location-specific loadings (empirical orthogonal functions). Per-location data scales with the input
and stays on the executors. Patterns scale only with the date range and are shipped to the tasks.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from skyledger.operators.dimensions import location_positions
from skyledger.operators.hours import deduplicate_hours
from skyledger.operators.joins import lookup_join
from skyledger.operators.proximity import nearest_locations
from skyledger.schemas import DAY_KEY, MIN_HOURS_PER_DAY, VALID_RANGES, TEMPERATURE
from skyledger.scratch import materialize
from skyledger.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Weight of the prior loadings from nearby long histories, in equivalent days of observations.
_NEIGHBOUR_PRIOR_DAYS = 20.0
_NUM_NEIGHBOURS = 3

# Shrinkage of loadings towards zero while fitting patterns, in equivalent days of observations.
_REGULARISATION_DAYS = 0.25

_RIDGE_PENALTY = 1e-3
_LOCATIONS_PER_BLOCK = 1000


@dataclass(frozen=True)
class Patterns:
    """Shared temperature patterns, each standardised to mean 0 and variance 1 across days.

    ``values[d, k]`` is pattern ``k`` on ``days[d]``. ``days`` holds days since the Unix epoch, and
    ``shares`` holds each pattern's explained variance ratio.
    """

    days: np.ndarray
    values: np.ndarray
    shares: np.ndarray

    @property
    def loading_columns(self) -> list[str]:
        """Return the loading column name for each pattern."""
        return [f"loading_{index + 1}" for index in range(len(self.shares))]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per pattern and day."""
        dates = [
            date.fromordinal(date(1970, 1, 1).toordinal() + int(day))
            for day in self.days
        ]
        rows = [
            (index + 1, float(variance_share), day, float(value))
            for index, variance_share in enumerate(self.shares)
            for day, value in zip(dates, self.values[:, index], strict=True)
        ]
        schema = (
            "pattern_no int, variance_share double, observation_date date, value double"
        )
        return spark.createDataFrame(rows, schema)


def build_daily_histories(fact_df: DataFrame) -> DataFrame:
    """Collect each location's ``days`` with enough hours and their mean temperature ``values``."""
    valid_df = fact_df.where(col(TEMPERATURE).between(*VALID_RANGES[TEMPERATURE]))
    entry = struct(
        unix_date("observation_date").alias("days"), col("mean").alias("values")
    )
    return (
        deduplicate_hours(valid_df, [TEMPERATURE])
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("hours"), avg(TEMPERATURE).alias("mean"))
        .where(col("hours") >= MIN_HOURS_PER_DAY)
        .groupBy("location_id")
        .agg(sort_array(collect_list(entry)).alias("history"))
        .select("location_id", "history.days", "history.values")
    )


def fit_patterns(
    histories_df: DataFrame, num_patterns: int = 8, num_iterations: int = 8
) -> Patterns:
    """Fit ``num_patterns`` patterns by alternating least squares, ignoring missing days.

    In each iteration, tasks fit their locations' loadings and accumulate per-day normal equations.
    All histories are used, weighted by length, since longer ones give more reliable loadings.
    Fewer patterns are returned only if there are too few locations or days.
    """
    days_pdf = histories_df.select(explode("days").alias("day")).distinct().toPandas()
    days = np.sort(days_pdf["day"].to_numpy())
    if not len(days):
        return Patterns(days, np.zeros((0, 1)), np.zeros(1))
    num_patterns = max(1, min(num_patterns, histories_df.count(), len(days) - 1))
    basis = _orthogonalise_and_scale(
        np.random.default_rng(0).normal(size=(len(days), num_patterns))
    )

    for _ in range(num_iterations):
        sums = _aggregate_normal_equations(histories_df, days, basis)
        gram = sums[:, : num_patterns**2].reshape(-1, num_patterns, num_patterns)
        moments = sums[:, num_patterns**2 : -1]
        fitted = np.linalg.solve(
            gram + _RIDGE_PENALTY * np.eye(num_patterns), moments[..., None]
        )[..., 0]
        # Rotate the patterns so that they are uncorrelated and ordered by explained variance.
        cholesky_factor = np.linalg.cholesky(
            gram.mean(axis=0) + _RIDGE_PENALTY * np.eye(num_patterns)
        )
        left_vectors, singular_values, _ = np.linalg.svd(
            (fitted - fitted.mean(axis=0)) @ cholesky_factor, False
        )
        basis = left_vectors * np.sqrt(len(days))
    total_sum_squares = max(
        sums[:, -1].sum(), (singular_values**2).sum(), _RIDGE_PENALTY
    )
    return Patterns(days, basis, singular_values**2 / total_sum_squares)


def fit_loadings(
    histories_df: DataFrame, patterns: Patterns, prior_days: float = _RIDGE_PENALTY
) -> DataFrame:
    """Fit the intercept (``level_c``) and pattern loadings of each history.

    Existing loading columns act as a prior, weighted as ``prior_days`` days of observations.
    """
    loading_cols = patterns.loading_columns

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, mask, observed in _blocks(batches, patterns.days):
            prior = (
                block.reindex(columns=loading_cols).fillna(0.0).to_numpy(dtype=float)
            )
            intercept, loadings = _fit_ridge_regression(
                mask, observed, patterns.values, prior, prior_days
            )
            coefficients = {
                "level_c": intercept,
                **dict(zip(loading_cols, loadings.T, strict=True)),
            }
            yield block[["location_id", "days", "values"]].assign(**coefficients)

    coefficient_schema = ", ".join(
        f"{name} double" for name in ("level_c", *loading_cols)
    )
    return histories_df.mapInPandas(
        fit_partition,
        f"location_id long, days array<int>, values array<double>, {coefficient_schema}",
    )


def reconstruct_histories(fitted_df: DataFrame, patterns: Patterns) -> DataFrame:
    """Return observed and reconstructed temperatures for every location and pattern day.

    ``origin`` is observed, gap (inside the location's history) or extension (outside it).
    """

    def reconstruct_partition(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for block, mask, observed in _blocks(batches, patterns.days):
            loadings = block[patterns.loading_columns].to_numpy()
            reconstructed = block[["level_c"]].to_numpy() + loadings @ patterns.values.T
            in_range = (mask.cumsum(axis=1) > 0) & (
                mask[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
            )
            yield pd.DataFrame(
                {
                    "location_id": block["location_id"]
                    .to_numpy()
                    .repeat(len(patterns.days)),
                    "day": np.tile(patterns.days, len(block)),
                    "observed_c": np.where(mask, observed, np.nan).ravel(),
                    "reconstructed_c": reconstructed.ravel(),
                    "inside": in_range.ravel(),
                }
            )

    schema = "location_id long, day int, observed_c double, reconstructed_c double, inside boolean"
    origin = when(col("observed_c").isNotNull(), "observed").when(col("inside"), "gap")
    return fitted_df.mapInPandas(reconstruct_partition, schema).select(
        "location_id",
        date_from_unix_date("day").alias("observation_date"),
        "observed_c",
        "reconstructed_c",
        origin.otherwise("extension").alias("origin"),
    )


def compute_temperature_patterns(
    fact_df: DataFrame, locations_df: DataFrame
) -> tuple[Patterns, DataFrame]:
    """Fit patterns on all histories and apply :func:`reconstruct_histories` to every location.

    A few weeks of data cannot determine seasonality, so loadings are regularised towards those of
    the nearest anchors (histories of at least average length). More data outweighs this prior.
    """
    histories_df = materialize(build_daily_histories(fact_df))
    patterns = fit_patterns(histories_df)
    log.info("the patterns explain %s of the variance", patterns.shares.round(3))

    anchors_df = histories_df.where(
        size("days") >= histories_df.agg(avg(size("days"))).scalar()
    )
    anchor_loadings_df = materialize(
        fit_loadings(anchors_df, patterns, _REGULARISATION_DAYS)
    )
    priors_df = _interpolate_loadings(
        anchor_loadings_df, locations_df, patterns.loading_columns
    )
    # Each row expands to one row per day, so prevent AQE from coalescing these small partitions.
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    with_priors_df = histories_df.join(priors_df, "location_id", "left").repartition(
        num_partitions, "location_id"
    )
    return patterns, reconstruct_histories(
        fit_loadings(with_priors_df, patterns, _NEIGHBOUR_PRIOR_DAYS), patterns
    )


def _interpolate_loadings(
    anchors_df: DataFrame, locations_df: DataFrame, loading_cols: Sequence[str]
) -> DataFrame:
    """Interpolate loadings from the nearest anchors by inverse distance weighting.

    Anchors keep their own loadings.
    """
    anchors_df = anchors_df.select("location_id", *loading_cols)
    positions_df = location_positions(locations_df)
    anchor_positions_df = positions_df.join(anchors_df, "location_id", "left_semi")
    neighbours_df = materialize(
        nearest_locations(positions_df, anchor_positions_df, _NUM_NEIGHBOURS)
    )
    weight = 1 / F.pow(greatest("distance_km", lit(1.0)), 2)
    position_loadings_df = (
        lookup_join(neighbours_df, anchors_df, ["location_id"])
        .groupBy("latitude", "longitude")
        .agg(
            *(
                (F.sum(col(name) * weight) / F.sum(weight)).alias(name)
                for name in loading_cols
            )
        )
    )
    non_anchors_df = positions_df.join(anchors_df, "location_id", "left_anti")
    interpolated_df = lookup_join(
        non_anchors_df, position_loadings_df, ["latitude", "longitude"]
    ).select(anchors_df.columns)
    return anchors_df.unionByName(interpolated_df)


def _aggregate_normal_equations(
    histories_df: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Aggregate each day's weighted Gram matrix, loading-anomaly products and squared anomalies."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(days), basis.shape[1] * (basis.shape[1] + 1) + 1))
        for block, mask, observed in _blocks(batches, days):
            zero_prior = np.zeros((len(block), basis.shape[1]))
            intercept, loadings = _fit_ridge_regression(
                mask, observed, basis, zero_prior, _REGULARISATION_DAYS
            )
            weight = (mask * mask.mean(axis=1, keepdims=True)).T
            anomaly = (observed - intercept[:, None]).T
            sum_squares = (weight * anomaly**2).sum(axis=1, keepdims=True)
            moments = (weight * anomaly) @ loadings
            sums += np.hstack(
                [weight @ _row_outer_products(loadings), moments, sum_squares]
            )
        yield pd.DataFrame({"slot": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = histories_df.mapInPandas(
        compute_partial_sums, "slot long, part double"
    )
    totals_pdf = (
        partial_sums_df.groupBy("slot").agg(F.sum("part").alias("total")).toPandas()
    )
    return totals_pdf.sort_values("slot")["total"].to_numpy().reshape(len(days), -1)


def _blocks(
    batches: Iterator[pd.DataFrame], days: np.ndarray
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield blocks of histories with their location-by-day observation mask and value matrix."""
    for batch in batches:
        for start in range(0, len(batch), _LOCATIONS_PER_BLOCK):
            block = batch.iloc[start : start + _LOCATIONS_PER_BLOCK]
            observed_days = np.concatenate(block["days"].to_list())
            is_modelled = np.isin(observed_days, days)
            row_idx = np.arange(len(block)).repeat(block["days"].map(len))[is_modelled]
            col_idx = np.searchsorted(days, observed_days[is_modelled])
            mask, observed = np.zeros((2, len(block), len(days)))
            mask[row_idx, col_idx] = 1
            observed[row_idx, col_idx] = np.concatenate(block["values"].to_list())[
                is_modelled
            ]
            yield block, mask, observed


def _fit_ridge_regression(
    mask: np.ndarray,
    observed: np.ndarray,
    basis: np.ndarray,
    prior: np.ndarray,
    prior_weight: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each row's intercept and loadings on observed days; loadings shrink towards ``prior``."""
    design_matrix = np.hstack([np.ones((len(basis), 1)), basis])
    num_terms = design_matrix.shape[1]
    penalty = np.diag([1e-9] + [prior_weight] * (num_terms - 1))
    gram = (mask @ _row_outer_products(design_matrix)).reshape(
        -1, num_terms, num_terms
    ) + penalty
    residuals = mask * (observed - prior @ basis.T)
    solution = np.linalg.solve(gram, (residuals @ design_matrix)[..., None])[..., 0]
    return np.where(mask.any(axis=1), solution[:, 0], np.nan), prior + solution[:, 1:]


def _row_outer_products(rows: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of each row with itself."""
    return (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)


def _orthogonalise_and_scale(values: np.ndarray) -> np.ndarray:
    return np.linalg.qr(values - values.mean(axis=0))[0] * np.sqrt(len(values))
