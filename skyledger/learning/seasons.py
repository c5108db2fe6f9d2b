"""Fit yearly and daily temperature cycles per location by least-squares harmonic regression."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, count, expr, lit, pandas_udf, pmod, sin

from skyledger.functions.clock import HOURS_PER_DAY
from skyledger.learning.linear import to_gram_matrices, sum_pairwise_products
from skyledger.operators.hours import deduplicate_hours, filter_not_null
from skyledger.schemas import TEMPERATURE

HOURS_PER_YEAR = 8766

_FIT_COLUMNS = ("level_c", "yearly_amplitude_c", "daily_amplitude_c", "rmse_c")
_NUM_TERMS = 5

# Relative singular value threshold below which a Gram matrix is treated as rank-deficient.
_RANK_TOLERANCE = 1e-11


def fit_seasonal_curve(fact_df: DataFrame, min_months: int = 10) -> DataFrame:
    """Return the intercept, both amplitudes and RMSE for each location with enough calendar months.

    Spark sums the pairwise products, so only 21 values per location are passed to Python. All four
    outputs are null when the fit is underdetermined, for example with only noon readings. The time
    origin affects only the phase, which is not reported.
    """
    terms = {"constant": lit(1.0)}
    for period in (HOURS_PER_YEAR, HOURS_PER_DAY):
        angle = pmod("hour_no", period) * (math.tau / period)
        terms |= {f"sin_{period}": sin(angle), f"cos_{period}": cos(angle)}

    solve_udf = pandas_udf(
        _solve_normal_equations, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    return (
        deduplicate_hours(filter_not_null(fact_df, TEMPERATURE), [TEMPERATURE])
        .withColumns(terms)
        .groupBy("location_id")
        .agg(
            count("*").alias("hour_count"),
            expr("bit_count(bit_or(shiftleft(1, month(observation_date))))").alias(
                "months"
            ),
            sum_pairwise_products([*terms, TEMPERATURE]).alias("products"),
        )
        .where(col("months") >= min_months)
        .withColumn("fit", solve_udf("products"))
        .select("location_id", "hour_count", "fit.*")
    )


def _solve_normal_equations(products: pd.Series) -> pd.DataFrame:
    """Solve the normal equations of a batch of locations at once."""
    sums = to_gram_matrices(np.stack(products), _NUM_TERMS + 1)
    gram = sums[:, :-1, :-1]
    moments = sums[:, :-1, -1]
    sum_squares = sums[:, -1, -1]

    is_full_rank = (
        np.linalg.matrix_rank(gram, tol=gram[:, 0, 0] * _RANK_TOLERANCE) == _NUM_TERMS
    )
    coefficients = np.full_like(moments, np.nan)
    coefficients[is_full_rank] = np.linalg.solve(
        gram[is_full_rank], moments[is_full_rank, :, None]
    )[..., 0]
    residual_sum_squares = np.maximum(
        sum_squares - (coefficients * moments).sum(axis=1), 0
    )

    intercept, year_sin, year_cos, day_sin, day_cos = coefficients.T
    rmse = np.sqrt(residual_sum_squares / gram[:, 0, 0])
    results = (
        intercept,
        np.hypot(year_sin, year_cos),
        np.hypot(day_sin, day_cos),
        rmse,
    )
    return pd.DataFrame(dict(zip(_FIT_COLUMNS, results, strict=True)))
