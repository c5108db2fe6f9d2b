"""Single-pass least squares: Spark aggregates the normal equations and NumPy solves them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull


def sum_pairwise_products(columns: Sequence[str]) -> Column:
    """Aggregate the sum of products of every pair of columns into an array."""
    pairs = combinations_with_replacement(columns, 2)
    return array(*(zeroifnull(F.sum(col(a) * col(b))) for a, b in pairs))


def to_gram_matrices(sums: np.ndarray, num_columns: int) -> np.ndarray:
    """Unpack each row of :func:`sum_pairwise_products` output into a symmetric Gram matrix."""
    matrices = np.zeros((len(sums), num_columns, num_columns))
    row_idx, col_idx = np.triu_indices(num_columns)
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = sums
    return matrices


@dataclass(frozen=True)
class LinearModel:
    """Linear model with one weight per feature. Predicts with column expressions, without a UDF."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "LinearModel":
        """Fit a ridge regression with a penalty of 1, so even empty input yields a model."""
        sums = train_df.agg(sum_pairwise_products([*feature_cols, label_col])).first()
        (gram,) = to_gram_matrices(np.array(sums), len(feature_cols) + 1)
        weights = np.linalg.solve(
            gram[:-1, :-1] + np.eye(len(feature_cols)), gram[:-1, -1]
        )
        return cls(dict(zip(feature_cols, weights.tolist(), strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(folder).first().asDict())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights to a new directory as a single-row Parquet table."""
        weights = (lit(weight).alias(name) for name, weight in self.weights.items())
        spark.range(1, numPartitions=1).select(*weights).write.parquet(folder)

    def prediction(self) -> Column:
        """Return the prediction as a weighted sum of the feature columns."""
        return sum(col(name) * weight for name, weight in self.weights.items())
