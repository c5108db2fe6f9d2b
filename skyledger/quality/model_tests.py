"""The not-null tests declared on the models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, lit, struct, when

from skyledger.schemas import REQUIRED_COLUMNS
from skyledger.warehouse import Warehouse
from skyledger.warehouse.names import DAILY, PRODUCTION_BASE, STAGING_BASE

log = logging.getLogger(__name__)

TEST_RESULTS = "model_test_results"

# The daily model has none of these columns, so its three tests report an error until different
# columns are configured for it here.
NOT_NULL_TESTS = {
    STAGING_BASE: REQUIRED_COLUMNS,
    PRODUCTION_BASE: REQUIRED_COLUMNS,
    DAILY: REQUIRED_COLUMNS,
}


@dataclass(frozen=True)
class ModelCheckResult:
    """The result of :func:`check_models`. ``passed`` is true only if every test passed."""

    tests: int
    passed: bool


def count_nulls(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the nulls in ``columns`` in a single scan, keyed by lowercase column name.

    Columns missing from ``df`` are omitted.
    """
    requested_columns = {column.lower() for column in columns}
    count_exprs = [
        count_if(df[name].isNull()).alias(name.lower())
        for name in df.columns
        if name.lower() in requested_columns
    ]
    return df.agg(*count_exprs).first().asDict() if count_exprs else {}


def check_models(
    warehouse: Warehouse, tests: Mapping[str, Sequence[str]] = NOT_NULL_TESTS
) -> ModelCheckResult:
    """Run every test on the stored models and overwrite ``model_test_results``.

    A test passes if the column has no nulls and fails if it has any. It reports an error if the
    column is missing or the model cannot be read.
    """
    results = []
    for model, columns in tests.items():
        null_counts = _count_model_nulls(warehouse, model, columns)
        results += [
            (model.lower(), c.lower(), null_counts.get(c.lower())) for c in columns
        ]

    rows = array(*(struct(*map(lit, result)) for result in results))
    rows = rows.cast("array<struct<model string, column_name string, failures bigint>>")
    failures = col("failures")
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    warehouse.replace(
        TEST_RESULTS,
        warehouse.spark.tvf.inline(rows).select(
            "model", "column_name", status.alias("status"), failures
        ),
    )
    report = ModelCheckResult(
        len(results), all(null_count == 0 for _, _, null_count in results)
    )
    log.info("%s", report)
    return report


def _count_model_nulls(
    warehouse: Warehouse, model: str, columns: Sequence[str]
) -> dict[str, int]:
    try:
        return count_nulls(warehouse.read(model), columns)
    except (PySparkException, Py4JJavaError):
        log.exception("could not test %s", model)
        return {}
