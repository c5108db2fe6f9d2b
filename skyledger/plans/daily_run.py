"""The daily pipeline: extract, transform, test."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from skyledger.plans.extract import extract_and_load
from skyledger.plans.retry import RETRY_DELAY_S, with_one_retry
from skyledger.plans.transform import build_models
from skyledger.quality.model_tests import check_models
from skyledger.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """Number of rows written by each stage, and whether the models passed their tests."""

    rows_extracted: int
    rows_per_model: dict[str, int]
    test_results: int
    tests_passed: bool


def run_daily_pipeline(
    warehouse: Warehouse,
    run_times: Sequence[datetime],
    responses: DataFrame | Callable[[], DataFrame],
    retry_delay_s: float = RETRY_DELAY_S,
) -> DailyRunResult:
    """Append the runs to the fact table, rebuild the models and store their test results.

    ``responses`` holds the provider's responses, or is a callable that fetches them as the first
    stage. A stage that raises is retried once. Every stage is idempotent, so an interrupted run can
    be resumed by calling this again. Test failures are reported but do not fail the pipeline.
    """
    run_stage = partial(with_one_retry, delay_s=retry_delay_s)
    responses_df = run_stage("fetch", responses) if callable(responses) else responses
    extract_result = run_stage(
        "extract", lambda: extract_and_load(warehouse, run_times, responses_df)
    )
    models = run_stage("transform", lambda: build_models(warehouse, warehouse))
    test_result = run_stage("test", lambda: check_models(warehouse))

    rows_per_model = {model.name: model.rows for model in models}
    result = DailyRunResult(
        extract_result.rows_loaded,
        rows_per_model,
        test_result.tests,
        test_result.passed,
    )
    log.info("%s", result)
    return result
