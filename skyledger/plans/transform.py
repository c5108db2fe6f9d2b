"""Definitions of the three models and the job that rebuilds them."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from skyledger.functions.clock import date_of
from skyledger.schemas import FACT_COLUMNS, MEASURES, PRECIPITATION
from skyledger.warehouse import Environments, Warehouse
from skyledger.warehouse.names import (
    DAILY,
    FACT,
    LOCATIONS,
    PRODUCTION_BASE,
    STAGING_BASE,
)

log = logging.getLogger(__name__)


def daily_measures() -> list[Column]:
    """Return the daily aggregate expressions.

    Precipitation is summed. All other measures, including wind direction, use an arithmetic mean.
    """
    return [
        (
            F.sum(measure).alias(f"total_{measure}")
            if measure == PRECIPITATION
            else avg(measure).alias(f"avg_{measure}")
        )
        for measure in MEASURES
    ]


def aggregate_daily(fact: DataFrame) -> DataFrame:
    """Aggregate by location and date, including duplicate rows and rows with null keys."""
    observation_date = date_of("validdate").alias("observation_date")
    return fact.groupBy("location_id", observation_date).agg(*daily_measures())


def with_place_names(daily_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join ``city`` and ``country``, placing them after ``location_id``.

    Duplicate ids in ``locations`` fan out to one row per match.
    """
    names_df = locations.select("location_id", "city", "country")
    other_columns = [column for column in daily_df.columns if column != "location_id"]
    return daily_df.join(names_df, "location_id", "left").select(
        *names_df.columns, *other_columns
    )


def daily_weather(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the daily model, aggregating first so the join input is one row per location-day."""
    return with_place_names(aggregate_daily(fact), locations)


@dataclass(frozen=True)
class Model:
    """A table fully rebuilt from the source schema and the upstream models listed in ``needs``."""

    name: str
    query: Callable[[Warehouse, Warehouse], DataFrame]
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class ModelResult:
    """The result of a model build. ``status`` is built, failed or skipped."""

    name: str
    status: str
    rows: int = 0
    error: Exception | None = None


class TransformError(RuntimeError):
    """Raised when any model fails to build. ``results`` holds the result of every model."""

    def __init__(self, results: Sequence[ModelResult]):
        super().__init__(
            ", ".join(f"{result.name} {result.status}" for result in results)
        )
        self.results = results


def _build_base(source: Warehouse, _target: Warehouse) -> DataFrame:
    return source.read(FACT).select(*FACT_COLUMNS)


def _build_daily(source: Warehouse, target: Warehouse) -> DataFrame:
    return daily_weather(target.read(STAGING_BASE), source.read(LOCATIONS))


# Listed in dependency order.
MODELS = (
    Model(STAGING_BASE, _build_base),
    Model(PRODUCTION_BASE, _build_base),
    Model(DAILY, _build_daily, needs=(STAGING_BASE,)),
)


def build_models(
    source: Warehouse, target: Warehouse, models: Sequence[Model] = MODELS
) -> list[ModelResult]:
    """Build each model and overwrite its table in ``target``.

    If a model fails, its existing table is preserved and its downstream models are skipped. The
    remaining models are still built, and :class:`TransformError` is raised at the end.
    """
    results: dict[str, ModelResult] = {}
    for model in models:
        if any(results[dep].status != "built" for dep in model.needs if dep in results):
            results[model.name] = ModelResult(model.name, "skipped")
        else:
            results[model.name] = _build(model, source, target)
        log.info("%s", results[model.name])
    if errors := [result.error for result in results.values() if result.error]:
        raise TransformError(list(results.values())) from errors[0]
    return list(results.values())


def transform(
    environments: Environments,
    target: str = "staging",
    source: str = "staging",
    only: Collection[str] | None = None,
) -> list[ModelResult]:
    """Rebuild all models, or those named in ``only``, in the ``target`` environment.

    ``target`` only controls where models are written. Source tables are read from ``source``,
    which defaults to staging regardless of the target.
    """
    if unknown := set(only or ()) - {model.name for model in MODELS}:
        raise ValueError(f"there are no models named {sorted(unknown)}")
    models = [model for model in MODELS if only is None or model.name in only]
    target_warehouse = environments.open(target)
    return build_models(environments.open(source), target_warehouse, models)


def _build(model: Model, source: Warehouse, target: Warehouse) -> ModelResult:
    try:
        write_result = target.replace(model.name, model.query(source, target))
    except Exception as error:
        return ModelResult(model.name, "failed", error=error)
    return ModelResult(model.name, "built", write_result.rows)
