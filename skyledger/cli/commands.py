"""Subcommand handlers. Checks return 1 on failure."""

import inspect
import os
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import utc_now
from skyledger.plans import (
    adoption,
    evolution,
    handover,
    landing,
    locations,
    maintenance,
)
from skyledger.plans import transform as models
from skyledger.plans.daily_run import run_daily_pipeline
from skyledger.plans.export import export_documents
from skyledger.plans.extract import extract_and_load
from skyledger.plans.fetch import land_responses
from skyledger.plans.refresh import refresh_daily
from skyledger.plans.setup import create_warehouse, extend_calendar
from skyledger.quality.freshness import Source, source_freshness
from skyledger.quality.model_tests import NOT_NULL_TESTS, TEST_RESULTS, check_models
from skyledger.schemas import API_RESPONSES, JSON_MESSAGES
from skyledger.sources.provider import Provider
from skyledger.sources.runs import recorded_run_times
from skyledger.sources.seed import read_seed_files
from skyledger.streaming import ingest, monitors
from skyledger.streaming.feed import Feed
from skyledger.warehouse import Environments, FactTable, Warehouse
from skyledger.warehouse.names import FACT, STORES
from skyledger.warehouse.storage import find_orphaned_folders

STREAMS = {
    "fact": ingest.ingest_fact,
    "daily-weather": ingest.follow_daily_weather,
    "latest-conditions": ingest.follow_latest_conditions,
    "rain-alerts": monitors.follow_rain_alerts,
    "frost-episodes": monitors.follow_frost_episodes,
    "fetch-health": monitors.follow_fetch_health,
}

QUERY_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "analytics",
    "spatial",
    "streaming",
    "learning",
)


def seed(schemas: Environments, options: Namespace) -> None:
    """Overwrite the stores table with records from CSV seed files."""
    lines = read_seed_files(schemas.spark, options.path)
    locations.load_store_seed(schemas.open(options.target), lines)


def setup(schemas: Environments, options: Namespace) -> None:
    """Create the fact and dimension tables, with a location for each seeded store."""
    warehouse = schemas.open(options.target)
    create_warehouse(warehouse, warehouse.read(STORES), year=options.year)


def sync_locations(schemas: Environments, options: Namespace) -> None:
    """Upsert the seeded stores into the location dimension."""
    warehouse = schemas.open(options.target)
    locations.upsert_locations(warehouse, warehouse.read(STORES))


def sync_calendar(schemas: Environments, options: Namespace) -> None:
    """Extend the calendar dimension to cover every year in the fact table."""
    extend_calendar(schemas.open(options.target))


def extract(schemas: Environments, options: Namespace) -> None:
    """Fetch every location's last 24 hours and append them to the fact table."""
    warehouse = schemas.open(options.target)
    run_times, load_responses = _resolve_runs_and_response_loader(warehouse, options)
    extract_and_load(warehouse, run_times, load_responses())


def daily(schemas: Environments, options: Namespace) -> None:
    """Extract, rebuild the models and test them."""
    warehouse = schemas.open(options.target)
    run_daily_pipeline(
        warehouse,
        *_resolve_runs_and_response_loader(warehouse, options),
        options.retry_delay,
    )


def points(schemas: Environments, options: Namespace) -> None:
    """Fetch weather for fixed coordinates into a folder of JSON records, then load it."""
    handover.load_live_points(
        schemas.open(options.target),
        _provider(options),
        options.at,
        options.run_time or utc_now(),
        options.folder,
        options.table,
        options.retry_delay,
    )


def load_records(schemas: Environments, options: Namespace) -> None:
    """Load a folder of JSON records without fetching again."""
    handover.load_records(schemas.open(options.target), options.folder, options.table)


def load_messages(schemas: Environments, options: Namespace) -> None:
    """Load JSON messages into a typed table and quarantine malformed ones."""
    messages = schemas.spark.read.schema(JSON_MESSAGES).parquet(options.path)
    handover.load_messages(schemas.open(options.target), messages, options.load_id)


def evolve(schemas: Environments, options: Namespace) -> None:
    """Load JSON messages with schema evolution, adding columns and widening types as needed."""
    messages = schemas.spark.read.schema(JSON_MESSAGES).parquet(options.path)
    evolution.load_with_schema_evolution(
        schemas.open(options.target), messages, options.retry_delay
    )


def adopt(schemas: Environments, options: Namespace) -> None:
    """Migrate a fact table created by another program."""
    adoption.migrate_fact(schemas.open(options.target))


def restore_ids(schemas: Environments, options: Namespace) -> None:
    """Backfill missing location ids in the fact table from each row's coordinates."""
    adoption.restore_location_ids(schemas.open(options.target))


def append(schemas: Environments, options: Namespace) -> None:
    """Append landed rows to the fact table and quarantine invalid ones."""
    landed = schemas.spark.read.parquet(options.path)
    landing.validated_append(schemas.open(options.target), landed, options.load_id)


def refresh(schemas: Environments, options: Namespace) -> None:
    """Append landed rows and refresh the affected dates in the stored daily table."""
    landed = schemas.spark.read.parquet(options.path)
    refresh_daily(schemas.open(options.target), landed, options.load_id)


def merge(schemas: Environments, options: Namespace) -> None:
    """Upsert landed rows into the fact table, replacing matching hours."""
    landing.upsert_fact(
        schemas.open(options.target), schemas.spark.read.parquet(options.path)
    )


def transform(schemas: Environments, options: Namespace) -> None:
    """Rebuild the models in the target schema."""
    models.transform(schemas, options.target, options.source, options.only)


def test(schemas: Environments, options: Namespace) -> int:
    """Run the not-null tests on the stored models."""
    warehouse = schemas.open(options.target)
    tests = {
        model: columns for model, *columns in options.not_null or ()
    } or NOT_NULL_TESTS
    report = check_models(warehouse, tests)
    warehouse.read(TEST_RESULTS).show(report.tests, truncate=False)
    return 0 if report.passed else 1


def freshness(schemas: Environments, options: Namespace) -> int:
    """Check the age of the latest hour in the fact table."""
    fact = schemas.open(options.target).read(FACT)
    source = Source(options.target, fact, options.warn_after, options.error_after)
    result = source_freshness([source], options.at or utc_now()).first()
    print(*result, sep="\t")
    return 1 if result.status == "error" else 0


def compact(schemas: Environments, options: Namespace) -> None:
    """Rewrite the fact table, deduplicated to one row per location and hour."""
    warehouse = schemas.open(options.target)
    maintenance.compact_fact(warehouse, FactTable(warehouse).read())


def merge_batches(schemas: Environments, options: Namespace) -> None:
    """Compact the small partitions written by streaming micro-batches."""
    warehouse = schemas.open(options.target)
    maintenance.merge_fact_batches(warehouse)
    daily_tables = ingest.get_daily_weather_tables(warehouse)
    rain_tables = monitors.get_rain_alert_tables(warehouse)
    for table in (*daily_tables, *rain_tables, monitors.get_frost_table(warehouse)):
        table.merge_batches()


def archive(schemas: Environments, options: Namespace) -> None:
    """Move old hours from the fact table to the archive."""
    maintenance.archive_old_hours(
        schemas.open(options.target), options.before, options.folder
    )


def promote(schemas: Environments, _options: Namespace) -> None:
    """Copy valid hours from staging to production, skipping those already present."""
    maintenance.promote(schemas.open("staging"), schemas.open("production"))


def export(schemas: Environments, options: Namespace) -> None:
    """Export the fact table as one JSON document per location and day, splitting oversized ones."""
    warehouse = schemas.open(options.target)
    export_documents(warehouse, FactTable(warehouse).read(), options.folder)


def retired(schemas: Environments, options: Namespace) -> None:
    """List orphaned folders that are no longer referenced by any table in the schema."""
    for folder in (
        find_orphaned_folders(schemas.open(options.target))
        .sort("folder")
        .toLocalIterator()
    ):
        print(*folder, sep="\t")


def stream(schemas: Environments, options: Namespace) -> None:
    """Run a streaming job that updates a table as files land."""
    config = Feed(options.path, options.checkpoint, options.interval)
    STREAMS[options.job](schemas.open(options.target), config).awaitTermination()


def query(schemas: Environments, options: Namespace) -> None:
    """Run a report or test-run a job on a snapshot folder."""
    result = discover_snapshot_queries()[options.name](schemas.spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def discover_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"skyledger.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_runs_and_response_loader(
    warehouse: Warehouse, options: Namespace
) -> tuple[list[datetime], Callable[[], DataFrame]]:
    """Return the run times and a loader that replays recorded responses or calls the provider."""
    if options.responses:
        responses = warehouse.spark.read.schema(API_RESPONSES).parquet(
            options.responses
        )
        run_times = (
            [options.run_time] if options.run_time else recorded_run_times(responses)
        )
        return run_times, lambda: responses
    run_time = options.run_time or utc_now()
    return [run_time], partial(land_responses, warehouse, _provider(options), run_time)


def _provider(options: Namespace) -> Provider:
    if not (url := os.environ.get("SKYLEDGER_PROVIDER_URL")):
        raise SystemExit(
            "set SKYLEDGER_PROVIDER_URL to the provider's request template"
        )
    return Provider(
        url,
        os.environ.get("SKYLEDGER_PROVIDER_USER"),
        os.environ.get("SKYLEDGER_PROVIDER_PASSWORD"),
        calls_per_second=options.calls_per_second,
        connections=options.connections,
    )
