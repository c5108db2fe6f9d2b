"""Run each load job against a snapshot folder in a sandbox and return its output.

The snapshot is never modified. Use these functions to test a job on real data before scheduling it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from skyledger.operators.dimensions import calendar
from skyledger.operators.rows import plain_name
from skyledger.plans import (
    adoption,
    evolution,
    export,
    extract,
    handover,
    landing,
    locations,
    maintenance,
    refresh,
    setup,
)
from skyledger.plans.daily_run import run_daily_pipeline
from skyledger.plans.transform import build_models, transform
from skyledger.quality.model_tests import TEST_RESULTS, check_models
from skyledger.quality.profiles import column_counts
from skyledger.schemas import DAY_KEY, FACT_COLUMNS, POINT_RECORD, WEATHER_FACT
from skyledger.scratch import new_scratch_path
from skyledger.sources.runs import recorded_run_times
from skyledger.sources.seed import drop_headers
from skyledger.sources.snapshot import read_table, read_tables, table_path
from skyledger.warehouse import LOAD_ID, FactTable, sandbox
from skyledger.warehouse.names import (
    CALENDAR,
    CONDITIONS,
    DAILY,
    FACT,
    LOCATIONS,
    PRODUCTION_BASE,
    STORES,
)

ARCHIVE_CUTOFF = datetime(2025, 1, 5)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse schema and return row, null and value counts for each column."""
    warehouse = sandbox.staging(spark)
    setup.create_warehouse(
        warehouse, *read_tables(spark, data_dir, "stores", "weather_symbols")
    )
    dimensions = {
        table: warehouse.read(table) for table in (LOCATIONS, CONDITIONS, CALENDAR)
    }
    return column_counts({**dimensions, FACT: FactTable(warehouse).read()})


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension, extended to cover every year in the fact table."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, FACT)
    warehouse.replace(CALENDAR, calendar(spark))
    setup.extend_calendar(warehouse)
    return warehouse.read(CALENDAR)


def load_store_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stores table from CSV lines and return it."""
    warehouse = sandbox.staging(spark)
    lines = drop_headers(read_table(spark, data_dir, "store_csv_lines"))
    locations.load_store_seed(warehouse, lines)
    return warehouse.read(STORES)


def insert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every store into the location dimension and return the new rows with their IDs."""
    warehouse = sandbox.staging(spark)
    sandbox.copy_table(warehouse, data_dir, LOCATIONS)
    return locations.insert_locations(warehouse, read_table(spark, data_dir, "stores"))


def location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after upserting the store list."""
    warehouse = sandbox.staging(spark)
    sandbox.copy_table(warehouse, data_dir, LOCATIONS)
    return locations.upsert_locations(warehouse, read_table(spark, data_dir, "stores"))


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded runs and return the rows appended to the fact table."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, LOCATIONS)
    fact = sandbox.copy_fact_single_partition(warehouse, data_dir)
    responses = read_table(spark, data_dir, "api_responses")
    result = extract.extract_and_load(
        warehouse, recorded_run_times(responses), responses
    )
    return fact.read(result.load_ids)


def extract_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON load path and return the point table with normalized column names."""
    warehouse = sandbox.staging(spark)
    fetches = read_table(spark, data_dir, "point_fetches")
    handover.load_point_runs(
        warehouse, fetches, new_scratch_path(spark, "records"), retry_delay_s=0
    )
    points_df = warehouse.read(handover.POINT_TABLE)
    return points_df.select(
        *(points_df[name].alias(plain_name(name)) for name in POINT_RECORD.names)
    )


def load_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all well-formed JSON messages and return their typed readings."""
    warehouse = sandbox.staging(spark)
    handover.load_messages(warehouse, read_table(spark, data_dir, "json_messages"))
    return warehouse.read(handover.MESSAGE_TABLE)


def evolve_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON messages with schema evolution and summarize the table by message and key."""
    warehouse = sandbox.staging(spark)
    messages = read_table(spark, data_dir, "json_messages")
    evolution.load_with_schema_evolution(warehouse, messages, retry_delay_s=0)
    return evolution.field_summary(warehouse)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table and return one JSON document per location and day."""
    warehouse = sandbox.staging(spark)
    export.export_documents(warehouse, read_table(spark, data_dir, FACT))
    return export.merge_document_parts(warehouse.read(export.EXPORT_TABLE))


def transform_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three models and return the daily weather table."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, FACT)
    sandbox.register_snapshot_table(warehouse, data_dir, LOCATIONS)
    build_models(source=warehouse, target=warehouse)
    return warehouse.read(DAILY)


def transform_production_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the production base table with production rows, refresh it from staging and return it."""
    environments = sandbox.create_environments(spark)
    production = environments.open("production")
    sandbox.register_snapshot_table(environments.open("staging"), data_dir, FACT)
    sandbox.register_snapshot_table(
        production, data_dir, "prod_weather_fact", table=PRODUCTION_BASE
    )
    transform(environments, target="production", only=[PRODUCTION_BASE])
    return production.read(PRODUCTION_BASE)


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the result of each not-null test."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, FACT)
    sandbox.register_snapshot_table(warehouse, data_dir, LOCATIONS)
    build_models(source=warehouse, target=warehouse)
    check_models(warehouse)
    return warehouse.read(TEST_RESULTS)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the recorded runs and return the daily weather table."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, LOCATIONS)
    sandbox.copy_fact_single_partition(warehouse, data_dir)
    responses = read_table(spark, data_dir, "api_responses")
    run_daily_pipeline(
        warehouse, recorded_run_times(responses), responses, retry_delay_s=0
    )
    return warehouse.read(DAILY)


def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed row with its outcome: appended to the fact table or quarantined."""
    warehouse = sandbox.staging(spark)
    sandbox.copy_fact_single_partition(warehouse, data_dir)
    landing_df = read_table(spark, data_dir, "weather_landing")
    landing.validated_append(warehouse, landing_df)
    return landing.validate(landing_df)


def migrate_existing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate an unpartitioned fact table, append the landed rows and return the table."""
    warehouse = sandbox.staging(spark)
    legacy_schema = StructType([*WEATHER_FACT[1:], WEATHER_FACT[0]])
    warehouse.declare(FACT, legacy_schema, location=table_path(data_dir, FACT))
    adoption.migrate_fact(warehouse)
    landing.validated_append(
        warehouse, read_table(spark, data_dir, "weather_landing"), "landing"
    )
    return FactTable(warehouse).read()


def restore_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that had no location ID, backfilled from coordinates where possible."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, LOCATIONS)
    sandbox.copy_fact(warehouse, data_dir)
    return adoption.restore_location_ids(warehouse).rows


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after upserting the landed rows."""
    warehouse = sandbox.staging(spark)
    sandbox.copy_fact(warehouse, data_dir)
    result = landing.upsert_fact(
        warehouse, read_table(spark, data_dir, "weather_landing")
    )
    return landing.read_merged_fact(warehouse, result)


def daily_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily table from the landed rows and return it with refreshed dates flagged."""
    warehouse = sandbox.staging(spark)
    sandbox.copy_fact(warehouse, data_dir)
    refresh.build_daily(warehouse)
    landing_df = read_table(spark, data_dir, "weather_landing")
    refreshed_dates = refresh.refresh_daily(warehouse, landing_df, load_id="landing")
    daily_df = warehouse.read(refresh.DAILY_BY_DATE)
    is_refreshed = coalesce(col("observation_date").isin(*refreshed_dates), lit(False))
    return daily_df.select(
        *DAY_KEY, *daily_df.drop(*DAY_KEY).columns, is_refreshed.alias("refreshed")
    )


def fact_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table compacted to one row per location and hour."""
    warehouse = sandbox.staging(spark)
    maintenance.compact_fact(warehouse, read_table(spark, data_dir, FACT))
    return warehouse.read(maintenance.COMPACT_FACT).select(*FACT_COLUMNS, "copies")


def archive_old_hours(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive rows older than ``cutoff`` and summarize the archive and the live fact table."""
    warehouse = sandbox.staging(spark)
    sandbox.copy_fact(warehouse, data_dir)
    maintenance.archive_old_hours(warehouse, cutoff, new_scratch_path(spark, "archive"))
    return maintenance.archive_manifest(warehouse)


def promote_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote missing location-hours from staging and return the production fact table."""
    environments = sandbox.create_environments(spark)
    staging = environments.open("staging")
    production = environments.open("production")
    sandbox.register_snapshot_table(staging, data_dir, FACT)
    fact = sandbox.copy_fact_single_partition(production, data_dir, "prod_weather_fact")
    result = maintenance.promote(staging, production)
    is_promoted = col(LOAD_ID) == result.load_id
    return fact.stored().select(*FACT_COLUMNS, is_promoted.alias("promoted"))
