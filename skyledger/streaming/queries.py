"""Run each streaming job on snapshot files in a sandbox and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.scratch import new_scratch_path
from skyledger.sources.snapshot import stream_path
from skyledger.streaming import ingest, monitors
from skyledger.streaming.feed import Feed
from skyledger.warehouse import FactTable, Warehouse, sandbox
from skyledger.warehouse.dated import OBSERVATION_DATE
from skyledger.warehouse.names import LOCATIONS


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table built from valid, deduplicated landing rows."""
    return FactTable(
        _run_to_completion(ingest.ingest_fact, sandbox.staging(spark), data_dir)
    ).read()


def stream_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather aggregated from the latest version of each hourly record."""
    warehouse = sandbox.staging(spark)
    sandbox.register_snapshot_table(warehouse, data_dir, LOCATIONS)
    daily_df = _run_to_completion(
        ingest.follow_daily_weather, warehouse, data_dir
    ).read(ingest.LIVE_DAILY)
    leading_columns = ("location_id", "city", "country", OBSERVATION_DATE)
    return daily_df.select(*leading_columns, *daily_df.drop(*leading_columns).columns)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather conditions for each location."""
    warehouse = _run_to_completion(
        ingest.follow_latest_conditions, sandbox.staging(spark), data_dir
    )
    return warehouse.read(ingest.LATEST_CONDITIONS)


def stream_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-hour windows with heavy precipitation for each location."""
    warehouse = _run_to_completion(
        monitors.follow_rain_alerts, sandbox.staging(spark), data_dir
    )
    return warehouse.read(monitors.RAIN_ALERTS).drop(OBSERVATION_DATE)


def stream_frost_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of continuous frost for each location."""
    warehouse = _run_to_completion(
        monitors.follow_frost_episodes, sandbox.staging(spark), data_dir
    )
    return warehouse.read(monitors.FROST_EPISODES).drop(monitors.END_MONTH)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider failure, throttling and latency metrics per five-minute window."""
    warehouse = sandbox.staging(spark)
    _run_to_completion(
        monitors.follow_fetch_health, warehouse, data_dir, "api_responses"
    )
    return warehouse.read(monitors.FETCH_HEALTH)


def _run_to_completion(
    job: Callable[[Warehouse, Feed], StreamingQuery],
    warehouse: Warehouse,
    data_dir: str,
    source: str = "weather_landing",
) -> Warehouse:
    feed = Feed(
        stream_path(data_dir, source), new_scratch_path(warehouse.spark, "stream")
    )
    job(warehouse, feed).awaitTermination()
    return warehouse
