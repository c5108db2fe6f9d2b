"""Reports on the sources in a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import audit, points
from skyledger.sources.messages import infer_fields
from skyledger.sources.runs import recorded_run_times, build_request_grid
from skyledger.sources.snapshot import read_table, read_tables


def run_window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every location and hour that each recorded run was expected to request."""
    locations, responses = read_tables(spark, data_dir, "location_dim", "api_responses")
    return build_request_grid(locations, recorded_run_times(responses))


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch outcomes and loaded row counts for each recorded run."""
    return audit.run_report(
        *read_tables(spark, data_dir, "location_dim", "api_responses")
    )


def response_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable lines, and rejected lines by reason, in each run's successful responses."""
    return audit.line_report(read_table(spark, data_dir, "api_responses"))


def failing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations whose latest API call failed, with their last successful run time."""
    return audit.failing_locations(
        *read_tables(spark, data_dir, "location_dim", "api_responses")
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON messages' fields and types, and when each field was first and last seen."""
    return infer_fields(read_table(spark, data_dir, "json_messages"))


def union_load_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of both load paths into one table."""
    return points.union_load_paths(
        *read_tables(spark, data_dir, "weather_fact", "point_fetches")
    )
