"""Spark session configuration shared by the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect performance only, not results."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Temporarily enable concurrent output writers to skip the sort before a partitioned write.

    A task that reaches ``open_files`` output partitions falls back to sorting its remaining rows.
    By default, a scan assigns at most 32 files to a task.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
    spark.conf.set(_MAX_WRITERS_KEY, max(open_files, int(previous_limit)))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_KEY, previous_limit)
