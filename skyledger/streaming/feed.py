"""Streaming source and query configuration for a directory of Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.operators.rows import conform_to_schema
from skyledger.schemas import WEATHER_LANDING


@dataclass(frozen=True)
class Feed:
    """Source path, checkpoint location and trigger settings for a streaming job.

    Each job needs its own ``checkpoint`` directory on shared storage. Without a trigger
    ``interval``, such as ``"1 hour"``, the job processes the available files and then stops. Small
    partitions are compacted after every ``batches_per_merge`` micro-batches.
    """

    path: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 1000
    batches_per_merge: int = 24

    def read(
        self, spark: SparkSession, schema: StructType = WEATHER_LANDING
    ) -> DataFrame:
        """Read the source files as a stream, converting NaN to null."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Copied files can keep old modification times, and Spark skips week-old files by default.
        return conform_to_schema(
            reader.option("maxFileAge", "36500d").parquet(self.path), schema
        )

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        compact: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start a query that passes new or updated rows to ``write_batch`` at least once."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df)
            if compact and (batch_id + 1) % self.batches_per_merge == 0:
                compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
