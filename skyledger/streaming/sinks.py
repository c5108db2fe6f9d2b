"""Idempotent sinks for writing micro-batches to tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode

from skyledger.functions.clock import date_of
from skyledger.operators.joins import lookup_join
from skyledger.schemas import DAY_KEY
from skyledger.scratch import materialize
from skyledger.warehouse import Warehouse
from skyledger.warehouse.batches import Transform, append_batch, merge_batches
from skyledger.warehouse.catalog import load_of
from skyledger.warehouse.dated import OBSERVATION_DATE


def upsert(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``df`` into the table, replacing rows that match on ``keys`` and inserting others."""
    if warehouse.exists(table):
        df = materialize(df)
        unchanged_df = warehouse.read(table).join(df, list(keys), "left_anti")
        df = unchanged_df.unionByName(df)
    warehouse.replace(table, df)


@dataclass(frozen=True)
class HourlyLogBatch:
    """The rows one batch appended to an hourly log, with their count and distinct dates."""

    rows: DataFrame
    count: int
    dates: frozenset[date]


@dataclass(frozen=True)
class HourlyLog:
    """Log of a stream's hourly records. ``fold`` deduplicates to one row per location and hour."""

    warehouse: Warehouse
    table: str
    fold: Transform

    def add(self, batch_df: DataFrame) -> HourlyLogBatch:
        """Append a batch of hourly records without rewriting existing data."""
        write_result = append_batch(
            self.warehouse, self.table, self._dated(batch_df), OBSERVATION_DATE
        )
        appended_df = self.warehouse.read(
            self.table, set(map(load_of, write_result.partitions))
        )
        dates = (
            name.partition("/")[0].removeprefix(f"{OBSERVATION_DATE}=")
            for name in write_result.partitions
        )
        return HourlyLogBatch(
            appended_df, write_result.rows, frozenset(map(date.fromisoformat, dates))
        )

    def days_of(
        self, log_batch: HourlyLogBatch, shifts: Sequence[int] = (0,)
    ) -> DataFrame:
        """Return all hourly records for the batch's location-days, offset by ``shifts`` days."""
        dates = {day + timedelta(shift) for day in log_batch.dates for shift in shifts}
        shifted_date = explode(
            array(*(date_add(OBSERVATION_DATE, shift) for shift in shifts))
        )
        day_keys_df = log_batch.rows.select(
            "location_id", shifted_date.alias(OBSERVATION_DATE)
        ).distinct()
        log_df = self.warehouse.read(self.table).filter(
            col(OBSERVATION_DATE).isin(*dates)
        )
        max_key_count = log_batch.count * len(shifts)
        return self._dated(
            lookup_join(
                log_df,
                day_keys_df,
                DAY_KEY,
                "left_semi",
                table_rows=max_key_count,
                hot_keys=False,
            )
        )

    def merge_batches(self) -> int:
        """Compact to one deduplicated partition per date; return the number of partitions merged."""
        return merge_batches(self.warehouse, self.table, OBSERVATION_DATE, self._dated)

    def _dated(self, hourly_df: DataFrame) -> DataFrame:
        return self.fold(hourly_df.drop(OBSERVATION_DATE)).withColumn(
            OBSERVATION_DATE, date_of("validdate")
        )
