"""The hourly fact table and its partition layout."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.functions.clock import date_of
from skyledger.schemas import FACT_COLUMNS, WEATHER_FACT
from skyledger.session import unsorted_writes
from skyledger.warehouse.catalog import (
    LOAD_ID,
    Warehouse,
    Written,
    in_partitions,
    parse_partition_value,
)
from skyledger.warehouse.names import FACT

FACT_DATE = "fact_date"
PARTITION_COLUMNS = (FACT_DATE, LOAD_ID)


@dataclass(frozen=True)
class FactTable:
    """A table of the ten fact columns, partitioned by the date of ``validdate`` and by load ID.

    Merges and purges rewrite only the affected dates, and reads by date scan only those partitions.
    Filter on ``fact_date`` for partition pruning: a filter on ``validdate`` prunes nothing.
    """

    warehouse: Warehouse
    table: str = FACT

    @property
    def successor(self) -> "FactTable":
        """The intermediate table that a legacy table is migrated into before being replaced."""
        return FactTable(self.warehouse, f"{self.table}_adopted")

    def declare(self) -> None:
        """Create an empty table if missing. Raise ``ValueError`` if the table needs migration."""
        if self.needs_adoption():
            raise ValueError(
                f"another program made {self.table}; run `skyledger adopt` first"
            )
        schema = (
            StructType(list(WEATHER_FACT)).add(FACT_DATE, "date").add(LOAD_ID, "string")
        )
        self.warehouse.declare(self.table, schema, PARTITION_COLUMNS)

    def needs_adoption(self) -> bool:
        """Return whether the table has a different partition layout or an unfinished migration."""
        if self.warehouse.exists(self.table):
            return tuple(self.stored().columns[-2:]) != PARTITION_COLUMNS
        return self.warehouse.exists(self.successor.table)

    def stored(self) -> DataFrame:
        """Read all rows, including the partition columns."""
        return self.warehouse.stored(self.table)

    def read(self, load_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the ten fact columns, optionally filtered to ``load_ids``."""
        return self.warehouse.read(self.table, load_ids).select(*FACT_COLUMNS)

    def on_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates, including the partition columns."""
        return self.stored().filter(col(FACT_DATE).isin(*dates))

    def dates_of(self, load_id: str) -> list[date]:
        """Return the dates on which a load has rows, using catalog metadata."""
        names = self.warehouse.partitions(self.table, load_id=load_id)
        days = (parse_partition_value(name, FACT_DATE) for name in names)
        return sorted(date.fromisoformat(day) for day in days if day)

    def append(self, df: DataFrame, load_id: str, *, grouped: bool = False) -> int:
        """Append the fact columns of ``df`` and return the row count, skipping ingested loads.

        Set ``grouped`` to avoid a shuffle when the rows are already clustered by date.
        """
        self.declare()
        fact_df = _dated(df) if grouped else _rebalance_by_date(df)
        with unsorted_writes(df.sparkSession):
            return self.warehouse.append(self.table, fact_df, load_id, [FACT_DATE])

    def append_loads(self, df: DataFrame) -> int:
        """Like :meth:`append`, but for multiple new loads identified by the ``load_id`` column."""
        self.declare()
        with unsorted_writes(df.sparkSession):
            return self.warehouse.add_loads(
                self.table, _rebalance_by_date(df, LOAD_ID), [FACT_DATE]
            ).rows

    def in_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the named partitions, including the partition columns."""
        return self.stored().filter(in_partitions(PARTITION_COLUMNS, partitions))

    def rewrite(self, partitions: Collection[str], df: DataFrame) -> Written:
        """Overwrite the named partitions with ``df``, which must include the partition columns."""
        return self.retain(partitions, df.hint("rebalance", *PARTITION_COLUMNS))

    def retain(self, partitions: Collection[str], df: DataFrame) -> Written:
        """Like :meth:`rewrite`, but for a ``df`` that is a filtered subset of those partitions.

        The rows are already clustered by partition, so they are written without a shuffle or sort.
        """
        with unsorted_writes(df.sparkSession):
            return self.warehouse.replace_partitions(
                self.table, df, PARTITION_COLUMNS, replacing=partitions
            )


def _dated(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        *FACT_COLUMNS, date_of("validdate").alias(FACT_DATE), *extra_columns
    )


def _rebalance_by_date(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebalance by date so small partitions get one file and large ones are split across tasks."""
    return _dated(df, *extra_columns).hint("rebalance", FACT_DATE, *extra_columns)
