"""Per-location tables that are partitioned by date and overwritten one partition at a time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame

from skyledger.warehouse.catalog import Warehouse, Written

OBSERVATION_DATE = "observation_date"


def collect_distinct_dates(
    df: DataFrame, date_column: Column | str = OBSERVATION_DATE
) -> list[date]:
    """Collect sorted distinct dates. The result is bounded by the date range, not the row count."""
    return sorted(
        row[0] for row in df.select(date_column).dropna().distinct().collect()
    )


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by ``observation_date``."""

    warehouse: Warehouse
    table: str

    def replace_dates(self, df: DataFrame, drop_others: bool = False) -> Written:
        """Overwrite the dates present in ``df``, keeping the rest unless ``drop_others`` is set."""
        partitions_to_replace = (
            self.warehouse.partitions(self.table) if drop_others else ()
        )
        return self.warehouse.replace_partitions(
            self.table,
            df.hint("rebalance", OBSERVATION_DATE),
            [OBSERVATION_DATE],
            replacing=partitions_to_replace,
        )
