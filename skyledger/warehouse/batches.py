"""Incremental batch appends, compaction and versioned tables.

Each batch is one load that writes only its own rows, with one partition per affected date. Periodic
compaction merges each date's batches into one partition, so that small files and superseded rows
do not accumulate.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.operators.rows import latest_per_key
from skyledger.warehouse.catalog import (
    LOAD_ID,
    Warehouse,
    Written,
    in_partitions,
    load_of,
    new_load_id,
)

Transform = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch-"
_MERGED_SUFFIX = "-merged"
_MERGE_IN_PROGRESS = "merging"


def new_batch_id() -> str:
    """Generate a batch load ID that sorts after those of earlier batches."""
    return _BATCH_PREFIX + new_load_id()


def append_batch(
    warehouse: Warehouse, table: str, df: DataFrame, date_column: str
) -> Written:
    """Append ``df`` atomically as a new batch, partitioned by ``date_column``."""
    batch_df = df.hint("rebalance", date_column).withColumn(
        LOAD_ID, lit(new_batch_id())
    )
    return warehouse.add_loads(table, batch_df, [date_column])


def merge_batches(
    warehouse: Warehouse,
    table: str,
    date_column: str,
    transform: Transform = lambda df: df,
) -> int:
    """Compact dates that have multiple batches and return the number of partitions replaced.

    Rows are passed through ``transform``. The compacted partitions are added before the source
    batches are dropped, so a failure in between leaves duplicates until :func:`finish_compaction`
    runs. This function calls it first to recover from any such failure.
    """
    finish_compaction(warehouse, table)
    source_partitions = [
        name
        for names in _list_batch_partitions(warehouse, table)
        if len(names) > 1
        for name in names
    ]
    if source_partitions:
        df = (
            warehouse.stored(table)
            .filter(in_partitions((date_column, LOAD_ID), source_partitions))
            .drop(LOAD_ID)
        )
        warehouse.note(_MERGE_IN_PROGRESS, table)
        merged_id = max(map(load_of, source_partitions)) + _MERGED_SUFFIX
        warehouse.append(
            table,
            transform(df).hint("rebalance", date_column),
            merged_id,
            [date_column],
        )
        finish_compaction(warehouse, table)
    return len(source_partitions)


def finish_compaction(warehouse: Warehouse, table: str) -> None:
    """If a compaction is pending, drop batches that sort before their date's merged partition."""
    if table not in warehouse.notes(_MERGE_IN_PROGRESS):
        return
    superseded = []
    for names in _list_batch_partitions(warehouse, table):
        latest_merged = max(
            (name for name in names if name.endswith(_MERGED_SUFFIX)), default=""
        )
        superseded += [name for name in names if name < latest_merged]
    warehouse.drop_partitions(table, superseded)
    warehouse.strike(_MERGE_IN_PROGRESS, table)


@dataclass(frozen=True)
class VersionedTable:
    """A view of the latest version of each key, backed by an append-only change table.

    The last entry in ``keys`` is the date column used to partition the change table.
    """

    warehouse: Warehouse
    view: str
    keys: Sequence[str]

    @property
    def table(self) -> str:
        """Name of the backing table that stores all versions."""
        return f"{self.view}_versions"

    def exists(self) -> bool:
        """Return whether the backing table exists."""
        return self.warehouse.exists(self.table)

    def read(self, key_filter: Transform) -> DataFrame:
        """Return the current rows selected by ``key_filter``, which must filter only on keys."""
        versions_df = key_filter(self.warehouse.read(self.table))
        return self._newest(versions_df).drop("version", "is_removed")

    def put(self, updates_df: DataFrame, deletes_df: DataFrame | None = None) -> int:
        """Append new versions and delete markers atomically; return the number of rows written."""
        changes_df = updates_df.withColumn("is_removed", lit(False))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.withColumn("is_removed", lit(True))
            )
        changes_df = changes_df.withColumn("version", lit(new_load_id()))
        write_result = append_batch(
            self.warehouse, self.table, changes_df, self.keys[-1]
        )
        if not self.warehouse.exists(self.view):
            ranked_sql = (
                f"SELECT *, row_number() OVER (PARTITION BY {', '.join(self.keys)}"
                f" ORDER BY version DESC) AS age FROM {self.warehouse.full_name(self.table)}"
            )
            latest_sql = f"SELECT {', '.join(updates_df.columns)} FROM ({ranked_sql}) WHERE age = 1"
            self.warehouse.publish(self.view, f"{latest_sql} AND NOT is_removed")
        return write_result.rows

    def merge_batches(self) -> int:
        """Compact the backing table with :func:`merge_batches`, dropping superseded versions."""
        return merge_batches(self.warehouse, self.table, self.keys[-1], self._newest)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, ["version"]).filter(
            ~col("is_removed")
        )


def _list_batch_partitions(warehouse: Warehouse, table: str) -> list[list[str]]:
    """Return the names of the table's batch partitions, grouped by date."""
    partitions_by_date = defaultdict(list)
    for name in warehouse.partitions(table):
        if load_of(name).startswith(_BATCH_PREFIX):
            partitions_by_date[name.partition("/")[0]].append(name)
    return list(partitions_by_date.values())
