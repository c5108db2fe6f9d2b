"""Manage external tables in one schema of the Spark catalog.

Writes have two steps: Spark writes to a new directory, then ``ALTER TABLE`` points the table or its
partitions at it. As a result, readers never see a partially written partition, a job that fails
mid-write leaves the table unchanged, and a table can be overwritten from a query that reads it.
Data files are never modified or deleted.
"""

import json
import re
import time
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from skyledger.session import unsorted_writes

# Partition column shared by all tables that are loaded by appending.
LOAD_ID = "load_id"

# An empty table whose partition metadata tracks the schema's loads and unfinished jobs.
LEDGER = "job_ledger"

_LEDGER_KEY_COLUMNS = ("topic", "entry")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Written:
    """The result of a write. Partition names use the ``SHOW PARTITIONS`` format."""

    folder: str
    rows: int
    partitions: frozenset[str]


def new_load_id() -> str:
    """Generate a unique, time-ordered ID of 32 hexadecimal digits."""
    return f"{time.time_ns():016x}{uuid4().hex[-16:]}"


def load_of(partition: str) -> str:
    """Extract the load ID from a partition name."""
    return partition.rpartition(f"{LOAD_ID}=")[2]


def format_partition_name(columns: Sequence[str], values: Sequence[object]) -> str:
    """Build a partition name, such as ``fact_date=2025-01-01/load_id=first``."""
    partition_values = (_NULL_PARTITION if value is None else value for value in values)
    return "/".join(
        f"{column}={value}"
        for column, value in zip(columns, partition_values, strict=True)
    )


def parse_partition_value(partition: str, column: str) -> str | None:
    """Extract a column's string value from a name built by :func:`format_partition_name`."""
    value = dict(part.split("=") for part in partition.split("/"))[column]
    return None if value == _NULL_PARTITION else value


def collect_partition_names(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Collect the partition names of stored rows, bounded by the catalog's partition count."""
    return {
        format_partition_name(columns, row)
        for row in df.select(*columns).distinct().collect()
    }


def in_partitions(columns: Sequence[str], names: Iterable[str]) -> Column:
    """Build a predicate that matches the named partitions and allows partition pruning."""
    partition_values = (
        coalesce(col(c).cast("string"), lit(_NULL_PARTITION)) for c in columns
    )
    return format_string(
        "/".join(f"{column}=%s" for column in columns), *partition_values
    ).isin(*names)


def write_folder_column(partition_by: Sequence[str]) -> Column:
    """Return a column with the name of the directory each row's partition was written to."""
    relative_path = substring_index("_metadata.file_path", "/", -len(partition_by) - 2)
    return substring_index(relative_path, "/", 1)


class Warehouse:
    """A catalog schema, such as ``staging``. Created if missing, at ``location`` if given."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = _validate_identifier(schema)
        location_clause = f"LOCATION {_to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` {location_clause}")

    @cached_property
    def location(self) -> str:
        """Root directory for the schema's tables."""
        return self.spark.catalog.getDatabase(f"`{self.schema}`").locationUri

    def location_of(self, table: str) -> str | None:
        """Return the table's storage location, or None for a view."""
        details = self.spark.sql(
            f"DESCRIBE EXTENDED {self.full_name(table)} AS JSON"
        ).first()[0]
        return json.loads(details).get("location")

    def tables(self) -> list[str]:
        """List the table names in the schema."""
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.schema}`").collect()
        return [table.tableName for table in table_rows if not table.isTemporary]

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the schema."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def stored(self, table: str) -> DataFrame:
        """Read the table, including all partition columns."""
        return self.spark.table(self.full_name(table))

    def read(self, table: str, load_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the table without its load ID column, optionally filtered to ``load_ids``."""
        df = self.stored(table)
        return (
            df if load_ids is None else df.filter(col(LOAD_ID).isin(*load_ids))
        ).drop(LOAD_ID)

    def partitions(self, table: str, **values: str) -> set[str]:
        """Return partition names from the catalog, optionally filtered by partition ``values``."""
        if not self.exists(table):
            return set()
        partition_spec = (
            _to_partition_spec(format_partition_name(values, values.values()))
            if values
            else ""
        )
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.full_name(table)} {partition_spec}"
        )
        return {row[0] for row in partitions_df.collect()}

    def loads(self, table: str) -> set[str]:
        """Return the IDs of the loads that have rows in the table."""
        return set(map(load_of, self.partitions(table)))

    def has_taken(self, table: str, load_id: str) -> bool:
        """Return whether a load was ingested, even if its rows were later replaced or moved."""
        return bool(
            self.partitions(table, load_id=load_id)
            or self.partitions(LEDGER, topic=f"loaded-{table}", entry=load_id)
        )

    def notes(self, topic: str) -> list[str]:
        """Return the sorted ledger entries for a topic."""
        return sorted(
            name.rpartition("=")[2] for name in self.partitions(LEDGER, topic=topic)
        )

    def note(self, topic: str, *entries: str) -> None:
        """Add ledger entries in a single metadata operation, without running a Spark job."""
        self.declare(
            LEDGER,
            StructType.fromDDL("rows long, topic string, entry string"),
            _LEDGER_KEY_COLUMNS,
        )
        names = (
            format_partition_name(_LEDGER_KEY_COLUMNS, (topic, entry))
            for entry in entries
        )
        self._add_partitions(LEDGER, names, f"{self.location}/{LEDGER}")

    def strike(self, topic: str, *entries: str) -> None:
        """Remove entries from the ledger."""
        self.drop_partitions(
            LEDGER,
            [
                format_partition_name(_LEDGER_KEY_COLUMNS, (topic, entry))
                for entry in entries
            ],
        )

    def declare(
        self,
        table: str,
        columns: StructType,
        partition_by: Sequence[str] = (),
        *,
        location: str | None = None,
    ) -> None:
        """Create the table if missing, either empty or backed by the files at ``location``."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({columns.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} "
            f"LOCATION {_to_sql_literal(location or f'{self.location}/{table}')}"
        )

    def publish(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def rename(self, table: str, new_name: str) -> None:
        """Rename a table within the schema."""
        self._alter(table, f"RENAME TO {self.full_name(new_name)}")

    def add_columns(self, table: str, columns: StructType) -> None:
        """Add columns without rewriting files. The new columns are null for existing rows."""
        if columns:
            self._alter(table, f"ADD COLUMNS ({columns.toNullable().toDDL()})")

    def replace(
        self, table: str, df: DataFrame, *, under: str | None = None
    ) -> Written:
        """Overwrite an unpartitioned table with ``df``. ``under`` overrides the base directory."""
        write_result = self._write(table, df, (), under)
        if self.exists(table):
            self._require_external(table)
            if self.stored(table).dtypes == df.dtypes:
                self._alter(
                    table, f"SET LOCATION {_to_sql_literal(write_result.folder)}"
                )
                return write_result
            self.spark.sql(f"DROP TABLE {self.full_name(table)}")
        self.declare(table, df.schema, location=write_result.folder)
        return write_result

    def append(
        self, table: str, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()
    ) -> int:
        """Append ``df`` by column name, creating the table if missing, and return the row count.

        The write is skipped if the load was already ingested (see :meth:`has_taken`), so a failed
        job is safe to retry even if other jobs have since modified its rows.

        A load often targets a single partition, so each task writes its rows unsorted and sorts
        the remainder only once it encounters a second partition.
        """
        if self.has_taken(table, _validate_identifier(load_id)):
            return 0
        load_df = df.withColumn(LOAD_ID, lit(load_id))
        with unsorted_writes(df.sparkSession, open_files=2):
            return self.add_loads(table, load_df, partition_by).rows

    def add_loads(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Written:
        """Atomically append the loads identified by the ``load_id`` column. They must be new."""
        df = self._matched(table, df)
        partition_columns = (*partition_by, LOAD_ID)
        write_result = self._write(table, df, partition_columns)
        self.declare(table, df.schema, partition_columns)
        self._add_partitions(table, write_result.partitions, write_result.folder)
        return write_result

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        replacing: Iterable[str] = (),
        under: str | None = None,
    ) -> Written:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        New partitions are added first, then existing ones are repointed in descending name order.
        Finally, partitions in ``replacing`` that received no rows are dropped. Each partition is
        updated atomically, so after a failure it holds either all old or all new data.
        """
        df = self._matched(table, df)
        write_result = self._write(table, df, partition_by, under)
        self.declare(table, df.schema, partition_by, location=under)
        self._require_external(table)
        existing_partitions = self.partitions(table)
        self._add_partitions(
            table, write_result.partitions - existing_partitions, write_result.folder
        )
        for name in sorted(write_result.partitions & existing_partitions, reverse=True):
            self._alter(
                table,
                f"{_to_partition_spec(name)} SET LOCATION {_to_sql_literal(f'{write_result.folder}/{name}')}",
            )
        stale_partitions = (
            existing_partitions.intersection(replacing) - write_result.partitions
        )
        if stale_partitions and LOAD_ID in partition_by:
            self.note(f"loaded-{table}", *set(map(load_of, stale_partitions)))
        self.drop_partitions(table, stale_partitions)
        return write_result

    def drop_partitions(self, table: str, names: Collection[str]) -> None:
        """Drop partitions from an external table in ascending name order, keeping their files."""
        if names:
            self._require_external(table)
            self._alter(
                table,
                "DROP IF EXISTS " + ", ".join(map(_to_partition_spec, sorted(names))),
            )

    def full_name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"`{self.schema}`.`{_validate_identifier(table)}`"

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        under: str | None = None,
    ) -> Written:
        output_dir = f"{under or f'{self.location}/{_validate_identifier(table)}'}/{new_load_id()}"
        observation = Observation()
        metric_exprs = [count("*").alias("rows")]
        if partition_by:
            metric_exprs.append(collect_set(struct(*partition_by)).alias("partitions"))
        df.observe(observation, *metric_exprs).write.partitionBy(*partition_by).parquet(
            output_dir
        )
        metrics = observation.get
        names = (
            format_partition_name(partition_by, values)
            for values in metrics.get("partitions", ())
        )
        return Written(output_dir, metrics["rows"], frozenset(names))

    def _add_partitions(self, table: str, names: Iterable[str], base_dir: str) -> None:
        specs = [
            f"{_to_partition_spec(name)} LOCATION {_to_sql_literal(f'{base_dir}/{name}')}"
            for name in names
        ]
        if specs:
            self._alter(table, "ADD IF NOT EXISTS " + " ".join(specs))

    def _matched(self, table: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema; raise ``ValueError`` on missing or extra columns."""
        if not self.exists(table):
            return df
        table_schema = self.stored(table).schema
        if sorted(map(str.lower, table_schema.names)) != sorted(
            map(str.lower, df.columns)
        ):
            raise ValueError(
                f"{table} has the columns {table_schema.names}, not {df.columns}"
            )
        return df.to(table_schema)

    def _require_external(self, table: str) -> None:
        if self.spark.catalog.getTable(self.full_name(table)).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; replacing it could delete data"
            )

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.full_name(table)} {clause}")


def _validate_identifier(name: str) -> str:
    """Reject names that would need escaping in SQL or in a path."""
    if not re.fullmatch(r"\w[\w.-]*", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_partition_spec(partition: str) -> str:
    pairs = (part.split("=") for part in partition.split("/"))
    assignments = (
        f"{c} = {'null' if v == _NULL_PARTITION else _to_sql_literal(_validate_identifier(v))}"
        for c, v in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
