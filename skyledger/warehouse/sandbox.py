"""Temporary schemas for running a job against a snapshot without modifying it."""

from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from skyledger.scratch import new_scratch_path
from skyledger.sources.snapshot import TABLES, read_table, table_path
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.environments import Environments
from skyledger.warehouse.fact import FACT_DATE, FactTable
from skyledger.warehouse.names import FACT

SNAPSHOT_LOAD_ID = "snapshot"


def create_environments(spark: SparkSession) -> Environments:
    """Create isolated staging and production environments in the shared scratch directory."""
    suffix = uuid4().hex[:12]
    return Environments(
        spark,
        f"staging_{suffix}",
        f"prod_{suffix}",
        new_scratch_path(spark, "warehouse"),
    )


def staging(spark: SparkSession) -> Warehouse:
    """Create an empty staging schema."""
    return create_environments(spark).open("staging")


def register_snapshot_table(
    warehouse: Warehouse, data_dir: str, name: str, table: str | None = None
) -> None:
    """Register a snapshot table at its existing location, for jobs that won't append to it."""
    warehouse.declare(table or name, TABLES[name], location=table_path(data_dir, name))


def copy_table(warehouse: Warehouse, data_dir: str, name: str) -> None:
    """Load a snapshot table into the schema."""
    warehouse.append(
        name, read_table(warehouse.spark, data_dir, name), SNAPSHOT_LOAD_ID
    )


def copy_fact(warehouse: Warehouse, data_dir: str, name: str = FACT) -> FactTable:
    """Load one of the snapshot's fact tables as the schema's fact table."""
    fact_table = FactTable(warehouse)
    fact_table.append(read_table(warehouse.spark, data_dir, name), SNAPSHOT_LOAD_ID)
    return fact_table


def copy_fact_single_partition(
    warehouse: Warehouse, data_dir: str, name: str = FACT
) -> FactTable:
    """Like :func:`copy_fact`, but write a single partition, for jobs that never filter by date.

    This avoids a shuffle and a partition directory for every day of history.
    """
    fact_df = read_table(warehouse.spark, data_dir, name)
    null_date_df = fact_df.withColumn(FACT_DATE, lit(None).cast("date"))
    warehouse.append(FACT, null_date_df, SNAPSHOT_LOAD_ID, [FACT_DATE])
    return FactTable(warehouse)
