"""The staging and production environments that a job can target."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger.warehouse.catalog import Warehouse

TARGETS = ("staging", "production")


@dataclass(frozen=True)
class Environments:
    """The schema name for each target environment and the root directory for new schemas."""

    spark: SparkSession
    staging: str = "staging"
    production: str = "prod"
    root: str | None = None

    def open(self, target: str) -> Warehouse:
        """Open or create the target's schema. Raise ``ValueError`` for an unknown target."""
        if target not in TARGETS:
            raise ValueError(f"the target must be one of {TARGETS}, not {target!r}")
        schema = getattr(self, target)
        return Warehouse(self.spark, schema, self.root and f"{self.root}/{schema}")
