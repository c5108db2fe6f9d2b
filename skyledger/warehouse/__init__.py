"""Read and write tables in a catalog schema."""

from skyledger.warehouse.batches import VersionedTable
from skyledger.warehouse.catalog import LOAD_ID, Warehouse, Written, new_load_id
from skyledger.warehouse.dated import DatedTable
from skyledger.warehouse.environments import Environments
from skyledger.warehouse.fact import FactTable

__all__ = [
    "LOAD_ID",
    "DatedTable",
    "Environments",
    "FactTable",
    "VersionedTable",
    "Warehouse",
    "Written",
    "new_load_id",
]
