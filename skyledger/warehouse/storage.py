"""Find orphaned data in a schema's storage location."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from skyledger.warehouse.catalog import Warehouse

# Each write gets its own folder, named with 32 hexadecimal digits, and one subfolder per partition.
_WRITE_FOLDER_PATTERN = r"^(.*/([0-9a-f]{32}(?:/[^/]+=[^/]*)*))/[^/]+$"


def find_orphaned_folders(warehouse: Warehouse) -> DataFrame:
    """Return the folders that no table or partition references, with size and last write time.

    Overwrites and aborted writes leave these folders behind, and nothing here deletes them.
    In-progress writes are also listed, so only delete folders whose ``last_written`` is well in
    the past.
    """
    spark = warehouse.spark
    files_df = spark.read.load(
        warehouse.location, "binaryFile", recursiveFileLookup=True
    )
    folders_df = (
        files_df.filter(col("path").rlike(_WRITE_FOLDER_PATTERN))
        .groupBy(
            regexp_extract("path", _WRITE_FOLDER_PATTERN, 1).alias("folder"),
            _extract_write_folder_name("path"),
        )
        .agg(
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("last_written"),
        )
    )
    table_locations = {
        table: warehouse.location_of(table) for table in warehouse.tables()
    }
    file_path_dfs = (
        warehouse.stored(table).select("_metadata.file_path").distinct()
        for table, location in table_locations.items()
        if location
    )
    referenced_files_df = reduce(
        DataFrame.union, file_path_dfs, files_df.select("path").limit(0)
    )
    # A table's root folder is in use even when it contains no rows.
    root_folder_names = (
        location.rpartition("/")[2] for location in table_locations.values() if location
    )
    return (
        folders_df.filter(~col("name").isin(*root_folder_names))
        .join(
            referenced_files_df.select(_extract_write_folder_name("path")).distinct(),
            "name",
            "left_anti",
        )
        .drop("name")
    )


def _extract_write_folder_name(path_col: str) -> Column:
    return regexp_extract(path_col, _WRITE_FOLDER_PATTERN, 2).alias("name")
