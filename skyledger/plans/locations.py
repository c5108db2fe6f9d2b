"""Load the store list and keep the location dimension in sync with it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.dimensions import PLACE_KEY, with_place_key
from skyledger.operators.joins import lookup_join
from skyledger.operators.rows import get_max_key, null_columns, with_surrogate_key
from skyledger.schemas import LOCATION_DIM, STORES
from skyledger.scratch import materialize
from skyledger.sources.seed import parse_seed
from skyledger.warehouse import LOAD_ID, Warehouse, names, new_load_id

log = logging.getLogger(__name__)

REJECTED_SEED_LINES = "stores_rejected_lines"
QUARANTINED_STORES = "stores_set_aside"


@dataclass(frozen=True)
class SeedLoadResult:
    """Result of :func:`load_store_seed`."""

    rows_loaded: int
    lines_rejected: int


def load_store_seed(warehouse: Warehouse, lines: DataFrame) -> SeedLoadResult:
    """Overwrite the ``stores`` table from CSV ``lines`` and quarantine the rejected lines."""
    parsed_df = parse_seed(lines)
    is_valid = col("reject_reason").isNull()
    quarantine_result = warehouse.replace(
        REJECTED_SEED_LINES, parsed_df.filter(~is_valid).drop("store")
    )
    write_result = warehouse.replace(
        names.STORES, parsed_df.filter(is_valid).select("store.*")
    )
    result = SeedLoadResult(write_result.rows, quarantine_result.rows)
    log.info("%s", result)
    return result


def insert_locations(
    warehouse: Warehouse, stores: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append every store with a surrogate key above the current maximum; return the new rows."""
    load_id = load_id or new_load_id()
    max_id = get_max_key(warehouse.read(names.LOCATIONS), "location_id")
    keyed_df = with_surrogate_key(
        stores.select(STORES.names), "location_id", above=max_id
    )
    log.info(
        "inserted %d locations", warehouse.append(names.LOCATIONS, keyed_df, load_id)
    )
    return warehouse.read(names.LOCATIONS, [load_id])


def upsert_locations(warehouse: Warehouse, stores: DataFrame) -> DataFrame:
    """Update the coordinates of existing locations from ``stores`` and insert new locations.

    The natural key is city, address and country, ignoring case and surrounding spaces. Stores that
    share a key are deduplicated to the one with the lowest coordinates. Stores with missing fields
    or invalid coordinates are quarantined. Existing IDs never change. Returns the full dimension
    with each row's ``previous_id`` and ``outcome``: kept, updated or inserted.
    """
    reject_reason = coalesce(
        concat(lit("missing "), null_columns(STORES.names)),
        when(~is_valid_coordinate("latitude", "longitude"), "impossible coordinates"),
    )
    warehouse.replace(
        QUARANTINED_STORES,
        stores.filter(reject_reason.isNotNull()).withColumn("problem", reject_reason),
    )
    deduped_stores = materialize(
        with_place_key(stores.filter(reject_reason.isNull()))
        .groupBy(*PLACE_KEY)
        .agg(
            F.min(struct("latitude", "longitude", "city", "address", "country")).alias(
                "shop"
            )
        )
        .select(*PLACE_KEY, "shop.*")
    )

    existing_df = materialize(
        _update_coordinates(
            deduped_stores, with_place_key(warehouse.stored(names.LOCATIONS))
        )
    )
    affected_loads = (
        existing_df.filter(col("outcome") == "updated")
        .select(LOAD_ID)
        .distinct()
        .collect()
    )
    replacement_df = existing_df.filter(
        col(LOAD_ID).isin(*(row[LOAD_ID] for row in affected_loads))
    )
    warehouse.replace_partitions(
        names.LOCATIONS, replacement_df.select(*LOCATION_DIM.names, LOAD_ID), [LOAD_ID]
    )

    new_stores = deduped_stores.join(
        existing_df.select(*PLACE_KEY).distinct(), list(PLACE_KEY), "left_anti"
    )
    inserted_df = insert_locations(warehouse, new_stores).withColumn(
        "outcome", lit("inserted")
    )
    return existing_df.select(
        "location_id", col("location_id").alias("previous_id"), *STORES.names, "outcome"
    ).unionByName(inserted_df, allowMissingColumns=True)


def _update_coordinates(stores: DataFrame, locations: DataFrame) -> DataFrame:
    new_coordinates = stores.select(
        *PLACE_KEY, "latitude", "longitude"
    ).withColumnsRenamed({"latitude": "new_latitude", "longitude": "new_longitude"})
    latitude = coalesce("new_latitude", "latitude")
    longitude = coalesce("new_longitude", "longitude")
    is_unchanged = latitude.eqNullSafe(col("latitude")) & longitude.eqNullSafe(
        col("longitude")
    )
    return (
        lookup_join(locations, new_coordinates, PLACE_KEY)
        .withColumn("outcome", when(is_unchanged, "kept").otherwise("updated"))
        .withColumns({"latitude": latitude, "longitude": longitude})
        .drop("new_latitude", "new_longitude")
    )
