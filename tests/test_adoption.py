"""Tests for migrating a legacy fact table and backfilling its missing location IDs."""

import math

import pytest

from skyledger.plans import adoption, landing
from skyledger.schemas import FACT_COLUMNS
from skyledger.warehouse import FactTable, Warehouse
from skyledger.warehouse.names import FACT, LOCATIONS
from tests.support import (
    make_fact_df,
    make_landing_df,
    make_locations_df,
    reading,
    collect_sorted_rows,
    stopped_at,
)

HISTORY = [
    reading(t_2m_c=1.0),
    reading(t_2m_c=1.0),
    reading(None, None, lat=None),
    reading(at=30),
]


def write_plain_fact_table(
    warehouse: Warehouse, columns=FACT_COLUMNS[::-1], rows=HISTORY
) -> None:
    fact_df = (
        make_fact_df(warehouse.spark, rows)
        .select(*columns)
        .toDF(*map(str.upper, columns))
    )
    fact_df.write.saveAsTable(f"{warehouse.schema}.{FACT}")


def test_append_to_legacy_table_raises_error_with_migration_command(spark, warehouse):
    write_plain_fact_table(warehouse)
    landing_df = make_landing_df(spark, [reading(at=1), reading(lat=None)])
    with pytest.raises(ValueError, match="skyledger adopt"):
        landing.validated_append(warehouse, landing_df, "monday")

    for rows_migrated, rows_loaded in ((4, 1), (0, 0)):
        assert adoption.migrate_fact(warehouse) == rows_migrated
        assert (
            landing.validated_append(warehouse, landing_df, "monday").rows_loaded
            == rows_loaded
        )

    expected_df = make_fact_df(spark, [*HISTORY, reading(at=1)])
    assert collect_sorted_rows(FactTable(warehouse).read()) == collect_sorted_rows(
        expected_df
    )
    assert warehouse.read(adoption.LEGACY_FACT).count() == 4


def test_migration_preserves_nan_values(warehouse):
    write_plain_fact_table(warehouse, rows=[reading(t_2m_c=math.nan)])
    adoption.migrate_fact(warehouse)

    assert math.isnan(warehouse.read(FACT).first().t_2m_c)


def test_missing_column_fails_migration_and_leaves_table_unchanged(warehouse):
    write_plain_fact_table(warehouse, FACT_COLUMNS[1:])

    with pytest.raises(ValueError, match="location_id"):
        adoption.migrate_fact(warehouse)
    assert warehouse.tables() == [FACT] and warehouse.read(FACT).count() == 4


@pytest.mark.parametrize("change", [1, 2, 3])
def test_interrupted_migration_does_not_lose_or_duplicate_rows(
    spark, warehouse, change
):
    write_plain_fact_table(warehouse)
    expected = collect_sorted_rows(make_fact_df(spark, HISTORY))

    with stopped_at(Warehouse, "_alter", call=change):
        adoption.migrate_fact(warehouse)
    table_name = FACT if warehouse.exists(FACT) else adoption.LEGACY_FACT
    assert collect_sorted_rows(warehouse.read(table_name), *FACT_COLUMNS) == expected

    assert adoption.migrate_fact(warehouse) == 4
    assert collect_sorted_rows(FactTable(warehouse).read()) == expected


def test_backfills_unambiguous_location_ids_and_resumes_after_crash(spark, warehouse):
    warehouse.append(
        LOCATIONS, make_locations_df(spark, [(50.0, 4.0), *[(51.0, 4.0)] * 2]), "first"
    )
    latitudes = [50.0, 51.0, 52.0, 53.0, None]
    rows_without_ids = [
        reading(None, 24 * day, lat=lat) for day, lat in enumerate(latitudes)
    ]
    rows_with_ids = [reading(9, lat=50.0), reading(7, lat=52.0)]
    FactTable(warehouse).append(
        make_fact_df(spark, [*rows_with_ids, *rows_without_ids, reading(None, None)]),
        "first",
    )

    with stopped_at(Warehouse, "_alter", call=2):
        adoption.restore_location_ids(warehouse)
    resumed_report, rerun_report = (
        adoption.restore_location_ids(warehouse) for _ in range(2)
    )

    assert resumed_report.rows_per_outcome == {
        "restored": 2,
        "ambiguous": 1,
        "unknown": 2,
    }
    assert rerun_report.rows_per_outcome["restored"] == 0
    expected_without_ids = [(None, None), (None, 51), (None, 53)]
    expected_with_ids = [(1, 50), (1, 50), (7, 52), (7, 52), (9, 50)]
    assert (
        collect_sorted_rows(warehouse.read(FACT), "location_id", "lat")
        == expected_without_ids + expected_with_ids
    )
