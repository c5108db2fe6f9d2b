"""Tests for warehouse setup, the store seed, and the location and calendar dimensions."""

from datetime import date, timedelta

from skyledger.plans import locations
from skyledger.plans.setup import create_warehouse, extend_calendar
from skyledger.schemas import LOCATION_DIM, STORES
from skyledger.sources.seed import read_seed_files
from skyledger.warehouse import FactTable, names
from tests.support import make_fact_df, sort_rows, reading, collect_sorted_rows, table

STORE_ROW = ("Town", "High Street 1", 50.0, 4.0, "Land")


def test_setup_is_idempotent_and_preserves_fact_table(spark, warehouse):
    stores_df = table(spark, STORES, [STORE_ROW, STORE_ROW])
    create_warehouse(warehouse, stores_df)
    FactTable(warehouse).append(make_fact_df(spark, [reading()]), "first")
    before = collect_sorted_rows(warehouse.read(names.LOCATIONS))

    create_warehouse(warehouse, stores_df)

    assert collect_sorted_rows(warehouse.read(names.LOCATIONS)) == before
    assert len({location_id for location_id, *_ in before}) == 2
    expected_counts = {names.CONDITIONS: 27, names.CALENDAR: 365, names.FACT: 1}
    assert {
        name: warehouse.read(name).count() for name in expected_counts
    } == expected_counts


def test_extend_calendar_adds_full_years_and_preserves_ids(spark, warehouse):
    create_warehouse(warehouse, table(spark, STORES, []))
    reading_2024 = reading(at=-24 * 100)
    FactTable(warehouse).append(
        make_fact_df(spark, [reading_2024, reading(), reading(at=None)]), "first"
    )
    before = collect_sorted_rows(warehouse.read(names.CALENDAR))

    assert extend_calendar(warehouse) == extend_calendar(warehouse) == 366 + 365
    create_warehouse(warehouse, table(spark, STORES, []))

    after = collect_sorted_rows(warehouse.read(names.CALENDAR))
    days = [date(2024, 1, 1) + timedelta(n) for n in range(366 + 365)]
    assert after[:365] == before
    assert len({date_id for date_id, *_ in after}) == len(days)
    assert sort_rows(row[1:] for row in after) == [
        (
            d,
            d.year,
            d.month,
            d.day,
            d.isoweekday() % 7,
            d.isocalendar().week,
            d.weekday() >= 5,
        )
        for d in days
    ]


def test_seed_load_overwrites_stores_and_quarantines_malformed_lines(
    spark, warehouse, tmp_path
):
    # Synthetic store lists; the last three lines are deliberately malformed.
    header = "city,address,latitude,longitude,country\n"
    malformed_lines = 'A,B,1,2\nA,"B,1,2,C\nA,B,north,2,C\n'
    (tmp_path / "a.csv").write_text(
        f'﻿{header}"Town, Old","the ""Mill""",1,2,\n\n', "utf-8"
    )
    (tmp_path / "b.csv").write_text(
        f"{header}Town,High Street 1,50,4,Land\r\n{malformed_lines}", "utf-8"
    )

    for _ in range(2):
        result = locations.load_store_seed(
            warehouse, read_seed_files(spark, str(tmp_path))
        )

    assert result == locations.SeedLoadResult(rows_loaded=2, lines_rejected=3)
    assert collect_sorted_rows(warehouse.read(names.STORES)) == [
        STORE_ROW,
        ("Town, Old", 'the "Mill"', 1, 2, None),
    ]
    reasons = collect_sorted_rows(
        warehouse.read(locations.REJECTED_SEED_LINES), "reject_reason"
    )
    assert reasons == [
        ("broken_quotes",),
        ("unreadable_latitude",),
        ("wrong_field_count",),
    ]


def test_insert_locations_assigns_unique_ids_above_current_max(spark, warehouse):
    existing_rows = [(-5, *STORE_ROW), (2**40, *STORE_ROW)]
    warehouse.append(
        names.LOCATIONS, table(spark, LOCATION_DIM, existing_rows), "first"
    )
    stores = [STORE_ROW] * 20 + [(None,) * 5, ("Far", "Away", 999.0, 0.0, "Land")]

    inserted = locations.insert_locations(
        warehouse, table(spark, STORES, stores).repartition(4)
    )

    inserted = collect_sorted_rows(inserted)
    ids = {location_id for location_id, *_ in inserted}
    assert len(ids) == len(stores) and min(ids) > 2**40
    assert sort_rows(row[1:] for row in inserted) == sort_rows(stores)
    assert (
        collect_sorted_rows(warehouse.read(names.LOCATIONS)) == existing_rows + inserted
    )


def test_upsert_locations_updates_existing_inserts_new_and_is_idempotent(
    spark, warehouse
):
    dim_rows = [
        (1, "Town", "High Street 1", 9.0, 9.0, "Land"),
        (1, " TOWN", "high street 1", None, 4.0, "land "),
        (2, "Town", "Quay 2", 1.0, 1.0, "Land"),
        (3, "Town", None, 3.0, 3.0, "Land"),
        (4, "Café", "Row 3", 5.0, 5.0, "Land"),
    ]
    unicode_variant = ("Café", "Row 3", 6.0, 6.0, "Land")
    invalid_rows = [
        ("Town", None, 7.0, 7.0, "Land"),
        ("Town", "Quay 2", -91.0, 0.0, "Land"),
    ]
    duplicate_key_row = ("town ", "High Street 1", 50.0, 4.5, "Land")
    stores = [
        STORE_ROW,
        duplicate_key_row,
        dim_rows[2][1:],
        unicode_variant,
        unicode_variant,
        *invalid_rows,
    ]
    warehouse.append(names.LOCATIONS, table(spark, LOCATION_DIM, dim_rows), "first")

    *existing_rows, inserted_row = collect_sorted_rows(
        locations.upsert_locations(warehouse, table(spark, STORES, stores))
    )

    assert existing_rows == [
        (1, 1, " TOWN", "high street 1", 50.0, 4.0, "land ", "updated"),
        (1, 1, *STORE_ROW, "updated"),
        *((row[0], *row, "kept") for row in dim_rows[2:]),
    ]
    assert inserted_row[0] > 4 and inserted_row[1:] == (
        None,
        *unicode_variant,
        "inserted",
    )
    assert (
        collect_sorted_rows(warehouse.read(locations.QUARANTINED_STORES), *STORES.names)
        == invalid_rows
    )
    stored_rows = collect_sorted_rows(warehouse.read(names.LOCATIONS))
    assert stored_rows == [
        (row[0], *row[2:-1]) for row in [*existing_rows, inserted_row]
    ]

    rerun_df = locations.upsert_locations(warehouse, table(spark, STORES, stores))
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("kept",)}
    assert collect_sorted_rows(warehouse.read(names.LOCATIONS)) == stored_rows
