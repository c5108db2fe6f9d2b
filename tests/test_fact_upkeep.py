"""Tests for jobs that modify the fact table, including recovery from interrupted runs."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from skyledger.plans import landing, maintenance, refresh
from skyledger.warehouse import LOAD_ID, FactTable, Warehouse, sandbox
from skyledger.warehouse.names import FACT, QUARANTINE
from tests.support import (
    make_fact_df,
    hour,
    make_landing_df,
    reading,
    collect_sorted_rows,
    stopped_at,
)

APRIL, MAY = 24 * 30, 24 * 60


def load(warehouse: Warehouse, rows: list[dict], load_id: str = "first") -> None:
    FactTable(warehouse).append(make_fact_df(warehouse.spark, rows), load_id)


def read_temperatures(warehouse: Warehouse, table: str = FACT) -> list[tuple]:
    return collect_sorted_rows(warehouse.read(table), "validdate", "t_2m_c")


def list_matching_files(substring: str, warehouse: Warehouse, table: str) -> set[str]:
    return {path for path in warehouse.stored(table).inputFiles() if substring in path}


def test_append_matches_columns_by_name_and_quarantines_invalid_rows(spark, warehouse):
    landing_df = make_landing_df(
        spark, [reading(None, t_2m_c=math.nan), reading(at=None, lon=None)]
    )
    reordered_df = landing_df.select(
        lit("x").alias("extra"), *map(str.upper, reversed(landing_df.columns))
    )

    result = landing.validated_append(
        warehouse, reordered_df.withColumnRenamed("T_2M_C", "t_2m:C")
    )

    assert (result.rows_loaded, result.rows_rejected) == (1, 1)
    assert read_temperatures(warehouse) == [(hour(0), None)]
    quarantined = collect_sorted_rows(
        warehouse.read(QUARANTINE), "landing_id", "missing_columns"
    )
    assert quarantined == [(2, "validdate,lon")]


def test_invalid_input_leaves_fact_table_unchanged(spark, warehouse):
    load(warehouse, [reading()])

    with pytest.raises(ValueError, match="lacks the columns"):
        landing.validated_append(
            warehouse, make_landing_df(spark, [reading()]).drop("t_2m_c")
        )
    landing.validated_append(warehouse, make_landing_df(spark, [reading(lat=None)]))

    assert warehouse.loads(FACT) == {"first"}


def test_upsert_reports_key_counts_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    load(
        warehouse,
        [reading(t_2m_c=1.0), reading(t_2m_c=2.0), reading(at=24, t_2m_c=3.0)],
    )
    unaffected_files = list_matching_files("2025-03-10", warehouse, FACT)
    landing_rows = [
        reading(t_2m_c=8.0),
        reading(),
        reading(at=1, t_2m_c=9.0),
        reading(None),
    ]

    result = landing.upsert_fact(warehouse, make_landing_df(spark, landing_rows))

    assert (result.keys_inserted, result.keys_updated, result.rows_set_aside) == (
        1,
        1,
        1,
    )
    assert read_temperatures(warehouse) == [
        (hour(0), None),
        (hour(1), 9),
        (hour(24), 3),
    ]
    assert (
        list_matching_files("2025-03-10", warehouse, FACT) == unaffected_files != set()
    )


@pytest.mark.parametrize("change", [2, 3, 4, 5])
def test_interrupted_upsert_preserves_all_hours_and_completes_on_rerun(
    spark, warehouse, change
):
    load(warehouse, [reading(at=offset, t_2m_c=1.0) for offset in (0, 1, APRIL)])
    landing_df = make_landing_df(
        spark, [reading(at=offset, t_2m_c=2.0) for offset in (0, APRIL, None)]
    )

    with stopped_at(Warehouse, "_alter", call=change):
        landing.upsert_fact(warehouse, landing_df)
    assert {ts for ts, _ in read_temperatures(warehouse)} == {
        hour(0),
        hour(1),
        hour(APRIL),
    }
    landing.upsert_fact(warehouse, landing_df)

    assert read_temperatures(warehouse) == [
        (hour(0), 2),
        (hour(1), 1),
        (hour(APRIL), 2),
    ]
    assert warehouse.read(landing.MERGE_QUARANTINE).count() == 1


def test_resumed_refresh_does_not_double_count_or_rewrite_other_partitions(
    spark, warehouse
):
    load(warehouse, [reading(at=offset, precip_1h_mm=1.0) for offset in (0, 24, None)])
    refresh.build_daily(warehouse)
    unaffected_files = list_matching_files(
        "2025-03-10", warehouse, refresh.DAILY_BY_DATE
    )
    landing_df = make_landing_df(spark, [reading(at=5, precip_1h_mm=2.0)])

    with stopped_at(Warehouse, "replace_partitions"):
        refresh.refresh_daily(warehouse, landing_df, "delivery")
    assert refresh.refresh_daily(warehouse, landing_df, "delivery") == [
        date(2025, 3, 9)
    ]

    daily_totals = collect_sorted_rows(
        warehouse.read(refresh.DAILY_BY_DATE), "observation_date", "total_precip_1h_mm"
    )
    assert daily_totals == [(None, 1), (date(2025, 3, 9), 3), (date(2025, 3, 10), 1)]
    assert (
        list_matching_files("2025-03-10", warehouse, refresh.DAILY_BY_DATE)
        == unaffected_files
        != set()
    )


def test_batch_is_not_reloaded_after_upsert_replaces_its_rows(spark, warehouse):
    landing_df = make_landing_df(spark, [reading(precip_1h_mm=2.0)])
    refresh.refresh_daily(warehouse, landing_df, "delivery")
    landing.upsert_fact(warehouse, landing_df)

    refresh.refresh_daily(warehouse, landing_df, "delivery")

    assert collect_sorted_rows(
        warehouse.read(refresh.DAILY_BY_DATE), "total_precip_1h_mm"
    ) == [(2,)]


def test_compaction_reports_row_counts_and_keeps_previous_table_if_interrupted(
    spark, warehouse
):
    rows = [reading(t_2m_c=1.0), reading(t_2m_c=2.0), reading(at=24), reading(None)]

    result = maintenance.compact_fact(warehouse, make_fact_df(spark, rows))
    with stopped_at(Warehouse, "_alter", call=2):
        maintenance.compact_fact(warehouse, make_fact_df(spark, rows[:1]))

    assert result == maintenance.CompactionResult(hours_written=2, rows_set_aside=1)
    assert read_temperatures(warehouse, maintenance.COMPACT_FACT) == [
        (hour(0), 2),
        (hour(24), None),
    ]
    maintenance.compact_fact(warehouse, make_fact_df(spark, rows[:1]))
    assert read_temperatures(warehouse, maintenance.COMPACT_FACT) == [(hour(0), 1)]


@pytest.mark.parametrize(
    ("change", "second_cutoff"), [(2, APRIL), (3, 1), (4, MAY), (5, MAY)]
)
def test_interrupted_archive_does_not_lose_or_duplicate_rows(
    warehouse, change, second_cutoff
):
    hour_offsets = [0, 0, 1, APRIL - 1, APRIL, MAY]
    load(warehouse, [reading(at=offset) for offset in [*hour_offsets, None]])

    with stopped_at(Warehouse, "_alter", call=change):
        maintenance.archive_old_hours(warehouse, hour(APRIL))
    maintenance.archive_old_hours(warehouse, hour(second_cutoff))

    archived_rows = [
        (hour(offset), None) for offset in hour_offsets if offset < second_cutoff
    ]
    retained_rows = [
        (None, None),
        *((hour(offset), None) for offset in hour_offsets if offset >= second_cutoff),
    ]
    assert read_temperatures(warehouse, maintenance.ARCHIVE) == archived_rows
    assert read_temperatures(warehouse) == retained_rows


def test_upsert_completes_interrupted_archive_first(spark, warehouse, tmp_path):
    load(warehouse, [reading(at=offset, t_2m_c=1.0) for offset in (0, 1, 5)])
    with stopped_at(FactTable, "rewrite"):
        maintenance.archive_old_hours(warehouse, hour(3), str(tmp_path))

    landing.upsert_fact(warehouse, make_landing_df(spark, [reading(at=5, t_2m_c=2.0)]))
    maintenance.archive_old_hours(warehouse, hour(3), str(tmp_path))

    assert read_temperatures(warehouse, maintenance.ARCHIVE) == [
        (hour(0), 1),
        (hour(1), 1),
    ]
    assert read_temperatures(warehouse) == [(hour(5), 2)]
    assert len(list_matching_files(str(tmp_path), warehouse, maintenance.ARCHIVE)) == 1


def test_archive_rerun_moves_only_late_arriving_rows(warehouse):
    load(warehouse, [reading(), reading(at=5)])
    assert [maintenance.archive_old_hours(warehouse, hour(3)) for _ in range(2)] == [
        1,
        0,
    ]

    load(warehouse, [reading()], "backfill")

    assert maintenance.archive_old_hours(warehouse, hour(3)) == 1
    assert read_temperatures(warehouse, maintenance.ARCHIVE) == [(hour(0), None)] * 2


def test_archived_rows_persist_while_load_from_same_write_remains_in_fact(
    spark, warehouse
):
    fact_df = make_fact_df(spark, [reading(1), reading(2, at=5)])
    FactTable(warehouse).append_loads(
        fact_df.withColumn(LOAD_ID, fact_df.location_id.cast("string"))
    )

    assert [maintenance.archive_old_hours(warehouse, hour(3)) for _ in range(2)] == [
        1,
        0,
    ]

    assert read_temperatures(warehouse, maintenance.ARCHIVE) == [(hour(0), None)]
    assert read_temperatures(warehouse) == [(hour(5), None)]


def test_promote_inserts_only_keys_missing_from_production(spark):
    staging, production = map(
        sandbox.create_environments(spark).open, ("staging", "production")
    )
    load(
        staging,
        [reading(at=offset, t_2m_c=5.0) for offset in (0, 1, 1)]
        + [reading(at=2, lat=None)],
    )
    load(production, [reading(t_2m_c=1.0)])

    with stopped_at(Warehouse, "_alter"):
        maintenance.promote(staging, production)
    promoted_counts = [
        maintenance.promote(staging, production).rows_promoted for _ in range(2)
    ]

    assert promoted_counts == [1, 0]
    assert read_temperatures(production) == [(hour(0), 1), (hour(1), 5)]
    assert staging.read(FACT).count() == 4
