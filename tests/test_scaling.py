"""Tests that jobs over the full fact table minimize shuffles and keep task sizes bounded."""

import math
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, collect_set, count, lit, size, spark_partition_id

from skyledger.operators import hours, joins, layout
from skyledger.plans import export, landing, maintenance
from skyledger.quality import coverage, integrity
from skyledger.schemas import WEATHER_SYMBOLS
from skyledger.scratch import materialize
from skyledger.warehouse import FactTable, sandbox
from tests.support import (
    make_fact_df,
    hour,
    sort_rows,
    make_landing_df,
    make_locations_df,
    get_physical_plan,
    reading,
    recorded_writes,
    collect_sorted_rows,
    get_shuffle_columns,
    table,
)


def test_upsert_does_not_shuffle_unchanged_rows(spark, warehouse):
    fact_table = FactTable(warehouse)
    fact_table.append(
        make_fact_df(spark, [reading(n, t_2m_c=1.0) for n in (1, 2)]), "first"
    )
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")

    with recorded_writes() as written_dfs:
        landing.upsert_fact(warehouse, make_landing_df(spark, [reading(t_2m_c=2.0)]))

    assert not any(
        "t_2m_c" in columns for columns in get_shuffle_columns(written_dfs[-1])
    )
    assert collect_sorted_rows(fact_table.read(), "location_id", "t_2m_c") == [
        (1, 2),
        (2, 1),
    ]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_large_upsert_preserves_unmatched_hours_and_null_keys(
    spark, warehouse, nothing_fits_broadcast
):
    fact_table = FactTable(warehouse)
    keys = [(None, 0), (1, 0), (1, 0), (1, 1), (1, 1), (2, 0)]
    fact_table.append(
        make_fact_df(spark, [reading(*key, t_2m_c=1.0) for key in keys]), "first"
    )

    report = landing.upsert_fact(
        warehouse, make_landing_df(spark, [reading(t_2m_c=2.0), reading(3)])
    )

    assert (report.keys_inserted, report.keys_updated) == (1, 1)
    assert collect_sorted_rows(
        fact_table.read(), "location_id", "validdate", "t_2m_c"
    ) == [
        (None, hour(0), 1),
        (1, hour(0), 2),
        (1, hour(1), 1),
        (1, hour(1), 1),
        (2, hour(0), 1),
        (3, hour(0), None),
    ]


def test_large_upsert_rewrite_uses_one_scan_and_no_sort_merge_join(
    spark, warehouse, nothing_fits_broadcast
):
    FactTable(warehouse).append(
        make_fact_df(spark, [reading(), reading(at=1), reading(2)]), "first"
    )

    with recorded_writes() as written_dfs:
        landing.upsert_fact(warehouse, make_landing_df(spark, [reading()]))

    plan = get_physical_plan(written_dfs[-1])
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet \S+weather_fact", plan, re.MULTILINE))
        == 1
    )
    assert "SortMergeJoin" not in plan and "Aggregate" not in plan


# The limits allow broadcasting no keys, only the updated keys, and all landing keys, respectively.
@pytest.mark.parametrize("limit", [-1, 1_000, joins.BROADCAST_LIMIT_BYTES])
def test_upsert_handles_edge_cases_at_any_broadcast_limit(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    # Shrink the filter to force many false positives.
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    fact_table = FactTable(warehouse)
    new_keys = [(n, 0) for n in range(100, 200)]
    unchanged_keys = [
        (None, 0),
        (None, 0),
        (1, None),
        (1, 1),
        (1, 1),
        *((n, 0) for n in range(2, 40)),
    ]
    keys_by_load = {
        "mixed": [*unchanged_keys, (1, 0), (1, 0)],
        "revised": [(1, 0), (1, 24)],
        "spared": [(1, 2)],
    }
    for load_id, keys in keys_by_load.items():
        fact_table.append(
            make_fact_df(spark, [reading(*key, t_2m_c=1.0) for key in keys]), load_id
        )
    unchanged_files = {
        path for path in fact_table.stored().inputFiles() if "=spared" in path
    }
    landing_rows = [
        reading(*key, t_2m_c=math.nan)
        for key in (*new_keys, (1, 0), (1, 0), (1, 24), (None, 0))
    ]

    report = landing.upsert_fact(warehouse, make_landing_df(spark, landing_rows))

    assert (report.keys_inserted, report.keys_updated, report.rows_set_aside) == (
        100,
        2,
        1,
    )
    keys_by_outcome = {
        "kept": [*unchanged_keys, (1, 2)],
        "updated": [(1, 0), (1, 24)],
        "inserted": new_keys,
    }
    merged_df = landing.read_merged_fact(warehouse, report)
    assert collect_sorted_rows(
        merged_df, "location_id", "validdate", "t_2m_c", "outcome"
    ) == sort_rows(
        (
            location_id,
            None if offset is None else hour(offset),
            1 if outcome == "kept" else None,
            outcome,
        )
        for outcome, keys in keys_by_outcome.items()
        for location_id, offset in keys
    )
    assert unchanged_files and unchanged_files <= set(fact_table.stored().inputFiles())
    assert fact_table.dates_of("mixed") == [hour(0).date()]


@pytest.mark.parametrize("limit", [-1, joins.BROADCAST_LIMIT_BYTES])
def test_upsert_handles_empty_fact_and_landing_tables(
    spark, warehouse, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)

    for landing_rows, expected_outcomes in (
        ([], []),
        ([reading()], [("inserted",)]),
        ([], [("kept",)]),
    ):
        report = landing.upsert_fact(warehouse, make_landing_df(spark, landing_rows))

        assert (report.keys_inserted, report.keys_updated) == (len(landing_rows), 0)
        assert (
            collect_sorted_rows(landing.read_merged_fact(warehouse, report), "outcome")
            == expected_outcomes
        )


def test_join_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    is_match = col("id") % 10 == 0

    candidates_df, unmatched_df = joins.split_by_possible_match(
        df, spark.range(0, 100_000, 10), ["id"]
    )

    assert unmatched_df.filter(is_match).isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_100


def test_compaction_shuffles_fact_table_once(spark, warehouse):
    with recorded_writes() as written_dfs:
        maintenance.compact_fact(
            warehouse, make_fact_df(spark, [reading(), reading(at=24)])
        )

    assert len(get_shuffle_columns(written_dfs[-1])) == 1


@pytest.mark.parametrize("locations", [2_000, 8_000])
def test_compaction_task_size_stays_bounded_as_input_grows(
    spark, monkeypatch, locations
):
    monkeypatch.setattr(layout, "TASK_ROWS", 400)
    rows = [reading(n, offset) for n in range(locations) for offset in (0, 24)]

    compacted_df = hours.compact(make_fact_df(spark, rows))

    grouped_by_task = compacted_df.groupBy(spark_partition_id().alias("task"))
    _, row_counts, date_counts = zip(
        *collect_sorted_rows(
            grouped_by_task.agg(count("*"), size(collect_set("validdate")))
        )
    )
    assert sum(row_counts) == len(rows) and max(row_counts) < 500
    assert sum(date_counts) <= len(row_counts) + 1


def test_skewed_day_is_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(hours, "HOT_DAY_ROWS", 10)
    skewed_rows = [
        reading(at=offset, t_2m_c=float(n)) for n in range(50) for offset in (0, 24)
    ]

    compacted_df = hours.compact(
        make_fact_df(spark, [*skewed_rows, reading(at=1), reading(2)])
    )

    assert any("count" in columns for columns in get_shuffle_columns(compacted_df))
    assert collect_sorted_rows(
        compacted_df, "location_id", "validdate", "t_2m_c", "copies"
    ) == [
        (1, hour(0), 49, 50),
        (1, hour(1), None, 1),
        (1, hour(24), 49, 50),
        (2, hour(0), None, 1),
    ]


def test_export_shuffles_readings_once_and_never_shuffles_documents(spark, warehouse):
    fact_df = materialize(make_fact_df(spark, [reading(), reading(), reading(2)]))

    with recorded_writes() as written_dfs:
        export.export_documents(warehouse, fact_df)
    documents_df = export.merge_document_parts(warehouse.read(export.EXPORT_TABLE))

    assert len(get_shuffle_columns(written_dfs[-1])) == 1
    assert get_shuffle_columns(documents_df) == []
    assert collect_sorted_rows(documents_df, "location_id", "record_count") == [
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("part_records", [2, 4])
def test_merged_documents_are_independent_of_part_size(spark, part_records):
    rows = [reading(at=offset, t_2m_c=-0.0) for offset in (0, 0, 0, 1, 1, 2, 24)]
    fact_df = make_fact_df(spark, [*rows, reading(2)])

    merged_df = export.merge_document_parts(
        export.build_document_parts(fact_df, part_records)
    )

    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        export.build_document_parts(fact_df).drop("part_no")
    )


def test_promotion_uses_one_shuffle_for_both_fact_tables(spark):
    staging, production = map(
        sandbox.create_environments(spark).open, ("staging", "production")
    )
    FactTable(staging).append(
        make_fact_df(spark, [reading(n) for n in (1, 2, 2)]), "first"
    )
    FactTable(production).append(
        make_fact_df(spark, [reading(lat=None), reading(3)] * 2), "first"
    )

    with recorded_writes() as written_dfs:
        promotion = maintenance.promote(staging, production)

    assert len(get_shuffle_columns(written_dfs[-1])) == 1
    assert collect_sorted_rows(
        FactTable(production).read([promotion.load_id]), "location_id"
    ) == [(2,)]


def test_duplicate_inflation_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    rows = [
        reading(n, precip_1h_mm=mm)
        for n in range(5 * num_partitions)
        for mm in (1.0, 2.0)
    ]

    inflation_df = coverage.duplicate_inflation(make_fact_df(spark, rows))

    assert re.search(
        rf", {num_partitions}\), REPARTITION_BY_NUM", get_physical_plan(inflation_df)
    )
    assert (
        collect_sorted_rows(inflation_df, "row_count", "conflicting_hours", "excess_mm")
        == [(2, 1, 1)] * 5 * num_partitions
    )


def check_fact_keys(spark, rows: list[dict]):
    dimension_dfs = make_locations_df(spark, []), table(spark, WEATHER_SYMBOLS, [])
    violations_df = integrity.primary_key_check(
        *dimension_dfs, make_fact_df(spark, rows)
    )
    return violations_df.drop("table_name", "symbol_code")


def test_primary_key_check_shuffles_once_and_scales_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "TASK_ROWS", 40)
    num_partitions = 3 * spark.sparkContext.defaultParallelism

    violations_df = check_fact_keys(
        spark, [reading(n) for n in (1, *range(1, 40 * num_partitions))]
    )

    assert len(get_shuffle_columns(violations_df)) == 1
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(
        violations_df
    )
    assert "HashAggregate" not in get_physical_plan(violations_df)
    assert collect_sorted_rows(violations_df) == [(1, hour(0), "repeated_key", 2, 1)]


def test_hot_key_is_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(layout, "TASK_ROWS", 40)
    rows = [*(reading(t_2m_c=float(n % 7)) for n in range(100)), reading(2), reading(2)]

    repartitioned_df, hot_key_df = layout.repartition_by_block(
        make_fact_df(spark, rows), ["location_id"]
    )
    violations_df = check_fact_keys(spark, rows)

    assert (repartitioned_df.count(), hot_key_df.count()) == (2, 100)
    assert any("count" in columns for columns in get_shuffle_columns(violations_df))
    assert collect_sorted_rows(
        violations_df, "location_id", "row_count", "versions"
    ) == [(1, 100, 7), (2, 2, 1)]


@pytest.mark.parametrize("task_rows", [1, 8, layout.TASK_ROWS])
def test_primary_key_check_handles_edge_cases_with_and_without_hot_keys(
    spark, monkeypatch, task_rows
):
    monkeypatch.setattr(layout, "TASK_ROWS", task_rows)
    values = (None, math.nan, 0.0, 1.0, -0.0, math.nan, None)
    keys = [(None, None), (None, None), (None, 0), (1, None), (1, 1), (2, 0), (2, 0)]
    rows = [
        *(reading(t_2m_c=value) for value in values),
        *(reading(*key) for key in keys),
        {},
    ]

    assert collect_sorted_rows(check_fact_keys(spark, [])) == []
    assert collect_sorted_rows(check_fact_keys(spark, rows)) == [
        (None, None, "null_key", 3, 2),
        (None, hour(0), "null_key", 1, 1),
        (1, None, "null_key", 1, 1),
        (1, hour(0), "repeated_key", 7, 4),
        (2, hour(0), "repeated_key", 2, 1),
    ]


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_append_does_not_sort_rows(spark, warehouse, monkeypatch, partition_by):
    df = spark.range(10).withColumn("day", lit(None).cast("date"))
    warehouse.append("numbers", df, "first", partition_by)
    explain_sql = (
        f"EXPLAIN INSERT INTO {warehouse.full_name('numbers')} SELECT * FROM {{rows}}"
    )
    original_write = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer, path):
        plans.append(spark.sql(explain_sql, rows=writer._df).first().plan)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    assert warehouse.append("numbers", df, "second", partition_by) == 10
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_append_preserves_duplicates_and_nulls_and_writes_one_file_per_partition(
    spark, warehouse
):
    df = spark.range(0, 40, 1, 1).selectExpr(
        "nullif(id % 2, 0) AS n", "nullif(id % 5, 0) AS day"
    )
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")

    assert warehouse.append("numbers", df.limit(0), "empty", ["day"]) == 0
    assert warehouse.append("numbers", df, "mixed", ["day"]) == 40

    assert collect_sorted_rows(warehouse.read("numbers")) == collect_sorted_rows(df)
    assert len(warehouse.stored("numbers").inputFiles()) == 5
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )
