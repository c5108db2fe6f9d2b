"""Tests for loading and exporting readings as JSON."""

import json
import math
from datetime import datetime, timedelta

import pytest

from skyledger.plans import export, handover
from skyledger.schemas import (
    JSON_MESSAGES,
    POINT_FETCHES,
    POINT_READING,
    POINT_RECORD,
    RUN_READING,
)
from skyledger.sources.snapshot import read_table
from skyledger.warehouse import Warehouse
from tests.support import (
    START,
    make_fact_df,
    sort_rows,
    reading,
    collect_sorted_rows,
    stopped_at,
    table,
)


def make_reading(temperature: float) -> dict:
    return {"lat": 1.0, "lon": 2.0, "validdate": START, "t_2m_c": temperature}


def test_failed_point_runs_are_skipped_and_reported(spark, warehouse, tmp_path):
    attempts = [
        (1, 10, START, 1, 500, [make_reading(1.0)]),
        (2, 10, START, 2, 200, [make_reading(2.0)]),
        (3, 11, START, 1, None, [make_reading(3.0)]),
        (4, 11, START, 3, 200, [make_reading(4.0)]),
    ]

    fetches_df = table(spark, POINT_FETCHES, attempts)
    result = handover.load_point_runs(warehouse, fetches_df, str(tmp_path / "records"))

    assert result == handover.PointLoadResult(runs_failed=1, rows_loaded=1)
    assert collect_sorted_rows(warehouse.read(handover.POINT_TABLE), "t_2m:C") == [(2,)]
    assert collect_sorted_rows(
        warehouse.read(handover.FAILED_POINT_RUNS), "run_id"
    ) == [(11,)]


def test_load_records_is_idempotent_and_nulls_do_not_affect_schema(
    spark, warehouse, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    handover.write_records(
        table(spark, RUN_READING, [make_reading(math.nan)]), first_dir
    )
    handover.write_records(
        table(spark, RUN_READING, [make_reading(0.1 + 0.2)]), second_dir
    )

    loaded_counts = [
        handover.load_records(warehouse, path)
        for path in (first_dir, second_dir, first_dir)
    ]

    stored_df = warehouse.read(handover.POINT_TABLE)
    assert loaded_counts == [1, 1, 0]
    assert stored_df.select(POINT_RECORD.names).schema == POINT_RECORD
    assert collect_sorted_rows(stored_df, "t_2m:C") == [(None,), (0.1 + 0.2,)]


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (Warehouse, "_alter", 1),
        (handover, "write_records", 1),
        (Warehouse, "_alter", 2),
    ],
)
def test_interrupted_load_resumes_without_duplicating_runs(
    spark, warehouse, tmp_path, owner, step, call
):
    attempts = [
        (1, 10, START, 1, 200, [make_reading(1.0)]),
        (2, 11, START, 1, 500, None),
    ]
    fetches_df = table(spark, POINT_FETCHES, attempts)
    records_dir = tmp_path / "records"
    # Simulate a partial file left by an attempt that was killed mid-write.
    (records_dir / "0").mkdir(parents=True)
    (records_dir / "0" / "part-0.json").write_text('{"lat":')

    with stopped_at(owner, step, call):
        handover.load_point_runs(warehouse, fetches_df, str(records_dir))
    handover.load_point_runs(warehouse, fetches_df, str(records_dir))
    rerun_result = handover.load_point_runs(
        warehouse, fetches_df, str(tmp_path / "elsewhere")
    )

    assert rerun_result == handover.PointLoadResult(runs_failed=0, rows_loaded=0)
    assert collect_sorted_rows(warehouse.read(handover.POINT_TABLE), "run_id") == [
        (10,)
    ]
    assert collect_sorted_rows(
        warehouse.read(handover.FAILED_POINT_RUNS), "run_id"
    ) == [(11,)]


def test_load_records_adds_new_field_and_rejects_type_mismatch(warehouse, tmp_path):
    for index, line in enumerate(
        ['{"t_2m:C":1.5}', '{"air:C":2.5}', '{"t_2m:C":"warm"}']
    ):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / "records.json").write_text(line)

    assert [
        handover.load_records(warehouse, f"{tmp_path}/{index}") for index in (0, 1)
    ] == [1, 1]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        handover.load_records(warehouse, f"{tmp_path}/2")

    stored_rows = collect_sorted_rows(
        warehouse.read(handover.POINT_TABLE), "t_2m:C", "air:C"
    )
    assert stored_rows == [(None, 2.5), (1.5, None)]


def test_load_messages_ignores_unknown_fields(spark, warehouse):
    payload = '[{"lat":1,"x":{"a":1,"a":2}},{"lat":"2","y":"\\"lat\\":3"},{"lat":4e0}]'
    messages_df = table(spark, JSON_MESSAGES, [(1, START, payload)])

    handover.load_messages(warehouse, messages_df)

    loaded_rows = collect_sorted_rows(
        warehouse.read(handover.MESSAGE_TABLE), "record_no", "lat"
    )
    assert loaded_rows == [(1, 1), (2, None), (3, 4)]


def test_malformed_messages_are_quarantined_in_full(spark, warehouse):
    # Synthetic payloads; the last two are deliberately truncated or null.
    payloads = ['[{"lat":1},{"lat":2}]', "[]", '[{"lat":3},{"la', None]
    messages_df = table(
        spark, JSON_MESSAGES, [(n, START, text) for n, text in enumerate(payloads)]
    )

    results = [
        handover.load_messages(warehouse, messages_df, "delivery") for _ in range(2)
    ]

    assert results == [
        handover.MessageLoadResult(2, 2),
        handover.MessageLoadResult(0, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(handover.MESSAGE_TABLE), "record_no", "lat"
    ) == [(1, 1), (2, 2)]
    rejected_rows = collect_sorted_rows(
        warehouse.read(handover.REJECTED_MESSAGES), "message_id", "payload"
    )
    assert rejected_rows == [(2, payloads[2]), (3, None)]


@pytest.mark.parametrize("part_records", [2, export.PART_RECORDS])
def test_exported_documents_round_trip_to_fact_rows(
    spark, warehouse, awkward_dir, part_records
):
    fact_df = read_table(spark, awkward_dir, "weather_fact")
    rows = collect_sorted_rows(fact_df, "location_id", *POINT_READING.names)
    expected = [row for row in rows if row[0] is not None and row[3] is not None]

    result = export.export_documents(warehouse, fact_df, part_records=part_records)

    parsed_rows = []
    for document in export.merge_document_parts(
        warehouse.read(export.EXPORT_TABLE)
    ).collect():
        records = json.loads(document.payload)
        timestamps = [record["validdate"] for record in records]
        assert (
            timestamps == sorted(timestamps)
            and len(timestamps) == document.record_count
        )
        assert (timestamps[0], timestamps[-1]) == (document.first_ms, document.last_ms)
        for record in records:
            assert list(record) == POINT_RECORD.names
            record["validdate"] = datetime(1970, 1, 1) + timedelta(
                milliseconds=record["validdate"]
            )
            assert record["validdate"].date() == document.observation_date
            parsed_rows.append((document.location_id, *record.values()))
    assert sort_rows(parsed_rows) == expected
    assert result.records_written == len(expected)
    assert result.rows_skipped == len(rows) - len(expected) > 0


def test_refetched_day_is_exported_in_bounded_time_ordered_parts(spark):
    duplicates = [reading(at=1)] * 1000
    versions = [reading(at=2, t_2m_c=n / 8) for n in range(1000)]
    fact_df = make_fact_df(spark, [reading(), *duplicates, *versions, reading(2)])

    parts_df = export.build_document_parts(fact_df, part_records=100)

    hot_key_parts = collect_sorted_rows(
        parts_df.filter("location_id = 1"), "part_no", "first_ms", "payload"
    )
    part_sizes = [len(json.loads(payload)) for _, _, payload in hot_key_parts]
    assert sum(part_sizes) == 2001 and max(part_sizes) < 150
    assert [first_ms for _, first_ms, _ in hot_key_parts] == sorted(
        first_ms for _, first_ms, _ in hot_key_parts
    )
    assert collect_sorted_rows(parts_df.filter("location_id = 2"), "part_no") == [(0,)]


def test_export_replaces_previous_export(spark, warehouse, tmp_path):
    for location_id in (1, 2):
        export.export_documents(
            warehouse, make_fact_df(spark, [reading(location_id)]), str(tmp_path)
        )

    assert collect_sorted_rows(warehouse.read(export.EXPORT_TABLE), "location_id") == [
        (2,)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(max(tmp_path.iterdir()))), "location_id"
    ) == [(2,)]
