"""Tests for schema evolution as the provider's fields change. All payloads are synthetic."""

from unittest import mock

import pytest

from skyledger.plans import evolution
from skyledger.plans.handover import REJECTED_MESSAGES
from skyledger.schemas import JSON_MESSAGES
from skyledger.warehouse import Warehouse
from tests.support import START, collect_sorted_rows, stopped_at, table

PAYLOADS = [
    "[]",
    '[{"t_2m:C":1,"ok":true,"none":null},{}]',
    '[{"t_2m:C":1,"ok":true,"none":null},{}]',
    '[{"t_2m:C":9,"t_2m:C":2.5,"ok":"1","OK":{"a":["b"]},"message_id":7,"a.`b":1e2,"":false}]',
    '[{"cut',
]
EXPECTED_SUMMARY = [
    (1, "ok", "string", 1, None),
    (1, "t_2m:C", "double", 1, 1),
    (3, "", "boolean", 1, None),
    (3, "OK", "string", 1, None),
    (3, "a.`b", "double", 1, 100),
    (3, "message_id", "bigint", 1, 7),
    (3, "ok", "string", 1, None),
    (3, "t_2m:C", "double", 1, 2.5),
]


def make_messages_df(spark, start: int = 0, stop: int = len(PAYLOADS)):
    return table(
        spark, JSON_MESSAGES, [(n, START, PAYLOADS[n]) for n in range(start, stop)]
    )


def test_incremental_load_adds_and_widens_columns_without_rewriting_files(
    spark, warehouse
):
    first_result = evolution.load_with_schema_evolution(
        warehouse, make_messages_df(spark, 0, 2)
    )
    initial_files = set(warehouse.stored(evolution.STORED_VALUES).inputFiles())
    second_result = evolution.load_with_schema_evolution(
        warehouse, make_messages_df(spark, 1)
    )

    assert first_result == evolution.EvolutionResult(2, 0, ("ok", "t_2m:C"), ())
    added_columns = ("_2", "OK_2", "a.`b", "message_id_2")
    assert second_result == evolution.EvolutionResult(
        1, 2, added_columns, ("ok", "t_2m:C")
    )
    assert initial_files < set(warehouse.stored(evolution.STORED_VALUES).inputFiles())
    stored_rows = collect_sorted_rows(
        warehouse.read(evolution.EVOLVING_TABLE), "message_id", "t_2m:C", "ok", "OK_2"
    )
    assert stored_rows == [
        (1, None, None, None),
        (1, 1, "true", None),
        (3, 2.5, "1", '{"a":["b"]}'),
    ]
    assert collect_sorted_rows(evolution.field_summary(warehouse)) == EXPECTED_SUMMARY


@pytest.mark.parametrize("change", [2, 3, 5, 6, 8])
def test_rerun_completes_interrupted_load(spark, warehouse, change):
    with stopped_at(Warehouse, "_alter", call=change):
        evolution.load_with_schema_evolution(warehouse, make_messages_df(spark))

    evolution.load_with_schema_evolution(warehouse, make_messages_df(spark))

    assert collect_sorted_rows(evolution.field_summary(warehouse)) == EXPECTED_SUMMARY
    assert collect_sorted_rows(warehouse.read(REJECTED_MESSAGES), "message_id") == [
        (4,)
    ]


def test_failed_load_is_retried_once(spark, warehouse):
    fail_once_kwargs = {
        "wraps": evolution._append,
        "side_effect": [OSError, mock.DEFAULT, mock.DEFAULT],
    }

    with mock.patch.object(evolution, "_append", **fail_once_kwargs):
        result = evolution.load_with_schema_evolution(
            warehouse, make_messages_df(spark), retry_delay_s=0
        )

    assert (result.rows_loaded, result.retries_skipped) == (3, 1)
