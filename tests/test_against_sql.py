"""Check that each query with a reference ``.sql`` file matches DuckDB's result for that file."""

import pytest

from skyledger.cli.commands import discover_snapshot_queries
from tests.support import SQL_FILES, assert_same_rows, run_reference_sql

# Together these cover every kind of join that has a fallback for tables too large to broadcast.
JOIN_QUERIES = (
    "extract_and_load",
    "fact_upsert",
    "hourly_star",
    "location_clusters",
    "neighbour_correlation",
    "store_nearest_location",
)


def assert_equals_sql(spark, snapshot_dir: str, name: str) -> None:
    expected = run_reference_sql(name, snapshot_dir)

    actual = discover_snapshot_queries()[name](spark, snapshot_dir).toArrow()

    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_reference_sql_on_sample_data(spark, data_dir, name):
    assert_equals_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SQL_FILES)
def test_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_equals_sql(spark, awkward_dir, name)
