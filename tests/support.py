"""Helpers for building test DataFrames and comparing results."""

import math
import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import skyledger
from skyledger.cli.commands import QUERY_PACKAGES
from skyledger.schemas import LOCATION_DIM, WEATHER_FACT, WEATHER_LANDING
from skyledger.sources.snapshot import TABLES, table_path
from skyledger.warehouse import Warehouse

SQL_FILES = {
    path.stem: path
    for package in QUERY_PACKAGES
    for path in sorted(Path(skyledger.__file__).parent.glob(f"{package}/sql/*.sql"))
}

# DST starts on this date in the test session's time zone, skipping an hour.
START = datetime(2025, 3, 9)


class SimulatedCrash(BaseException):
    """Simulate a killed process. Extends BaseException so library handlers do not catch it."""


def hour(offset: int) -> datetime:
    return START + timedelta(hours=offset)


def reading(location_id: int | None = 1, at: int | None = 0, **values) -> dict:
    """Build a fact row ``at`` hours after ``START``. Omitted measures default to null."""
    validdate = None if at is None else hour(at)
    return {
        "location_id": location_id,
        "validdate": validdate,
        "lat": 50.0,
        "lon": 4.0,
        **values,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_fact_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, WEATHER_FACT, rows)


def to_landing_rows(rows: Iterable[dict], first_id: int = 1) -> list[dict]:
    return [
        {"landing_id": i, "fetched_at": START, **row}
        for i, row in enumerate(rows, first_id)
    ]


def make_landing_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, WEATHER_LANDING, to_landing_rows(rows))


def make_locations_df(spark: SparkSession, coordinates: Iterable[tuple]) -> DataFrame:
    rows = [
        (i, "Town", None, *lat_lon, "Land") for i, lat_lon in enumerate(coordinates, 1)
    ]
    return table(spark, LOCATION_DIM, rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    assert actual.shape == expected.shape
    columns = zip(
        actual.column_names,
        _sort_for_comparison(actual),
        _sort_for_comparison(expected),
        strict=True,
    )
    for name, actual_col, expected_col in columns:
        if not pa.types.is_floating(expected_col.type):
            assert actual_col.equals(expected_col), name
            continue
        assert actual_col.is_null().equals(expected_col.is_null()), name
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        is_close = np.abs(actual_col - expected_col) <= 1e-9 * np.maximum(
            np.abs(expected_col), 1
        )
        assert (
            is_close.all()
        ), f"{name}: {actual_col[~is_close]} != {expected_col[~is_close]}"


def _sort_for_comparison(arrow_table: pa.Table) -> list[pa.ChunkedArray]:
    """Sort rows in an order that is robust to floating-point noise and return the columns."""
    exact_cols = [
        column
        for column in arrow_table.columns
        if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in arrow_table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        *exact_cols,
        *(pc.round(pc.add(column, math.pi), 5) for column in float_cols),
        *float_cols,
    ]
    keys_by_name = {str(i): key for i, key in enumerate(sort_keys)}
    return arrow_table.take(
        pc.sort_indices(
            pa.table(keys_by_name), [(n, "ascending") for n in keys_by_name]
        )
    ).columns


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run a query's reference ``.sql`` file in DuckDB and return the result."""
    return (
        connect_duckdb(data_dir)
        .sql(SQL_FILES[name].read_text(encoding="utf-8"))
        .to_arrow_table()
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", get_physical_plan(df), re.MULTILINE
    )


@contextmanager
def recorded_writes():
    """Yield a list that captures each DataFrame written to a warehouse table within the block."""
    original, written_dfs = Warehouse._write, []

    def wrapper(warehouse, name, df, *args):
        written_dfs.append(df)
        return original(warehouse, name, df, *args)

    with mock.patch.object(Warehouse, "_write", wrapper):
        yield written_dfs


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1):
    """Inject a ``SimulatedCrash`` before the nth call to ``method`` and assert it propagates."""
    original, calls = getattr(owner, method), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper), pytest.raises(SimulatedCrash):
        yield
