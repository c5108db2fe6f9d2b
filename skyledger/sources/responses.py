"""Parse the provider's recorded API responses into fact rows."""

from collections.abc import Sequence
from datetime import datetime
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    explode,
    get,
    lower,
    max_by,
    size,
    split,
    struct,
    translate,
    when,
)

from skyledger.functions.clock import wall_time
from skyledger.functions.values import parse_instant, parse_integer, parse_number
from skyledger.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    estimate_size_bytes,
)
from skyledger.operators.layout import repartition_small_scan, with_column_once
from skyledger.schemas import MEASURES, SYMBOL
from skyledger.sources.runs import planned_calls, window_columns

OK = HTTPStatus.OK.value
USABLE = "usable"

_CALL_KEY = ("run_ts", "latitude", "longitude")
_PARSERS = {
    "validdate": parse_instant,
    "lat": parse_number,
    "lon": parse_number,
    **dict.fromkeys(MEASURES, parse_number),
    SYMBOL: parse_integer,
}


def filter_by_runs(responses: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Filter responses to the given runs."""
    return responses.filter(col("run_ts").isin(*map(wall_time, run_times)))


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response ID and status per run and position, without reading bodies."""
    return responses.groupBy(*_CALL_KEY).agg(
        F.max("response_id").alias("response_id"),
        max_by("http_status", "response_id").alias("http_status"),
    )


def match_calls(
    locations: DataFrame, responses: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Join each run and location row to its latest response.

    The added ``outcome`` column is ``fetched``, ``failed`` or ``unanswered``.
    """
    outcome = (
        when(col("response_id").isNull(), "unanswered")
        .when(col("http_status") == OK, "fetched")
        .otherwise("failed")
    )
    latest_responses = get_latest_responses(filter_by_runs(responses, run_times))
    return lookup_join(
        planned_calls(locations, run_times), latest_responses, _CALL_KEY
    ).withColumn("outcome", outcome)


def validate_lines(responses: DataFrame) -> DataFrame:
    """Parse and validate each CSV line of the successful responses.

    The result has ``response_id``, ``run_ts``, ``row`` and ``verdict``. Columns are resolved by
    name from each body's own header. A line is usable if it has as many fields as the header, a
    position, and a timestamp within the run's window. Missing or unparseable measures are null.
    """
    return _parse_and_validate(_filter_successful(responses))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Return the typed, usable rows of :func:`validate_lines` with their response ID and run."""
    return _filter_usable(validate_lines(responses))


def fetched_rows(calls: DataFrame, call_count: int, responses: DataFrame) -> DataFrame:
    """Return the fact rows fetched by the calls from :func:`match_calls`, with their ``run_ts``.

    Only responses matched to a location are parsed, and each is parsed once.
    """
    join_key = ["response_id"]
    fetched = calls.filter(col("outcome") == "fetched").select(*join_key, "location_id")
    if fits_broadcast(estimate_size_bytes(fetched, call_count)):
        matched = _filter_successful(responses).join(
            broadcast(fetched), join_key, "left_semi"
        )
        return (
            _filter_usable(_parse_and_validate(matched))
            .join(broadcast(fetched), join_key)
            .drop(*join_key)
        )
    matched = _filter_successful(responses).join(
        fetched.select(join_key).distinct(), join_key, "left_semi"
    )
    return salted_join(
        fetched, _filter_usable(_parse_and_validate(matched)), join_key
    ).drop(*join_key)


def _filter_successful(responses: DataFrame) -> DataFrame:
    return repartition_small_scan(responses.filter(col("http_status") == OK))


def _filter_usable(lines: DataFrame) -> DataFrame:
    return lines.filter(col("verdict") == USABLE).select(
        "response_id", "run_ts", "row.*"
    )


def _parse_and_validate(responses: DataFrame) -> DataFrame:
    header = split(translate(lower(col("lines")[0]), ":", "_"), ",")
    column_indices = struct(
        size("header").alias("width"),
        *(
            (array_position("header", name) - 1).cast("int").alias(name)
            for name in _PARSERS
        ),
    )
    reading = struct(
        *(
            parse(get("fields", f"slots.{name}")).alias(name)
            for name, parse in _PARSERS.items()
        )
    )
    timestamp = col("row.validdate")
    validation_status = (
        when(size("fields") != col("slots.width"), "wrong_field_count")
        .when(col("row.lat").isNull() | col("row.lon").isNull(), "no_position")
        .when(timestamp.isNull(), "unreadable_time")
        .when(
            ~timestamp.between(col("window_start"), col("window_end")), "outside_window"
        )
        .otherwise(USABLE)
    )

    df = responses.withColumns(window_columns())
    df = with_column_once(df, "lines", split("body", r"\r?\n"))
    df = with_column_once(
        with_column_once(df, "header", header), "slots", column_indices
    )
    df = df.withColumn("line", explode(F.slice("lines", 2, size("lines"))))
    df = with_column_once(df.filter(col("line") != ""), "fields", split("line", ","))
    df = with_column_once(df, "row", reading)
    return df.select("response_id", "run_ts", "row", validation_status.alias("verdict"))
