"""A small synthetic snapshot covering edge cases that are rare in real data.

It includes ties, exact threshold values, nulls in every column, duplicates, locations at the poles
and on both sides of the antimeridian, year boundaries, a DST transition, and malformed CSV and JSON.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.schemas import FACT_COLUMNS, MEASURES, POINT_READING, PROVIDER_NAMES
from skyledger.sources.snapshot import TABLES, table_path
from tests.support import make_arrow_table

POSITIONS = {
    -3: (-0.1, -0.1),
    1: (10.0, 179.99),
    2: (10.01, -179.99),
    3: (10.0, 179.99),
    4: (10.03, 180.0),
    5: (10.2, -179.9),
    6: (89.99, 20.0),
    7: (89.98, -160.0),
    8: (90.0, 0.0),
    9: (-0.12, -0.09),
    2**60 + 1: (-0.11, -0.13),
}
PERIODS = (datetime(2024, 12, 28), datetime(2025, 3, 6), datetime(2025, 12, 26))
RUNS = (
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10, 2, 0),
    datetime(2026, 1, 1, 0, 59, 59),
)
TEXTS = ("Aa", "aa", " Aa", "Ää", "Zz, Upper", "😀", "ｚ", "", None)

CSV_LINES = (
    "﻿city,address,latitude,longitude,country",
    "A,B 1,1.5,-2,C",
    "A,B 1,1.5,-2,C",
    '"A, B","the ""Old"" mill"," 1e1 ",+.5,""',
    ",,,,",
    ' a ,5" pipe,999,-999, c ',
    '"""",#b,1.,2,"x"',
    "#a,back\\slash,1,2,\\",
    'A,"' + 'long, ""long"" ' * 2000 + '",1,2,C',
    'A,B,1,2,"open',
    '"open,B,1,2,C',
    "A,B,1,2",
    "A,B,1,2,C,",
    'A,B,"1,5",2,C',
    "A,B,NaN,2,C",
    "A,B,1,Infinity,C",
    "A,B,1e999,2,C",
    "A,B,1d,2,C",
    "A,B, ,2,C",
    "city,address,latitude,longitude,country",
    "   ",
    "",
    None,
)

PAYLOADS = (
    '[{"lat":1,"lon":2.5,"validdate":1741485600000,"t_2m:C":-1e1,"flag":true,"mixed":1}]',
    ' [ {"lon":"2.5","lat":null,"validdate":"soon","flag":false,"mixed":"a"} , {} ] ',
    '[{"LAT":1,"t_2m:c":2,"validdate":-3600000,"precip_1h:mm":[1],"wind_speed_10m:ms":{"a":1}}]',
    '[{"whole":20.0,"huge":9223372036854775808,"least":-9223372036854775808,"void":null,"":1}]',
    '[{"precip_1h:mm":true,"a.b":1,"é":2,"t_2m:C":0.30000000000000004}]',
    "[]",
    '[{"lat":1},{"lat":',
    '[{"lat":1}] and more',
    '[{"lat":1}][{"lat":2}]',
    '[{"lat":1}],[{"lat":2}]',
    '[{"lat":1},null]',
    '[{"lat":1},3]',
    '[{"lat":1},""]',
    '[[{"lat":1}]]',
    '{"lat":1}',
    "[{'lat':1}]",
    "null",
    "",
    None,
)


def write_snapshot(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    fact_rows = _generate_fact_rows(rng)
    tables = {
        "weather_fact": fact_rows,
        "prod_weather_fact": rng.sample(fact_rows, 1500)
        + rng.sample(_generate_fact_rows(rng), 300),
        "weather_landing": _generate_landing_rows(rng),
        "api_responses": _generate_responses(rng),
        "point_fetches": _generate_point_fetches(rng),
        "json_messages": [
            (i, rng.choice(RUNS), text) for i, text in enumerate(PAYLOADS * 2)
        ],
        "location_dim": _generate_locations(rng),
        "stores": _generate_stores(rng),
        "store_csv_lines": [
            (i, "a.csv", i + 1, text) for i, text in enumerate(CSV_LINES)
        ],
        "weather_symbols": [
            (1, "Dry", "a"),
            (1, "Dry", "a"),
            (2, "dry", None),
            (3, "Wet", "b"),
            (3, "Dry", "c"),
            (4, None, "d"),
            (None, "Wet", "e"),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), table_path(str(output_dir), name)
        )
    return str(output_dir)


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    rows = []
    for location_id, (lat, lon) in (POSITIONS | {77: (95.0, 10.0)}).items():
        for start in PERIODS:
            measures = _generate_measures(rng)
            is_dry = rng.random() < 0.4
            gap_start = rng.randrange(240)
            for hour in range(rng.choice((1, 200, 260, 260))):
                if rng.random() < 0.2:
                    measures = _generate_measures(rng)
                if (
                    rng.random() < 0.03
                    or gap_start <= hour < gap_start + location_id % 9 * 4
                ):
                    continue
                reported_lat = lat - 0.25 if 100 < hour < 130 else lat
                location = {"location_id": location_id, "lat": reported_lat, "lon": lon}
                row = {
                    **location,
                    "validdate": start + timedelta(hours=hour),
                    **measures,
                }
                row = _inject_missing_values(
                    rng, row | ({"precip_1h_mm": 0.0} if is_dry else {}), None
                )
                rows += [row] * rng.choice((1, 1, 1, 2))
                if not is_dry and rng.random() < 0.05:
                    rows.append(
                        _inject_missing_values(
                            rng, row | _generate_measures(rng) | {"lon": -180.0}, None
                        )
                    )
    rng.shuffle(rows)
    return rows + [rows[0]] * 500 + [dict.fromkeys(FACT_COLUMNS)] * 2


def _generate_measures(rng: random.Random) -> dict:
    return {
        "t_2m_c": rng.choice((-90.0, -8.5, -0.5, 0.0, 8.0, 16.0, 18.0, 24.3, 61.0)),
        "msl_pressure_hpa": rng.choice((850.0, 1001.1, 1013.25, 1100.0, 101325.0)),
        "precip_1h_mm": rng.choice((-0.1, 0.0, 0.0, 0.0, 0.09, 0.1, 1.0, 2.5, 400.0)),
        "wind_speed_10m_ms": rng.choice((-1.0, 0.0, 0.5, 4.0, 4.0, 8.0)),
        "wind_dir_10m_d": rng.choice(
            (-20.0, 0.0, 10.0, 11.25, 180.0, 348.75, 350.0, 360.0)
        ),
        "weather_symbol_1h_idx": rng.choice((0, 1, 2, 3, 4, 101)),
    }


def _inject_missing_values(
    rng: random.Random, row: dict, missing_value: float | None
) -> dict:
    return {
        name: (
            (missing_value if name in MEASURES else None)
            if rng.random() < 0.02
            else value
        )
        for name, value in row.items()
    }


def _generate_landing_rows(rng: random.Random) -> list[dict]:
    rows = [
        _inject_missing_values(rng, row, math.nan)
        for row in _generate_fact_rows(rng)[::2]
    ]
    return [
        {"landing_id": i, "fetched_at": rng.choice(RUNS), **row}
        for i, row in enumerate(rows)
    ]


def _generate_locations(rng: random.Random) -> list[tuple]:
    positions = [
        *POSITIONS.items(),
        (1, POSITIONS[1]),
        (2, (50.0, 0.0)),
        (5, (-91.0, 0.0)),
        (20, (None, 3.0)),
        (21, (10.02, 179.98)),
        (22, (0.0, 181.0)),
    ]
    rows = [
        (i, *rng.choices(TEXTS, k=2), *coords, rng.choice(TEXTS))
        for i, coords in positions
    ]
    return rows + rows[2:4]


def _generate_stores(rng: random.Random) -> list[tuple]:
    nearby_positions = [
        (lat - rng.random() / 3, lon * 0.9999) for lat, lon in POSITIONS.values()
    ]
    positions = [
        *POSITIONS.values(),
        *nearby_positions,
        (-90.0, 0.0),
        (-40.0, 70.0),
        (None, 1.0),
        (1.0, 200.0),
    ]
    rows = [
        (*rng.choices(TEXTS, k=2), *coords, rng.choice(TEXTS)) for coords in positions
    ]
    return rows + rows[:5]


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for run_at in (*RUNS, RUNS[0] + timedelta(seconds=1)):
        for position in [*POSITIONS.values(), (None, 3.0)] * 2:
            status = (
                rng.choice((200, 200, 200, 200, 429, 500, None))
                if run_at in RUNS
                else 401
            )
            requested_at = run_at + timedelta(
                seconds=rng.choice((0, 299.999999, 300, 301, 2000))
            )
            body = (
                _generate_response_body(rng, run_at)
                if rng.random() < 0.9
                else rng.choice(("", None, "<p>"))
            )
            rows.append(
                (
                    run_at,
                    requested_at,
                    *position,
                    status,
                    rng.choice((5, 900, None)),
                    body,
                )
            )
    return [(i, *row) for i, row in enumerate(rng.sample(rows, len(rows) - 20))]


def _generate_response_body(rng: random.Random, run_at: datetime) -> str:
    header = [
        "lat",
        "lon",
        "validdate",
        "model",
        *rng.sample(list(PROVIDER_NAMES.values()), 5),
    ]
    rng.shuffle(header)
    lines = [",".join(rng.choice((name, name.upper())) for name in header)]
    for hours_ago in range(-2, 27):
        timestamp = run_at.replace(minute=0, second=0) - timedelta(hours=hours_ago)
        valid_values = {
            "validdate": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            "lat": "-1.5",
            "lon": "2e1",
        }
        fields = [
            (
                valid_values.get(name, "3")
                if rng.random() < 0.9
                else rng.choice(("", "NaN", "n/a"))
            )
            for name in header
        ]
        lines += [",".join(fields) + rng.choice([""] * 9 + [","])] * rng.choice(
            (1, 1, 2)
        )
    return "\n".join(lines) + rng.choice(("", "\n"))


def _generate_point_fetches(rng: random.Random) -> list[tuple]:
    def generate_readings() -> list[dict | None]:
        base_row = {"lat": 1 / 3, "lon": -2.0, "validdate": RUNS[1] - timedelta(days=1)}
        rows = [
            _inject_missing_values(rng, base_row | _generate_measures(rng), math.nan)
            for _ in range(25)
        ]
        return [{name: row[name] for name in POINT_READING.names} for row in rows] + [
            None
        ]

    def generate_attempt(fetch_id: int) -> tuple:
        status = rng.choice((200, 200, 500, None))
        readings = rng.choice((generate_readings(), generate_readings(), [], None))
        return fetch_id, rng.randrange(15), RUNS[0], rng.randint(1, 3), status, readings

    return [generate_attempt(fetch_id) for fetch_id in range(40)]
