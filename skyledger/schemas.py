"""Column groups and schema definitions for the warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEMPERATURE = "t_2m_c"
PRESSURE = "msl_pressure_hpa"
PRECIPITATION = "precip_1h_mm"
WIND_SPEED = "wind_speed_10m_ms"
WIND_DIRECTION = "wind_dir_10m_d"
SYMBOL = "weather_symbol_1h_idx"

MEASURES = (TEMPERATURE, PRESSURE, PRECIPITATION, WIND_SPEED, WIND_DIRECTION)
POINT_MEASURES = (TEMPERATURE, PRECIPITATION, WIND_SPEED)

HOUR_KEY = ("location_id", "validdate")
DAY_KEY = ("location_id", "observation_date")

# Fact table columns that must not be null.
REQUIRED_COLUMNS = ("validdate", "lat", "lon")

# Maps column names to the weather provider's names for the six hourly parameters.
PROVIDER_NAMES = {
    TEMPERATURE: "t_2m:C",
    PRESSURE: "msl_pressure:hPa",
    PRECIPITATION: "precip_1h:mm",
    WIND_SPEED: "wind_speed_10m:ms",
    WIND_DIRECTION: "wind_dir_10m:d",
    SYMBOL: "weather_symbol_1h:idx",
}

# Physically possible range for each measure, with inclusive bounds.
VALID_RANGES = {
    TEMPERATURE: (-90, 60),
    PRESSURE: (850, 1100),
    PRECIPITATION: (0, 400),
    WIND_SPEED: (0, 120),
    WIND_DIRECTION: (0, 360),
}

# Minimum precipitation for an hour to count as wet.
WET_HOUR_MM = 0.1

# Minimum hours of data for reports to treat a day as complete.
MIN_HOURS_PER_DAY = 18


def _struct(*fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


WEATHER_FACT = _struct(
    location_id=LongType(),
    validdate=TimestampNTZType(),
    lat=DoubleType(),
    lon=DoubleType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    weather_symbol_1h_idx=IntegerType(),
)
FACT_COLUMNS = tuple(WEATHER_FACT.names)

WEATHER_LANDING = _struct(
    *_struct(landing_id=LongType(), fetched_at=TimestampNTZType()), *WEATHER_FACT
)

STORES = _struct(
    city=StringType(),
    address=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    country=StringType(),
)
LOCATION_DIM = _struct(StructField("location_id", LongType()), *STORES)

WEATHER_SYMBOLS = _struct(
    symbol_code=IntegerType(), main_condition=StringType(), description=StringType()
)
CONDITION_DIM = _struct(StructField("condition_id", LongType()), *WEATHER_SYMBOLS)

DATE_DIM = _struct(
    date_id=LongType(),
    date=DateType(),
    year=IntegerType(),
    month=IntegerType(),
    day_of_month=IntegerType(),
    day_of_week=IntegerType(),
    week_of_year=IntegerType(),
    is_weekend=BooleanType(),
)

API_RESPONSES = _struct(
    response_id=LongType(),
    run_ts=TimestampNTZType(),
    requested_at=TimestampNTZType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    http_status=IntegerType(),
    elapsed_ms=IntegerType(),
    body=StringType(),
)

POINT_READING = _struct(
    lat=DoubleType(),
    lon=DoubleType(),
    validdate=TimestampNTZType(),
    **dict.fromkeys(POINT_MEASURES, DoubleType()),
)
RUN_READING = _struct(StructField("run_id", LongType()), *POINT_READING)
POINT_RECORD = _struct(
    lat=DoubleType(),
    lon=DoubleType(),
    validdate=LongType(),
    **{PROVIDER_NAMES[measure]: DoubleType() for measure in POINT_MEASURES},
)
POINT_FETCHES = _struct(
    fetch_id=LongType(),
    run_id=LongType(),
    run_ts=TimestampNTZType(),
    attempt=IntegerType(),
    http_status=IntegerType(),
    readings=ArrayType(POINT_READING),
)

JSON_MESSAGES = _struct(
    message_id=LongType(), run_ts=TimestampNTZType(), payload=StringType()
)

STORE_CSV_LINES = _struct(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)
