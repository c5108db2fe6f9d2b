"""Read snapshots: directories with one ``<name>.parquet`` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

TABLES = {
    "weather_fact": schemas.WEATHER_FACT,
    "prod_weather_fact": schemas.WEATHER_FACT,
    "weather_landing": schemas.WEATHER_LANDING,
    "api_responses": schemas.API_RESPONSES,
    "point_fetches": schemas.POINT_FETCHES,
    "json_messages": schemas.JSON_MESSAGES,
    "location_dim": schemas.LOCATION_DIM,
    "stores": schemas.STORES,
    "store_csv_lines": schemas.STORE_CSV_LINES,
    "weather_symbols": schemas.WEATHER_SYMBOLS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a snapshot."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several snapshot tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_path(data_dir: str, name: str) -> str:
    """Return a table's path as a glob, since file streams take directories or globs, not files."""
    return f"{data_dir}/{{{name}}}.parquet"
