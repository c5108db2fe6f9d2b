"""Test helpers for building small corpus tables. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import skyledger.llm
from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.sources.snapshot import table_path
from tests.support import table

SYLLABLES = "ka ti mo ren sul pa do ve"


def make_df(
    spark: SparkSession, columns: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return table(spark, StructType.fromDDL(columns), rows)


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def make_labels_df(
    spark: SparkSession, label_col: str, values: Iterable[int | None]
) -> DataFrame:
    return make_df(spark, f"doc_id long, {label_col} int", enumerate(values))


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with columns that an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clash")))


def generate_text(seed: object, num_words: int, syllables: str = SYLLABLES) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference ``.sql`` file in DuckDB and return the result."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, table_name)).create_view(
            table_name
        )
    sql_path = Path(skyledger.llm.__file__).with_name("sql") / f"{query_name}.sql"
    return connection.sql(sql_path.read_text(encoding="utf-8")).to_arrow_table()
