"""Corpus table schemas and helpers for reading snapshots, tokenization, folds and label joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from skyledger.llm.sieve import bloom_filter_join
from skyledger.sources.snapshot import table_path

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a snapshot using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_label(
    df: DataFrame, labels: DataFrame, label_col: str, how: str = "inner"
) -> DataFrame:
    """Join the 0/1 column ``label_col`` from ``labels`` onto ``df`` as a boolean ``label``.

    Null labels are ignored. If a document has multiple labels, the maximum is used.
    """
    deduplicated_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col) > 0).alias("label"))
    )
    return bloom_filter_join(df, deduplicated_labels, "doc_id", how, labels.count())
