"""Pipeline from raw documents to packed training sequences, using ``skyledger.llm`` operators.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from skyledger.llm import language, mixing, near_duplicates, packing, resampling
from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, SOURCE_WEIGHTS
from skyledger.llm.tokens import resolve_tokenizer_path
from skyledger.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards the good labels, dropping texts with no tokens."""
    return resampling.filter_by_resampling(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts confidently classified by a language model trained on the ``lang`` column.

    Texts with no letters are dropped. The result is empty if no document has a ``lang``.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% similarity of five-word shingles.

    Texts with no words are never clustered. Rows that share an id are kept or dropped together.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per sampled document per epoch.

    Texts with no words are dropped, null is its own source, and ``n_chars`` reflects truncation.
    """
    mixed = mixing.plan_mix(docs, SOURCE_WEIGHTS).apply(docs, epoch_column=None)
    return mixed.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces of 4,096-token sequences with token ids."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's ``documents`` table and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
