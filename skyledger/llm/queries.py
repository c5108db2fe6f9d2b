"""Queries that run each corpus operator on a full snapshot. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skyledger.llm import (
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    resampling,
    toxicity,
    warc,
)
from skyledger.llm.corpus import in_fold, read_corpus_table
from skyledger.llm.tokens import resolve_tokenizer_path
from skyledger.scratch import new_scratch_path

SOURCE_WEIGHTS = mixing.round_robin_weights(5, 2, 1)
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicates as revisit records, and read back their metadata."""
    chunks = warc.build_page_chunks(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_chunks(chunks, new_scratch_path(spark, "archives"))
    return warc.describe_records(warc.read_chunks(archives)).select(
        warc.header_field(warc.PAGE_ID_FIELD).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.header_field(warc.PAGE_ID_FIELD, "original_header")
        .cast("long")
        .alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over three-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs_df, shingle_words=3, similarity=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix the size of the corpus."""
    return mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).shares()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % 20 == 0)
    return neighbours.build_index(embeddings_df).search(queries_df, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity using a lexicon trained with one of five folds held out."""
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.train_lexicon(docs_df, labels_df)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", "held_out", "score", predicted, "matches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with one of four folds held out."""
    docs_df = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language.train_language_model(docs_df.filter(~col("held_out")))
    return language.identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality documents and flag the sampled rows."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resampling.resample_for_quality(docs_df, labels_df)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned quality rules."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.train_and_apply_rules(docs_df, labels_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's location and id checksum."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    pieces_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
