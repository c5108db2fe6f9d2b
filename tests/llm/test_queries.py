"""Tests for the corpus queries on sample and empty snapshots."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from skyledger.llm import queries
from skyledger.llm.__main__ import QUERIES, main
from skyledger.llm.corpus import read_corpus_table
from skyledger.session import SETTINGS
from tests.llm.support import run_reference_sql
from tests.support import assert_same_rows, get_physical_plan


def share(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_reference_sql(query.__name__, data_dir)

    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )

    assert share(held_out_df, "lang_pred = lang") > 0.98


def test_predicts_toxicity_of_held_out_documents(spark, data_dir):
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )

    assert share(held_out_df, "predicted = toxic") > 0.96


@pytest.mark.parametrize("query", [queries.resampled_documents, queries.rule_verdicts])
def test_keeps_high_quality_and_drops_low_quality_documents(spark, data_dir, query):
    result_df = query(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )

    assert share(result_df.filter("quality = 1"), "kept") > 0.95
    assert share(result_df.filter("quality = 0"), "kept") < 0.05


@pytest.mark.parametrize("query", QUERIES.values())
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)

    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in get_physical_plan(result_df)
    assert result_df.collect() == []


def test_cli_writes_query_result(spark, data_dir, tmp_path, monkeypatch):
    # The CLI reuses the test SparkSession and must not override its time zone.
    monkeypatch.delitem(SETTINGS, "spark.sql.session.timeZone")

    main(["source_mix", data_dir, "--output", f"{tmp_path}/mix"])

    total_size, total_sampled = (
        spark.read.parquet(f"{tmp_path}/mix").agg(F.sum("size"), F.sum("taken")).first()
    )
    assert total_sampled == pytest.approx(total_size, abs=10)
