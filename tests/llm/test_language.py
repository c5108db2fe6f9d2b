"""Tests for language identification, using synthetic languages."""

import pytest

from skyledger.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    make_docs_df,
    make_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

SYLLABLES = {"aa": "ka ti mo ren", "bb": "schü ung ßa ei", "cc": "жа ло ны вер"}


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (lang, generate_text(n, 50, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    edge_case_rows = [
        ("bb", "katitikamo"),
        ("aa", None),
        (None, "漢字 漢字"),
        ("dd", "123"),
    ]
    return add_conflicting_columns(
        make_df(spark, "lang string, text string", rows + edge_case_rows),
        "word count key",
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_language_model(lessons)


def test_known_words_take_precedence_and_unseen_words_use_backoff(
    spark, model, tmp_path
):
    cases = {
        "katitikamo": "bb",
        "katitikamoren": "aa",
        "ЖАЛОНЫВЕРЖА!": "cc",
        "xüx": "bb",
        f"{generate_text(0, 10, SYLLABLES['aa'])} {generate_text(0, 200_000, SYLLABLES['cc'])}": "cc",
        "漢字": "aa",
        "12 — 34 \u0301": "und",
        "": "und",
        None: "und",
    }
    model.save(spark, f"{tmp_path}/model")
    docs_df = add_conflicting_columns(
        make_docs_df(spark, cases), "lang lang_pred score"
    )

    predictions_df = identify_languages(
        docs_df, LanguageModel.load(spark, f"{tmp_path}/model")
    )

    _, languages, scores = zip(
        *collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert list(languages) == list(cases.values())
    assert min(scores[:5]) > 0.5 and scores[5:] == pytest.approx([1 / 3, 0, 0, 0])


def test_filter_keeps_only_confident_predictions_of_requested_languages(spark, model):
    docs_df = make_docs_df(spark, ["kati moren", "schüung", "漢字", None])

    assert collect_sorted_rows(
        filter_by_language(docs_df.union(docs_df), model), "doc_id"
    ) == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_rows(filter_by_language(docs_df, model, ["bb"])) == [
        (1, "schüung")
    ]


def test_model_respects_size_limit_and_empty_model_predicts_undetermined(
    spark, lessons
):
    small_model = train_language_model(lessons, model_size=150)
    empty_model = train_language_model(lessons.limit(0))
    docs_df = make_docs_df(
        spark, [generate_text("new", 20, syllables) for syllables in SYLLABLES.values()]
    )

    assert 0 < small_model.features.num_rows <= 150
    predictions_df = identify_languages(docs_df, small_model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(SYLLABLES)
    )
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )
