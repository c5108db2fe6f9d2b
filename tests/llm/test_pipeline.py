"""Tests for the pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.scratch import materialize
from skyledger.sources.snapshot import table_path
from tests.llm.support import make_df, generate_text, add_conflicting_columns, words_of
from tests.support import collect_sorted_rows

SYLLABLES = {"aa": "ka ti mo ren pa", "bb": "schü ung ßa ei zu"}

EMPTY_TEXT_ROWS = [
    (100, None, "aa", "web", None),
    (101, "", None, None, 0),
    (102, " \n", "bb", "web", 2),
]
DUPLICATE_ROW = (103, generate_text(1, 60, SYLLABLES["aa"]), "aa", "books", None)
EDGE_CASE_ROWS = [
    *(
        (n, generate_text(n, 60, SYLLABLES["aa"]), "aa", "web", None)
        for n in [*range(20), 7]
    ),
    *(
        (n, generate_text(n, 60, SYLLABLES["bb"]), "bb", "books", None)
        for n in range(20, 40)
    ),
    *(
        (None, generate_text(seed, 60, SYLLABLES["aa"]), None, None, None)
        for seed in "xy"
    ),
    *EMPTY_TEXT_ROWS,
    DUPLICATE_ROW,
    (104, generate_text(104, 100_000, SYLLABLES["aa"]), "aa", "web", None),
]
CONFLICTING_COLUMNS = (
    "block bitmap label row place before component_id lang_pred ids copy _key _salt a.b"
)


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Return a function that runs one stage on edge-case rows that upstream stages would drop."""
    labels = [
        *((n, 1, None) for n in [*range(30), 7]),
        (None, 0, None),
        (31, None, None),
    ]
    make_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    docs_df = add_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["documents"], EDGE_CASE_ROWS), CONFLICTING_COLUMNS
    )
    return lambda name: materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    langs = {n: "bb" if n % 3 == 0 else "aa" for n in range(206)}
    texts = {n: generate_text(n, 100, SYLLABLES[lang]) for n, lang in langs.items()}
    # These texts are deliberately corrupted.
    corrupted_texts = {n: texts[n].replace(" ", "$$$ ") for n in range(0, 200, 5)}
    edge_case_texts = {
        200: None,
        201: "",
        202: "漢字",
        203: texts[1],
        204: f"{texts[2]} ka",
    }
    texts |= (
        corrupted_texts
        | edge_case_texts
        | {205: generate_text(205, 3000, SYLLABLES["aa"])}
    )
    langs[202] = None
    sources = ["web", "web", "books", None]
    rows = [(n, texts[n], langs[n], sources[n % 4], None) for n in [*texts, 7]]
    docs_df = add_conflicting_columns(
        make_df(spark, TABLE_SCHEMAS["documents"], rows), "kept score epoch size"
    )
    labels = [(n, int(n not in corrupted_texts), None) for n in range(120)]
    make_df(spark, TABLE_SCHEMAS["labels"], labels).write.parquet(
        table_path(str(tmp_path), "labels")
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns[5:] == ["kept", "score", "epoch", "size"]
        docs_df = results[name] = materialize(stage(spark, docs_df, str(tmp_path)))

    id_counts = {
        name: Counter(n for (n,) in collect_sorted_rows(df, "doc_id"))
        for name, df in results.items()
    }
    assert texts.keys() - id_counts["quality"].keys() == {*corrupted_texts, 200, 201}
    assert id_counts["quality"] - id_counts["language"] == Counter([202])
    assert id_counts["language"] - id_counts["near_duplicates"] == Counter([203, 204])
    word_counts = Counter()
    for source, text, n_chars in collect_sorted_rows(
        results["mixing"], "source", "text", "n_chars"
    ):
        word_counts[source] += len(text.split())
        assert n_chars == len(text)
    assert [
        round(8 * word_counts[s] / word_counts.total(), 2)
        for s in ("books", "web", None)
    ] == [5, 2, 1]
    assert (
        Counter(
            n for (n,) in collect_sorted_rows(docs_df.filter("start = 0"), "doc_id")
        )
        == id_counts["mixing"]
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", EMPTY_TEXT_ROWS),
        ("language", EMPTY_TEXT_ROWS),
        ("near_duplicates", [DUPLICATE_ROW]),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    on_odd_rows, name, dropped
):
    extra_values = ("clash",) * len(CONFLICTING_COLUMNS.split())

    retained_rows = Counter(map(tuple, on_odd_rows(name).collect()))

    assert retained_rows == Counter(
        row + extra_values for row in EDGE_CASE_ROWS if row not in dropped
    )


def test_mixing_edge_case_rows_preserves_total_word_count(on_odd_rows):
    mixed_df = on_odd_rows("mixing")

    word_counts = [
        len(words_of(text)) for (text,) in collect_sorted_rows(mixed_df, "text")
    ]
    assert sum(word_counts) == pytest.approx(
        sum(len(words_of(row[1])) for row in EDGE_CASE_ROWS), abs=2
    )
    assert min(word_counts) > 0 and mixed_df.columns[5:] == CONFLICTING_COLUMNS.split()


def test_packing_emits_separate_pieces_for_each_edge_case_row(on_odd_rows):
    pieces = collect_sorted_rows(
        on_odd_rows("packing"), "doc_id", "copy", "doc_tokens", "length"
    )

    packed_lengths = Counter()
    for *doc_key, length in pieces:
        packed_lengths[tuple(doc_key)] += length
    assert all(
        length == doc_tokens for (*_, doc_tokens), length in packed_lengths.items()
    )
    assert Counter(doc_id for doc_id, *_ in packed_lengths) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
