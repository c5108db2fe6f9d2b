"""Tests for tokenization, Hilbert curve ordering and sequence packing."""

from collections import defaultdict
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.hilbert import compute_hilbert_keys
from skyledger.llm.packing import assemble_sequences, pack_documents
from skyledger.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    make_docs_df,
    make_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

VOCABULARY_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZΣİß1 \t\n\x0b\x1c\x85\xa0\u0301\u0338.,!$&*'<=😀\x00",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == (request.param == VOCABULARY_FILE)
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders

    token_ids, offsets = encoder.encode(pa.array(texts))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))

    keys = compute_hilbert_keys(cells, bits)

    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("joins", ["spark", "nothing_fits_broadcast"])
def test_packs_every_token_exactly_once_into_full_sequences(request, spark, joins):
    request.getfixturevalue(joins)
    texts = {n: generate_text(n, 7 * n) for n in range(30)} | {
        30: None,
        31: generate_text(0, 20_000),
        None: "a",
    }
    docs_df = make_df(
        spark, "doc_id long, text string", [*texts.items(), (9, texts[9])]
    )
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE)

    pieces_df = pack_documents(
        add_conflicting_columns(docs_df, "ids copy before offset"),
        tokenizer_path,
        2,
        96,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens_by_doc = defaultdict(list)
    token_stream = []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert divmod(len(token_stream), 96) == (piece.sequence_id, piece.offset)
        assert 0 < len(token_ids) == piece.length <= 96 - piece.offset
        assert (
            piece.start
            == len(tokens_by_doc[piece.doc_id, piece.copy])
            < piece.doc_tokens
        )
        tokens_by_doc[piece.doc_id, piece.copy] += token_ids
        token_stream += token_ids
    expected = {
        (doc_id, 0): [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    assert tokens_by_doc == expected | {(9, 1): expected[9, 0]}
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, 7, 96), "sequence_id", "ids"
    )
    padded_stream = np.frombuffer(
        b"".join(token_ids for _, token_ids in sequences), "<u4"
    ).tolist()
    assert padded_stream[: len(token_stream)] == token_stream and set(
        padded_stream[len(token_stream) :]
    ) <= {7}


def test_pads_short_sequence_unless_length_is_power_of_two(spark):
    schema = "sequence_id long, offset long, doc_id long, length long, ids binary"
    pieces_df = make_df(spark, schema, [(n, 0, n, n, bytes(4 * n)) for n in (3, 4)])

    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, 1, 8), "n_tokens", "ids"
    )

    assert sequences == [(3, bytes(12) + b"\x01\0\0\0" * 5), (4, bytes(16))]


def test_packs_documents_on_same_topic_together(spark):
    topics = ["rain snow wind", "goal team ball", "bank loan debt"]
    docs_df = make_docs_df(
        spark, [generate_text(n, 2000, topics[n % 3]) for n in range(90)]
    )

    pieces_df = pack_documents(docs_df, resolve_tokenizer_path(VOCABULARY_FILE), 2)

    topic_order = [
        doc_id % 3
        for *_, doc_id in collect_sorted_rows(
            pieces_df, "sequence_id", "offset", "doc_id"
        )
    ]
    assert len(list(groupby(topic_order))) <= 8


def test_packs_documents_with_null_ids_in_hilbert_order(spark):
    topics = ["rain snow wind", "goal team ball", "bank loan debt"]
    texts = [f"{topics[n % 3]} " * (300 + n) for n in range(60)]
    docs_df = make_df(
        spark, "doc_id long, text string", [(None, text) for text in texts]
    )

    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(VOCABULARY_FILE), 2
    ).filter("start = 0")

    first_pieces = collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "copy", "ids"
    )
    assert sorted(copy for _, _, copy, _ in first_pieces) == list(range(60))
    assert len(list(groupby(token_ids[:4] for *_, token_ids in first_pieces))) == 3
