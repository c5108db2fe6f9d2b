"""Tests for SuperMinHash and near-duplicate clustering against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import arrays, superminhash
from skyledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    make_docs_df,
    make_df,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_edge_case_corpus() -> list[str | None]:
    original = generate_text("original", 150)
    passage = generate_text("passage", 100)
    long_text = generate_text("long", 30_000)
    edit_chain = [generate_text("chain", 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        *(apply_random_edits(original, n % 8, n) for n in range(70)),
        *(f"{passage} {generate_text(n, 3 * n)}" for n in range(1, 30)),
        *edit_chain,
        # Sharing 17 of 20 shingles puts the Jaccard similarity exactly at the threshold.
        *(" ".join(unique_words[:size]) for size in (22, 19, 16)),
        *(
            None,
            None,
            "",
            " \n",
            "One",
            "one\t",
            "one two",
            "ONE  two",
            "É",
            "é",
            "one\xa0two",
        ),
        *(
            long_text,
            apply_random_edits(long_text, 300, 0),
            apply_random_edits(long_text, 3000, 1),
        ),
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    ("joins", "block"), [("spark", 1 << 19), ("nothing_fits_broadcast", 1024)]
)
def test_clusters_match_brute_force(request, spark, joins, block):
    request.getfixturevalue(joins)
    texts = make_edge_case_corpus()
    docs_df = add_conflicting_columns(
        make_docs_df(spark, texts), "n_shingles component_id kept pivot bucket"
    )

    clusters_df = find_near_duplicates(
        docs_df, shingle_words=3, similarity=0.85, block_shingles=block
    )

    assert collect_sorted_rows(clusters_df) == brute_force_near_duplicates(texts, 3, 85)


@pytest.mark.parametrize("joins", ["spark", "nothing_fits_broadcast"])
def test_deduplication_preserves_extra_columns_repeated_rows_and_null_ids(
    request, spark, joins
):
    request.getfixturevalue(joins)
    text = generate_text(1, 200)
    rows = [
        ("a", 3, text),
        ("a", 3, text),
        ("b", 4, apply_random_edits(text, 2, 0)),
        ("c", None, text),
    ]
    docs_df = make_df(
        spark, "kept string, doc_id long, text string", [*rows, ("d", 5, None)]
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "kept", "doc_id") == [
        ("a", 3),
        ("a", 3),
        ("c", None),
        ("d", 5),
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_trials = 400
    num_shared = 40
    num_exclusive = 20
    hashes = arrays.hash_uint64(
        np.arange(1, num_trials * 80 + 1, dtype=np.uint64)
    ).reshape(num_trials, -1)
    offsets = np.arange(num_trials + 1) * (num_shared + num_exclusive)
    signatures_a = superminhash.compute_signatures(
        hashes[:, num_exclusive:].ravel(), offsets
    )
    signatures_b = superminhash.compute_signatures(
        hashes[:, :-num_exclusive].ravel(), offsets
    )

    estimates = (signatures_a == signatures_b).mean(axis=1)

    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / superminhash.SIGNATURE_LENGTH


def test_early_termination_matches_minimum_of_per_element_signatures():
    elements, offsets = superminhash.compute_shingle_sets(
        pa.array([generate_text(1, 300), None, "x"]), 2
    )

    element_signatures = superminhash.compute_signatures(
        elements, np.arange(len(elements) + 1)
    )

    assert (
        superminhash.compute_signatures(elements, offsets)[0]
        == element_signatures[: offsets[1]].min(axis=0)
    ).all()
    assert sorted(element_signatures[0] >> 56) == list(
        range(superminhash.SIGNATURE_LENGTH)
    )


def test_pairs_at_similarity_threshold_share_an_lsh_band():
    hashes = arrays.hash_uint64(np.arange(1, 40_001, dtype=np.uint64)).reshape(-1, 20)
    rows_per_band = superminhash.choose_rows_per_band(0.85, 1e-5)

    def get_band_keys(set_size: int) -> np.ndarray:
        signatures = superminhash.compute_signatures(
            hashes[:, :set_size].ravel(), np.arange(len(hashes) + 1) * set_size
        )
        return superminhash.compute_band_keys(signatures, rows_per_band)

    assert (get_band_keys(20) == get_band_keys(17)).any(axis=1).all()
