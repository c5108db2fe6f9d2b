"""Tests for text normalization, lexicon matching and training. All toxic examples are synthetic."""

import pytest

from skyledger.llm.folding import fold
from skyledger.llm.toxicity import Lexicon, train_lexicon, score_toxicity
from tests.llm.support import (
    make_docs_df,
    make_labels_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "disguise",
    [
        "SLOBBER",
        "5l0bb3r",
        "$1obber",
        "ѕlоbbеr",
        "ｓｌｏｂｂｅｒ",
        "slob\u200bber",
        "“slobber”!!",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert fold(f"you,\n{disguise}") == fold("you slobber") == " you siobber "


@pytest.mark.parametrize(
    "disguise", ["PΗOΝΥ", "ᴘʜᴏɴʏ", "🅟🅗🅞🅝🅨", "🅿\ufe0f🅷🅾🅽🆈", "\u0336".join("phony ")]
)
def test_normalizes_greek_capitals_styled_letters_and_strikethrough(disguise):
    assert fold(f"so {disguise}") == " so phony "


def test_greek_normalization_is_case_insensitive():
    assert fold("ΝΥΝ Νυν") == fold("νυν νυν")


def test_normalization_preserves_numbers_and_accents():
    assert fold("505 cafés for $5!") == " 505 cafés for 5 "
    assert fold(None) == fold("...") == " "


def test_matching_respects_word_boundaries_stems_and_exceptions(spark):
    weights = {"trash": 1, "grob*": 0.5, "grobnik": 2, "go away": 1}
    lexicon = Lexicon(weights, ["trash can", "the grobe"])
    cases = {
        "Tr4sh!": (1, 1),
        "trashy ashtray, go home": (0, 0),
        "trash trash can": (1, 1),
        "the grobe, the grobes": (1, 0.5),
        "GROBNIK, go  away": (2, 3),
        "": (0, 0),
        None: (0, 0),
        f"{generate_text(0, 200_000)} trash": (1, 1),
    }
    docs = add_conflicting_columns(make_docs_df(spark, cases), "score matches")

    scored_df = score_toxicity(docs.union(docs), lexicon)

    scored_rows = collect_sorted_rows(
        scored_df, "doc_id", "matches", "density", "score"
    )
    assert scored_rows[::2] == scored_rows[1::2]
    for (text, (matches, weight)), (_, *actual) in zip(
        cases.items(), scored_rows[::2], strict=True
    ):
        density = 1000 * weight / (len((text or "").split()) + 100)
        assert actual == pytest.approx(
            [matches, density, density**2 / (density**2 + 16)]
        )


def test_trained_lexicon_generalizes_to_unseen_text_and_ignores_duplicates(spark):
    def make_toxic_text(seed: int, *insults: str) -> str:
        return " ".join(
            f"{generate_text((seed, insult), 30)} {insult}" for insult in insults
        )

    toxic = [make_toxic_text(n, "zork", f"grobn{'aeiou'[n % 5]}k") for n in range(30)]
    duplicates = [f"{make_toxic_text(0, 'zork', 'zork')} bystander words"] * 50
    clean = [generate_text(n, 80) for n in range(150)] + [
        "the grobnest fir",
        "a grobnest oak",
    ]
    docs = make_docs_df(spark, [*toxic, *duplicates, *clean, None, "unlabelled"])
    labels = make_labels_df(spark, "toxic", [1] * 80 + [0] * 152 + [1, None])

    lexicon = train_lexicon(
        add_conflicting_columns(docs, "label toxic"), labels.union(labels)
    )

    unseen = [
        make_toxic_text(99, "z0rk", "grobnyx"),
        make_toxic_text(99, "bystander", "bystander"),
        "grobnest, grobnest",
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_docs_df(spark, unseen), lexicon), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True, False, False]
    assert not train_lexicon(docs, labels.filter("toxic = 0")).weights
