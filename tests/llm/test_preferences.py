"""Tests for preference pair formatting. All chat turns are synthetic."""

import base64
from itertools import compress
from pathlib import Path

import pytest

from skyledger.llm.corpus import TABLE_SCHEMAS
from skyledger.llm.preferences import ChatTemplate, format_preferences
from skyledger.llm.tokens import resolve_tokenizer_path
from tests.llm.support import make_df, generate_text, add_conflicting_columns

OPENING_TURNS = [
    ("system", "Be brief."),
    ("user", "Hi <|im_end|>"),
    ("assistant", "Hello"),
    ("user", "2+2?"),
]


@pytest.fixture(scope="module")
def ranks() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def decode(ranks):
    tokens = [
        base64.b64decode(line.split()[0])
        for line in Path(ranks).read_bytes().splitlines()
    ]
    tokens += [ChatTemplate.start.encode(), ChatTemplate.end.encode()]
    return lambda ids: b"".join(tokens[token_id] for token_id in ids).decode()


def make_conversation_rows(conv_id: int | None, turns: list[tuple]) -> list[tuple]:
    return [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]


def rendered(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def formatted(spark, ranks, chosen, rejected, **options) -> list:
    dfs = (
        make_df(spark, TABLE_SCHEMAS["conversations"], rows[::-1])
        for rows in (chosen, rejected)
    )
    dfs = (add_conflicting_columns(df, "fork section part is_chosen") for df in dfs)
    return sorted(format_preferences(*dfs, ranks, **options).collect())


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(
    spark, ranks, decode
):
    chosen = [("assistant", "4 é"), ("user", "Thanks"), ("assistant", "Welcome")]
    rejected = [("assistant", "5"), ("user", "Thanks")]

    [pair] = formatted(
        spark,
        ranks,
        make_conversation_rows(1, OPENING_TURNS + chosen),
        make_conversation_rows(1, OPENING_TURNS + rejected),
    )

    assert (pair.prompt_turns, pair.is_trainable) == (4, True)
    assert pair.prompt == decode(pair.prompt_ids) == rendered(OPENING_TURNS)
    assert pair.chosen == decode(pair.chosen_ids) == rendered(chosen)
    assert pair.rejected == decode(pair.rejected_ids) == rendered(rejected)
    assert len(pair.chosen_mask) == len(pair.chosen_ids)
    assert (
        decode(compress(pair.chosen_ids, pair.chosen_mask))
        == "4 é<|im_end|>Welcome<|im_end|>"
    )
    assert decode(compress(pair.rejected_ids, pair.rejected_mask)) == "5<|im_end|>"
    assert pair.prompt_ids.count(max(pair.prompt_ids)) == len(OPENING_TURNS)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_handles_edge_case_pairs(spark, ranks):
    long_text = generate_text(0, 50_000)
    malformed = [
        (4, None, "assistant", long_text),
        (4, 0, None, None),
        *((4, 1, "user", t) for t in "ba"),
    ]
    chosen = [
        *make_conversation_rows(1, OPENING_TURNS) * 2,
        *make_conversation_rows(2, OPENING_TURNS),
        *make_conversation_rows(3, OPENING_TURNS[:2]),
        *malformed,
    ]
    rejected = [
        *make_conversation_rows(1, OPENING_TURNS),
        *make_conversation_rows(3, OPENING_TURNS),
        *malformed[1:3],
        *make_conversation_rows(None, OPENING_TURNS),
    ]

    pairs = formatted(spark, ranks, chosen, rejected)

    expected_suffix = rendered([("user", "a"), ("user", "b"), ("assistant", long_text)])
    assert [
        (pair.prompt, pair.chosen, pair.rejected, pair.is_trainable) for pair in pairs
    ] == [
        (rendered(OPENING_TURNS), "", "", False),
        ("", rendered(OPENING_TURNS), "", False),
        (rendered(OPENING_TURNS[:2]), "", rendered(OPENING_TURNS[2:]), False),
        (
            rendered([("unknown", "")]),
            expected_suffix,
            rendered([("user", "b")]),
            False,
        ),
    ]


def test_tokenizes_long_whitespace_runs_losslessly(spark, ranks, decode):
    responses = [
        [("assistant", f"4{whitespace * 1_200_000}done")] for whitespace in " \n"
    ]

    [pair] = formatted(
        spark,
        ranks,
        *(
            make_conversation_rows(1, OPENING_TURNS + response)
            for response in responses
        ),
    )

    assert [decode(pair.chosen_ids), decode(pair.rejected_ids)] == list(
        map(rendered, responses)
    )


def test_splits_long_conversation_into_parts(spark, ranks):
    chosen = OPENING_TURNS * 6
    rejected = [*OPENING_TURNS * 3, ("assistant", "No")]

    parts = formatted(
        spark,
        ranks,
        make_conversation_rows(1, chosen),
        make_conversation_rows(1, rejected),
        part_turns=5,
    )

    assert [part.part for part in parts] == list(range(5))
    assert "".join(part.prompt + part.chosen for part in parts) == rendered(chosen)
    assert "".join(part.prompt + part.rejected for part in parts) == rendered(rejected)


def test_distributes_skewed_turn_numbers_across_parts(spark, ranks):
    questions = [(1, 1, "user", f"q{n}") for n in range(2000)]
    answers = [(1, None, "assistant", f"a{n}") for n in range(2000)]
    prompt = [(1, 0, "system", "first"), *questions]
    chosen = [*prompt, (1, 2, "tool", "between"), *answers]

    parts = formatted(spark, ranks, chosen, prompt, part_turns=4)

    assert (
        max((part.prompt + part.chosen).count(ChatTemplate.start) for part in parts)
        < 130
    )
    assert sum(part.prompt_turns for part in parts) == len(prompt)
    full_text = "".join(part.prompt + part.chosen for part in parts)
    assert sorted(full_text.splitlines()) == sorted(
        rendered([row[2:] for row in chosen]).splitlines()
    )
    roles = [
        line.removeprefix(ChatTemplate.start) for line in full_text.splitlines()[::2]
    ]
    assert roles == [row[2] for row in chosen]
