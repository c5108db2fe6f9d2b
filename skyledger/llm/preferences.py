"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is the prompt, which is rendered and tokenized once.
The remaining turns of each form its completion, with a loss mask over the assistant's tokens.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    nullif,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.tasks import WorkerSingleton, limit_arrow_batch_size
from skyledger.operators.joins import lookup_join
from skyledger.scratch import materialize_with_count

# Pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NULL_TURN_SENTINEL = 2**63 - 1
_ROWS_PER_SLOT = 16
_PAIR_BATCH_SIZE = 128
# The tokenizer's regex engine overflows its stack on a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 1 << 18
_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "prompt_turns": pa.int32(),
        "prompt": pa.string(),
        "chosen": pa.string(),
        "rejected": pa.string(),
        "prompt_ids": pa.list_(pa.int32()),
        "chosen_ids": pa.list_(pa.int32()),
        "rejected_ids": pa.list_(pa.int32()),
        "chosen_mask": pa.list_(pa.bool_()),
        "rejected_mask": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end``, newline.

    The two special tokens take the first ids after the vocabulary. Literal occurrences in a turn's
    text are tokenized as ordinary text, so they cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    ranks_path: str,
    template: ChatTemplate = ChatTemplate(),
    split_pattern: str = SPLIT_PATTERN,
    part_turns: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id``.

    Each pair yields the ``prompt``, ``chosen`` and ``rejected`` texts, their token ids from the
    tiktoken rank file at ``ranks_path``, and a loss mask per completion that covers the text and
    end token of the trained role's turns. ``is_trainable`` is true if both masks select a token.

    The prompt ends before the first turn number at which the conversations diverge, so identical
    conversations have empty completions and an unmatched one has an empty prompt. Null text is
    treated as empty, a null role becomes ``unknown``, and null turns sort last. Rows are
    deduplicated, and distinct rows with the same turn number are ordered by role and text. Rows
    with a null ``conv_id`` are dropped. Text is never truncated, but long whitespace runs are
    tokenized in chunks of 262,144 characters.

    Each output row covers ``part_turns`` turn numbers. Longer conversations are split into rows
    whose texts, ids and masks concatenate in ``part`` order. If more than 16 distinct rows share a
    turn number, each part covers proportionally fewer turn numbers, and the rows of a turn are
    hash-distributed over consecutive parts. This keeps even a malformed conversation from
    overloading a task.
    """
    turns_df = _prepare_turns(chosen, is_chosen=True).union(
        _prepare_turns(rejected, is_chosen=False)
    )
    divergence_df, pair_count = materialize_with_count(
        _find_divergence_points(turns_df)
    )
    side = when(col("is_chosen"), "chosen").otherwise("rejected")
    section = when(col("turn") >= col("fork"), side).when(col("is_chosen"), "prompt")
    limit_arrow_batch_size(chosen.sparkSession)
    rank_bytes = Path(ranks_path).read_bytes()
    renderer = WorkerSingleton(
        chosen.sparkSession, _Renderer, rank_bytes, split_pattern, *astuple(template)
    )
    turn_struct = struct("turn", "role", "text", "section")
    return (
        lookup_join(
            turns_df, divergence_df, ["conv_id"], "inner", table_rows=pair_count
        )
        .withColumn("section", section)
        .where(col("section").isNotNull())
        .groupBy("conv_id", _assign_part(part_turns).alias("part"))
        .agg(sort_array(collect_set(turn_struct)).alias("turns"))
        .mapInArrow(
            partial(_render_pairs, renderer=renderer), from_arrow_schema(_SCHEMA)
        )
        .withColumn(
            "is_trainable",
            array_contains("chosen_mask", True) & array_contains("rejected_mask", True),
        )
    )


def _prepare_turns(turns_df: DataFrame, is_chosen: bool) -> DataFrame:
    return turns_df.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        lit(is_chosen).alias("is_chosen"),
    )


def _content_hash() -> Column:
    return xxhash64("role", length("role"), "text")


def _find_divergence_points(turns_df: DataFrame) -> DataFrame:
    """Return each pair's first divergent turn, last turn and slots per turn (``places``)."""
    return (
        turns_df.groupBy("conv_id", "turn", _content_hash())
        .agg((bool_or("is_chosen") & bool_or(~col("is_chosen"))).alias("in_both"))
        .groupBy("conv_id", "turn")
        .agg(bool_and("in_both").alias("agrees"), count("*").alias("versions"))
        .groupBy("conv_id")
        .agg(
            F.min(when(~col("agrees"), col("turn"))).alias("fork"),
            F.max(nullif("turn", lit(_NULL_TURN_SENTINEL))).alias("last_turn"),
            ceil(F.max("versions") / _ROWS_PER_SLOT).alias("places"),
        )
    )


def _assign_part(slots_per_part: int) -> Column:
    """Compute a row's part number. Null turns start at the last slot of the numbered turns."""
    turn_slots = col("places").cast("decimal(18)")
    last_slot = zeroifnull("last_turn") * turn_slots + turn_slots - 1
    first_slot = when(col("turn") == _NULL_TURN_SENTINEL, last_slot).otherwise(
        col("turn") * turn_slots
    )
    return call_function(
        "div", first_slot + pmod(_content_hash(), "places"), lit(slots_per_part)
    )


class _Renderer:
    def __init__(self, rank_bytes: bytes, split_pattern: str, *template_fields: str):
        lines = map(bytes.split, rank_bytes.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encode_part = tiktoken.Encoding(
            "chat", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._template = ChatTemplate(*template_fields)
        self._start_id = max(ranks.values()) + 1
        self._line_feed = self._encode("\n")

    def render(self, turns: list[dict], section: str) -> dict:
        """Return the rendered text, token ids and loss mask for the turns in ``section``."""
        template = self._template
        rendered_turns = []
        token_ids = []
        mask = []
        for turn in turns:
            if turn["section"] == section:
                header_ids = [self._start_id, *self._encode(f"{turn['role']}\n")]
                body_ids = [*self._encode(turn["text"]), self._start_id + 1]
                is_trained_role = turn["role"] == template.trained_role
                rendered_turns.append(
                    f"{template.start}{turn['role']}\n{turn['text']}{template.end}\n"
                )
                token_ids += header_ids + body_ids + self._line_feed
                mask += [False] * len(header_ids) + [is_trained_role] * len(body_ids)
                mask += [False] * len(self._line_feed)
        return {
            section: "".join(rendered_turns),
            f"{section}_ids": token_ids,
            f"{section}_mask": mask,
        }

    def _encode(self, text: str) -> list[int]:
        if len(text) <= _MAX_WHITESPACE_RUN:
            return self._encode_part(text)
        whitespace_runs = re.finditer(r"\s+", text)
        split_points = (
            pos
            for run in whitespace_runs
            for pos in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
        )
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        return list(chain.from_iterable(map(self._encode_part, chunks)))


def _render_pairs(
    batches: Iterator[pa.RecordBatch], renderer: WorkerSingleton
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _PAIR_BATCH_SIZE):
            pairs = batch.slice(offset, _PAIR_BATCH_SIZE).to_pylist()
            for pair in pairs:
                pair["prompt_turns"] = sum(
                    turn["section"] == "prompt" for turn in pair["turns"]
                )
                for section in ("prompt", "chosen", "rejected"):
                    pair |= renderer.get().render(pair["turns"], section)
            yield pa.RecordBatch.from_pylist(pairs, _SCHEMA)
