"""Mix sources to target weights with exact word counts.

Each source is allocated a word budget, filled by full epochs followed by one partial epoch. The
partial epoch takes documents in seeded hash order and truncates the document at the cutoff. Finding
the cutoff requires a range sort and prefix sums over ids and sizes. The resulting plan has one small
row per source, which determines every document's contribution, so text is never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.corpus import WORD_PATTERN
from skyledger.llm.prefix_sums import with_prefix_sums
from skyledger.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

# One row per source is collected and broadcast, so a corpus with more sources is rejected.
MAX_SOURCES = 100_000

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_BUDGET_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.int64(),
        "source_start": pa.int64(),
        "cut_at": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """Document word counts, plus each source's full epoch count and partial-epoch cutoff."""

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's size and target."""
        planned = self._beside_plan(self.sizes, col("size"))
        words_taken = col("epochs") * col("size") + col("last_words")
        return planned.select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "row.source",
        )

    def apply(self, docs: DataFrame, epoch_column: str | None = "epoch") -> DataFrame:
        """Return the mixed corpus, repeating each document once per epoch that includes it.

        Epochs are numbered from 0. The document at a source's cutoff is truncated at a word
        boundary. Documents with no words contribute nothing to the budget and are dropped.
        """
        num_copies = col("epochs") + least(col("last_words"), lit(1))
        exploded = self._beside_plan(docs, word_count(col("text"))).withColumn(
            "epoch",
            explode(
                when(
                    (col("size") > 0) & (num_copies > 0),
                    sequence(lit(0), num_copies - 1),
                )
            ),
        )
        is_truncated = (col("epoch") == col("epochs")) & (
            col("last_words") < col("size")
        )
        prefix_words = F.slice(
            split("row.text", _WORD_END_PATTERN), 1, col("last_words").cast("int")
        )
        text = when(is_truncated, array_join(prefix_words, "")).otherwise(
            col("row.text")
        )
        row = col("row").withField("text", text)
        if epoch_column:
            row = row.withField(epoch_column, col("epoch"))
        return exploded.select(row.alias("row")).select("row.*")

    def _beside_plan(self, df: DataFrame, size: Column) -> DataFrame:
        """Join each ``row`` to its source's plan and add ``last_words``, its partial-epoch words."""
        keyed = df.select(
            struct("*").alias("row"),
            size.alias("size"),
            _place(self.seed).alias("place"),
        )
        partial_epoch_words = (
            when(col("place") < col("cut_place"), col("size"))
            .when(
                col("place") == col("cut_place"), expr("size * cut_words div cut_size")
            )
            .otherwise(0)
        )
        join_condition = col("row.source").eqNullSafe(col("source"))
        return keyed.join(broadcast(self.sources), join_condition).withColumn(
            "last_words", partial_epoch_words
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) in proportion to ``weights``.

    ``weights`` maps each source to its weight, or is a function that builds that mapping from the
    sources sorted by code point, nulls last. Null is treated as a regular source, and sources
    without a weight are excluded. ``total_words`` defaults to the corpus word count.

    Rows with a duplicate ``doc_id`` (including null) within a source are all counted and share a
    sort key. If the cutoff falls on that key, the remaining budget is split among them in
    proportion to size, with each share rounded down.
    """
    sizes = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    source_sizes = _collect_source_sizes(sizes)
    targets = compute_source_targets(
        source_sizes,
        weights(list(source_sizes)) if callable(weights) else weights,
        sum(source_sizes.values()) if total_words is None else total_words,
        max_epochs,
    )
    budgets = docs.sparkSession.createDataFrame(_compute_budgets(source_sizes, targets))
    cutoffs = _find_cutoff_documents(sizes, budgets, seed)
    sources = budgets.join(cutoffs, col("source").eqNullSafe(col("cut_source")), "left")
    return MixPlan(sizes, materialize(sources.drop("cut_source")), seed)


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, total_words: int, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``total_words`` by weight, redistributing any excess over a source's ``max_epochs``."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a source's weight must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total_words)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def round_robin_weights(*weights: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function for :func:`plan_mix` that assigns ``weights`` to sources round-robin."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _place(seed: int) -> Column:
    return struct(xxhash64(lit(seed), "doc_id").alias("key"), "doc_id")


def _collect_source_sizes(sizes: DataFrame) -> dict[Source, int]:
    totals = sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _compute_budgets(
    sizes: Mapping[Source, int], targets: Mapping[Source, Fraction]
) -> pa.Table:
    """Compute each source's epochs and its start and cutoff word offsets in the concatenated corpus."""
    rows, start = [], 0
    for source, size in sizes.items():
        epochs, remainder = divmod(round(targets[source]), size or 1)
        row = (source, size, float(targets[source]), epochs, start, start + remainder)
        rows.append(dict(zip(_BUDGET_SCHEMA.names, row)))
        start += size
    return pa.Table.from_pylist(rows, _BUDGET_SCHEMA)


def _find_cutoff_documents(
    sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find the document containing word offset ``cut_at`` for each non-empty source."""
    keyed_sizes = (
        sizes.filter(col("size") > 0)
        .groupBy(col("source").alias("cut_source"), "doc_id")
        .agg(F.sum("size").alias("cut_size"))
        .join(broadcast(budgets), col("cut_source").eqNullSafe(col("source")))
        .select(
            "cut_source",
            "source_start",
            _place(seed).alias("cut_place"),
            "cut_size",
            "cut_at",
        )
    )
    return (
        with_prefix_sums(keyed_sizes, ["source_start", "cut_place"], col("cut_size"))
        .withColumn("cut_words", col("cut_at") - col("before"))
        .filter((col("cut_words") >= 0) & (col("cut_words") < col("cut_size")))
        .select("cut_source", "cut_place", "cut_size", "cut_words")
    )
