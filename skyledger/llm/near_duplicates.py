"""Near-duplicate detection using SuperMinHash LSH banding, exact verification and union-find.

1. Compute each document's signature once. Documents with identical shingle sets are linked to the
   one with the smallest id, which represents them in later steps.
2. Select a pivot for each LSH bucket: the member with the most collisions across all bands, which
   in a group of edited copies is the one closest to the original. The members of a pivot's buckets
   form its candidate group, and each is compared with the pivot. This is linear in the group size
   and finds nearly all of the connected components.
3. Two candidates can match each other without both matching the pivot, so if a candidate group
   still spans several components, compare members across those components too. Documents with too
   many unique shingles cannot match and are pruned first, which eliminates those that only share
   a passage.

Bucket sizes are not capped and candidate pairs are never materialized. Candidate groups are split
into blocks of bounded size. Each task compares the full shingle sets of two blocks (a tile) and
returns only a spanning forest of the edges. The resulting components are the same as, or coarser
than, those from verifying every pair in every bucket.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import arrays, superminhash
from skyledger.llm.sieve import bloom_filter_join
from skyledger.llm.tasks import make_text_udf
from skyledger.operators.components import connected_components_with_count, union_find
from skyledger.operators.joins import compute_salt_counts, lookup_join, salted_join
from skyledger.scratch import materialize, materialize_with_count

_FINGERPRINT_COLUMNS = ["n_shingles", "sum_a", "sum_b"]
# A block is full at this many documents, even if their shingle sets are small.
_DOCS_PER_BLOCK = 1024
# Pivot comparisons replicate only the pivot, so shrinking blocks by this factor is nearly free.
_PIVOT_BLOCK_SPLIT = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_miss_rate: float = 1e-5,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` per document.

    Documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    There are no false positives. Banding misses a pair at the threshold with probability
    ``max_miss_rate``, and more similar pairs far less often. Each task holds two blocks of about
    ``block_shingles`` eight-byte shingles.

    Documents with no words never match. Rows with the same ``doc_id`` are treated as one node and
    are all returned with the same group. Rows with a null id are not grouped and are always kept.
    """
    signatures, groups, count = _find_duplicate_groups(
        docs, shingle_words, similarity, max_miss_rate, block_shingles
    )
    component = coalesce("component_id", "doc_id")
    return lookup_join(
        signatures, groups, ["doc_id"], table_rows=count, hot_keys=False
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_miss_rate: float = 1e-5,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as ``kept``."""
    _, groups, count = _find_duplicate_groups(
        docs, shingle_words, similarity, max_miss_rate, block_shingles
    )
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return bloom_filter_join(docs, duplicate_ids, "doc_id", "left_anti", count).select(
        docs["*"]
    )


def _find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    max_miss_rate: float,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return all signatures, grouped documents' ``component_id``, and an upper bound on their count."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and a similarity lies above 0 and up to 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    docs = docs.select(col("doc_id").cast("long"), "text")
    signatures = _compute_signatures(
        docs,
        shingle_words,
        superminhash.choose_rows_per_band(similarity, max_miss_rate),
    )
    representatives, exact_edges = _split_exact_duplicates(signatures)
    candidate_groups, candidate_ids, candidate_count = _find_candidate_groups(
        representatives
    )
    verifier = _CandidateVerifier(
        _build_shingle_sets(docs, candidate_ids, candidate_count, shingle_words),
        candidate_count,
        threshold,
        block_shingles,
    )

    first_pass, first_count = connected_components_with_count(
        exact_edges.union(verifier.pivot_links(candidate_groups))
    )
    first_pass = first_pass.toDF("doc_id", "node")
    labelled = lookup_join(
        candidate_groups, first_pass, ["doc_id"], table_rows=first_count, hot_keys=False
    )
    labelled = labelled.withColumn("node", coalesce("node", "doc_id"))
    second_pass, second_count = connected_components_with_count(
        verifier.remaining_links(labelled)
    )

    # First-pass components are labelled with a member's id, so labels never collide with other ids.
    members = first_pass.union(second_pass.select("node", "node")).distinct()
    members, count = materialize_with_count(
        lookup_join(members, second_pass, ["node"], table_rows=second_count).select(
            "doc_id", coalesce("component", "node").alias("component")
        )
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = lookup_join(members, min_ids, ["component"], "inner", table_rows=count)
    return signatures, groups.select("doc_id", "component_id"), count


def _compute_signatures(
    docs: DataFrame, shingle_words: int, rows_per_band: int
) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.compute_shingle_sets(texts, shingle_words)
        band_keys = superminhash.compute_band_keys(
            superminhash.compute_signatures(shingles, offsets), rows_per_band
        )
        return arrays.to_struct_array(
            n_shingles=np.diff(offsets),
            sum_a=arrays.row_sums(shingles, offsets).view(np.int64),
            sum_b=arrays.row_sums(arrays.hash_uint64(shingles), offsets).view(np.int64),
            buckets=arrays.to_list_array(
                band_keys.ravel(), np.arange(len(offsets)) * band_keys.shape[1]
            ),
        )

    signature_udf = make_text_udf(
        compute_batch_signatures,
        "n_shingles long, sum_a long, sum_b long, buckets array<long>",
    )
    signatures = docs.select("doc_id", signature_udf("text").alias("signature"))
    return materialize(signatures.select("doc_id", "signature.*"))


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per shingle set, and edges to documents with its 128-bit digest."""
    signatures = signatures.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    duplicate_fingerprints, count = materialize_with_count(
        signatures.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("source"), F.count("*").alias("count"))
        .filter(col("count") > 1)
        .drop("count")
    )
    joined = lookup_join(
        signatures, duplicate_fingerprints, _FINGERPRINT_COLUMNS, table_rows=count
    )
    is_duplicate = coalesce("source", "doc_id") != col("doc_id")
    edges = joined.filter(is_duplicate).select("source", col("doc_id").alias("target"))
    return joined.filter(~is_duplicate), edges


def _find_candidate_groups(
    representatives: DataFrame,
) -> tuple[DataFrame, DataFrame, int]:
    """Return candidates per ``pivot``, the ids of all documents sharing a bucket, and their count."""
    bucket_entries = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    salt_counts = compute_salt_counts(shared_buckets, ["bucket"])
    members = materialize(
        salted_join(bucket_entries, shared_buckets, ["bucket"], shards_of=salt_counts)
        .withColumn("mates", F.sum("count").over(Window.partitionBy("doc_id")))
        .drop("count")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("mates", "doc_id"))["doc_id"].alias("pivot")
    )
    candidate_groups = materialize(
        salted_join(members, pivots, ["bucket"], shards_of=salt_counts)
        .filter(col("doc_id") != col("pivot"))
        .select("pivot", "doc_id", "n_shingles")
        .distinct()
    )
    return candidate_groups, *materialize_with_count(
        members.select("doc_id").distinct()
    )


def _build_shingle_sets(
    docs: DataFrame, candidate_ids: DataFrame, count: int, shingle_words: int
) -> DataFrame:
    def compute_batch_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.compute_shingle_sets(texts, shingle_words)
        return arrays.to_list_array(shingles.view(np.int64), offsets)

    candidate_docs = bloom_filter_join(
        docs, candidate_ids, "doc_id", "left_semi", count
    )
    shingles = make_text_udf(compute_batch_shingles, "array<long>")("text")
    return materialize(candidate_docs.select("doc_id", shingles.alias("shingles")))


class _CandidateVerifier:
    """Verifies matches within candidate groups using the full shingle sets of ``count`` documents."""

    def __init__(
        self,
        shingle_sets: DataFrame,
        count: int,
        threshold: Fraction,
        block_shingles: int,
    ):
        self._sets = shingle_sets
        self._count = count
        self._threshold = threshold
        self._block_load = block_shingles
        self._load = col("n_shingles") + block_shingles // _DOCS_PER_BLOCK

    def pivot_links(self, candidate_groups: DataFrame) -> DataFrame:
        """Return edges connecting pivots and their matching candidates."""
        layout = materialize(
            candidate_groups.groupBy("pivot").agg(
                self._blocks(F.sum(self._load) * _PIVOT_BLOCK_SPLIT).alias("blocks")
            )
        )
        members = lookup_join(
            candidate_groups, layout, ["pivot"], "inner", table_rows=self._count
        ).select("pivot", "doc_id", *[_assign_block(col("blocks")) + 1] * 2)
        pivots = layout.select(
            "pivot", "pivot", lit(0), _explode_range(lit(1), col("blocks"))
        )
        tiles = members.union(pivots).toDF("pivot", "doc_id", "block", "right")
        return self._links(tiles.withColumns({"left": lit(0), "node": col("doc_id")}))

    def remaining_links(self, candidate_groups: DataFrame) -> DataFrame:
        """Return edges between components (the ``node`` column) within each candidate group.

        A group's largest component gets dedicated blocks, which are never compared with each other.
        A few outliers next to a very large component therefore cost only one more pass over it.
        """
        members = materialize(self._may_still_match(candidate_groups))
        component_loads = members.groupBy("pivot", "node").agg(
            F.sum(self._load).alias("load")
        )
        layout = materialize(
            component_loads.groupBy("pivot")
            .agg(
                F.max(struct("load", "node"))["node"].alias("largest"),
                self._blocks(F.sum("load") - F.max("load")).alias("loose"),
                self._blocks(F.max("load")).alias("settled"),
            )
            .filter(col("loose") > 0)
        )
        num_other_blocks = col("loose")
        num_largest_blocks = col("settled")
        in_largest = col("node") == col("largest")
        block = when(
            in_largest, num_other_blocks + _assign_block(num_largest_blocks)
        ).otherwise(_assign_block(num_other_blocks))
        num_partner_blocks = when(in_largest, num_other_blocks).otherwise(
            num_other_blocks + num_largest_blocks
        )
        replicated = lookup_join(
            members, layout, ["pivot"], "inner", table_rows=self._count
        ).withColumns(
            {"block": block, "partner": _explode_range(lit(0), num_partner_blocks - 1)}
        )
        tile_columns = {
            "left": least("block", "partner"),
            "right": greatest("block", "partner"),
        }
        return self._links(replicated.withColumns(tile_columns))

    def _may_still_match(self, candidate_groups: DataFrame) -> DataFrame:
        """Return members of multi-component groups, pruning those that cannot reach the threshold.

        Pruning uses an upper bound on Jaccard similarity: shingles unique to a document are in every
        union but no intersection, and the rest of the union is at least as large as the group's
        smallest shingle set.
        """
        has_multiple_components = F.min("node") < F.max("node")
        unresolved_groups = (
            candidate_groups.groupBy("pivot")
            .agg(
                F.min("n_shingles").alias("smallest"),
                has_multiple_components.alias("is_divided"),
            )
            .filter("is_divided")
            .drop("is_divided")
        )
        members = materialize(
            lookup_join(
                candidate_groups,
                unresolved_groups,
                ["pivot"],
                "inner",
                table_rows=self._count,
            )
        )
        shingle_sets = self._by_document(
            self._sets, members.select("doc_id").distinct(), "left_semi"
        )
        unique_shingle_counts = (
            shingle_sets.select(
                "doc_id", size("shingles").alias("size"), explode("shingles")
            )
            .groupBy("col")
            .agg(
                F.count("*").alias("holders"),
                F.min("doc_id").alias("doc_id"),
                F.min("size").cast("long").alias("n_shingles"),
            )
            .filter(col("holders") == 1)
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        num_unique = coalesce("count", lit(0))
        max_intersection = col("n_shingles") - num_unique
        min_union = num_unique + greatest("smallest", max_intersection)
        return self._by_document(members, unique_shingle_counts, "left").filter(
            max_intersection * self._threshold.denominator
            >= min_union * self._threshold.numerator
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Find edges by comparing blocks ``left`` and ``right`` in every tile of each ``pivot``."""
        threshold = self._threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, threshold)

        return (
            tiles.select("pivot", "left", "right", "block", "node", "doc_id")
            .join(self._sets.hint("merge"), "doc_id")
            .drop("doc_id")
            .groupBy("pivot", "left", "right")
            .applyInArrow(verify_tile, "source long, target long")
        )

    def _by_document(self, df: DataFrame, doc_lookup: DataFrame, how: str) -> DataFrame:
        join_keys = [name for name in doc_lookup.columns if name in df.columns]
        return lookup_join(
            df, doc_lookup, join_keys, how, table_rows=self._count, hot_keys=False
        )

    def _blocks(self, load: Column) -> Column:
        return ceil(load / self._block_load)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the matches between nodes in a tile's two blocks."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    intersection = superminhash.compute_intersection_sizes(
        shingle_sets.flatten().to_numpy(), arrays.counts_to_offsets(sizes), left, right
    )
    union = sizes[left, None] + sizes[right] - intersection
    left_matches, right_matches = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )

    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = nodes[
        union_find(
            node_indices[left[left_matches]],
            node_indices[right[right_matches]],
            len(nodes),
        )
    ]
    return pa.table({"source": roots[roots != nodes], "target": nodes[roots != nodes]})
