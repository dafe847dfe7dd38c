"""Near-duplicate detection with SimHash (Charikar, 2002), using a self-join over binary tries.

Identical fingerprints are first deduplicated into a single node. However the bits are divided into blocks, two
fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks. The top of the trie is therefore a shuffle
keyed on blocks, and each task traverses the subtries below it. Tasks emit local components instead of all matching
pairs, and Spark merges them into global connected components.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.exclusion import deduplicate_by_doc_id, exclude_doc_ids
from tallydock.llm.hamming_trie import Tries, merge_components
from tallydock.llm.words import hash_items, tokenize_lowercase, text_or_empty
from tallydock.operators.components import find_connected_components
from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import with_join_hint, get_shuffle_partitions

_SHINGLES_PER_BATCH = 2**15
_MAX_MATCHING_BLOCKS = 3
_BUCKET_COLUMNS = ["mask", "prefix", "low_part", "high_part"]


def compute_simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of non-null text as a bigint, by bitwise majority vote over shingle XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated shingles count
    each time, and tied bits are 0. Shorter text forms a single shingle, and text with no words has fingerprint 0.
    """

    def hash_text(utf8: bytes) -> int:
        words = tokenize_lowercase(utf8)
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        bit_counts = np.zeros(64, np.int64)
        for batch in batched(shingles, _SHINGLES_PER_BATCH):
            bit_counts += (
                np.unpackbits(hash_items(batch).view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view(
            np.int64
        )[0]

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter((hash_text(utf8.as_py()) for utf8 in texts), np.int64)
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ID in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Null text is treated
    as empty, so all texts with no words are duplicates. Duplicate rows are preserved and other columns are ignored.
    """
    fingerprints_df = docs_df.select(
        "doc_id", compute_simhash(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return with_component_id(
        materialize(fingerprints_df, "fingerprints"), max_distance=max_distance
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, with all columns. Rows with a null ID are dropped."""
    docs_df = docs_df.where(F.col("doc_id").isNotNull())
    groups_df = find_near_duplicate_groups(
        docs_df, shingle_words=shingle_words, max_distance=max_distance
    )
    return exclude_doc_ids(
        deduplicate_by_doc_id(docs_df),
        groups_df.where(F.col("doc_id") != F.col("component_id")),
    )


def with_component_id(
    fingerprints_df: DataFrame, *, max_distance: int = 4, trie_size: int = 2**15
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    A subtrie with more than ``trie_size`` fingerprints is split into parts that are compared pairwise. This bounds
    task memory without changing the result. Rows with a null ID are labeled but contribute no edges.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").cast("bigint").alias("node")
    )
    nodes_df = materialize(nodes_df.dropna(), "distinct-fingerprints")
    num_nodes = nodes_df.count()
    masks = _build_prefix_masks(max_distance, num_nodes / trie_size)
    num_partitions = max(
        get_shuffle_partitions(nodes_df), num_nodes * len(masks) // (32 * trie_size)
    )
    buckets_df = (
        _assign_to_buckets(nodes_df, masks, trie_size)
        .repartition(num_partitions, *_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS)
    )
    edges_df = buckets_df.mapInArrow(
        lambda batches: _link_near_duplicates(batches, max_distance),
        "high bigint, low bigint",
    )
    labels_df = nodes_df.join(find_connected_components(edges_df), "node", "left")
    labels_df = labels_df.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return skew_join(fingerprints_df, labels_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def _build_prefix_masks(max_distance: int, num_full_tries: float) -> list[int]:
    """Build bit masks such that any two near-duplicates match under at least one. Larger inputs get wider masks."""
    for matching_blocks in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = max_distance + matching_blocks
        if 2 ** (64 * matching_blocks // num_blocks) >= 8 * num_full_tries:
            break
    block_masks = [
        2 ** (64 * (index + 1) // num_blocks) - 2 ** (64 * index // num_blocks)
        for index in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, matching_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _assign_to_buckets(
    nodes_df: DataFrame, masks: list[int], trie_size: int
) -> DataFrame:
    """Emit one row per node and prefix. Skewed prefixes are salted into parts, with each node replicated once per part."""
    prefixed_df = nodes_df.withColumn(
        "mask", F.explode(F.array(*(F.lit(mask).cast("bigint") for mask in masks)))
    )
    prefixed_df = prefixed_df.withColumn(
        "prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    skewed_df = prefixed_df.groupBy("mask", "prefix").agg(
        F.ceil(F.count("*") / trie_size).alias("parts")
    )
    skewed_df = materialize(skewed_df.where(F.col("parts") > 1), "crowded-prefixes")
    num_parts = F.coalesce("parts", F.lit(1))
    return (
        prefixed_df.join(with_join_hint(skewed_df), ["mask", "prefix"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), num_parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "other"),
                "high_part": F.greatest("part", "other"),
            }
        )
        .select(*_BUCKET_COLUMNS, "part", "fingerprint", "node")
    )


def _link_near_duplicates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Build edges for many small buckets at once. Each batch's last bucket may be incomplete, so it is carried over."""
    pending_rows = np.empty((0, len(_BUCKET_COLUMNS) + 3), np.int64)
    for batch in batches:
        rows = np.concatenate([pending_rows, np.column_stack(batch.columns)])
        in_last_bucket = (
            rows[:, : len(_BUCKET_COLUMNS)] == rows[-1, : len(_BUCKET_COLUMNS)]
        ).all(1)
        pending_rows = rows[in_last_bucket]
        yield from _build_cell_edges(rows[~in_last_bucket], max_distance)
    yield from _build_cell_edges(pending_rows, max_distance)


def _build_cell_edges(rows: np.ndarray, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Given complete buckets, emit an edge from each node to the lowest node in its local component."""
    if not len(rows):
        return
    rows = rows[np.lexsort(rows.view(np.uint64).T[::-1])]
    *_, low_part, high_part, _, fingerprints, nodes = rows.T
    changed = np.vstack([np.ones(rows.shape[1], bool), rows[1:] != rows[:-1]])
    starts = np.flatnonzero(changed[:, : len(_BUCKET_COLUMNS) + 1].any(1))
    # Diagonal buckets self-join their only part; other buckets join their second part with their first.
    diagonal_parts = np.flatnonzero((low_part == high_part)[starts])
    second_parts = np.flatnonzero(~changed[starts, : len(_BUCKET_COLUMNS)].any(1))
    roots = np.concatenate([diagonal_parts, second_parts]), np.concatenate(
        [diagonal_parts, second_parts - 1]
    )

    node_ids, node_indices = np.unique(nodes, return_inverse=True)
    labels = np.arange(len(node_ids))
    for left, right in Tries.over(fingerprints.astype(np.uint64), starts).close_pairs(
        *roots, max_distance
    ):
        merge_components(labels, node_indices[left], node_indices[right])
    is_non_root = node_ids != node_ids[labels]
    yield pa.record_batch(
        {"high": node_ids[is_non_root], "low": node_ids[labels][is_non_root]}
    )
