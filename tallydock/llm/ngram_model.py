"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Tokens are the words of a text, with A-Z lowercased, plus an end token that also serves as the context of the
first word. Every n-gram of every training text is counted under a 64-bit hash, without pruning. The filter is
sharded by hash range and grows with the corpus. It is broadcast if it fits a size limit. Otherwise it stays in its
table and lookups are shuffled to its shards, with identical results. Neither the texts nor the filter are shuffled.

Tasks exchange packed numpy arrays, one per shard, because one row per n-gram would take twice the space. The
high 32 bits of a hash select the shard and the low 32 bits select the filter cells, so only the low bits are
shuffled. Words keep all 64 bits because the baseline needs their exact counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.batches import group_sorted_batches, pieces, runs
from tallydock.llm.count_filter import (
    build_filter,
    splitmix64,
    lookup_levels,
    estimate_counts,
)
from tallydock.llm.stored_rows import (
    build_file_index,
    read_indexed_rows,
    serve_from_parquet,
)
from tallydock.llm.words import hash_items, tokenize_lowercase, text_or_empty
from tallydock.runtime.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = b""
# Larger blocks deduplicate more keys before the shuffle. Without a shuffle, smaller blocks save memory.
_SHUFFLED_BLOCK_BYTES = 2 * 2**20
_LOCAL_BLOCK_BYTES = 2**19
# Number of blocks stored in one file and scored by one task.
_BLOCKS_PER_BUNDLE = 8
# A shard merges its buffered partial counts whenever they reach this size.
_MAX_UNMERGED_BYTES = 16 * 2**20
_MAX_BUILD_TASKS = 2**15
_ORDER_HASH_STEP = 0xD6E8FEB86659FD93
_KEY_DTYPES = {True: np.uint64, False: np.uint32}
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class ModelStats(NamedTuple):
    """The model's order, smoothing parameter, training token count and vocabulary size."""

    order: int
    novelty: float
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model with one row per ``shard``: filter cells, plus exact ``counts`` of ``words`` for the baseline."""

    table: DataFrame
    shards: int
    size_bytes: int
    totals: ModelStats


def train_model(
    docs: DataFrame,
    *,
    order: int = 2,
    novelty: float = 50.0,
    shard_bytes: int = 12 * 2**20,
) -> NgramModel:
    """Count the n-grams up to ``order`` in each ``text``. Nulls are treated as empty, and duplicate rows all count.

    One shard is allocated per ``shard_bytes`` of text for each order above 1. Counts are pre-aggregated per block
    before the shuffle and merged incrementally in each shard, so even a word that occurs in every block takes
    only one entry in memory. See `score_texts` for ``novelty``.
    """
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    corpus_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    shards = math.ceil(corpus_bytes * max(order - 1, 1) / shard_bytes)
    schema = "shard int, is_word boolean, keys binary, counts binary"
    partial_counts = texts.mapInArrow(partial(_count_ngrams, order, shards), schema)
    partial_counts = partial_counts.repartitionById(
        min(shards, _MAX_BUILD_TASKS), F.col("shard")
    )
    # Sorting is only needed when a task builds more than one shard.
    partial_counts = (
        partial_counts.sortWithinPartitions("shard")
        if shards > _MAX_BUILD_TASKS
        else partial_counts
    )
    schema = "shard int, cells binary, words binary, counts binary, tokens bigint, vocabulary bigint, bytes bigint"
    table = materialize(
        partial_counts.mapInArrow(_build_shards, schema), "ngram-filter"
    )
    num_tokens, vocab_size, size_bytes = (
        total or 0
        for total in table.groupBy().sum("tokens", "vocabulary", "bytes").first()
    )
    stats = ModelStats(order, novelty, num_tokens, vocab_size)
    return NgramModel(
        table.drop("tokens", "vocabulary", "bytes"), shards, size_bytes, stats
    )


def score_texts(
    docs: DataFrame, model: NgramModel, *, max_broadcast_bytes: int = 256 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities ``base_score`` and ``score`` per row.

    ``base_score`` uses exact word counts with add-0.5 smoothing, and ``n_known`` is the number of tokens seen
    in training. ``score`` uses only the filter, with Witten-Bell interpolation across orders. Following Heaps'
    law, a context seen c times is assumed to have ``novelty * sqrt(c)`` distinct successors.

    A null or empty text has only the end token. If the model was trained on no text, every score is 0.
    Duplicate rows are preserved and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    shards, stats = model.shards, model.totals
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shard_lookups(texts, model)
    cells, shard_index = bytearray(), {}
    for row in model.table.toLocalIterator():
        shard_index[row.shard] = (
            (len(cells) // 8, len(row.cells) // 8),
            bytes(row.words),
            bytes(row.counts),
        )
        cells += row.cells
    broadcast_model = docs.sparkSession.sparkContext.broadcast((cells, shard_index))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in _iter_text_blocks(batches, _LOCAL_BLOCK_BYTES):
            block = _Block.of(text_batch["text"])
            probes, key_indices = block.probes(stats.order, shards)
            results = _lookup_in_all_shards(*broadcast_model.value, probes)
            yield block.scores(
                text_batch["doc_id"],
                *_scatter_lookup_results(results, probes, key_indices),
                stats,
            )

    return texts.mapInArrow(score_partition, _SCORES_SCHEMA)


class _Probe(NamedTuple):
    """Distinct keys for one shard: full 64-bit hashes for words, or the low 32 bits for higher-order n-grams."""

    shard: int
    is_word: bool
    keys: np.ndarray

    @classmethod
    def unpacked(cls, row: dict) -> "_Probe":
        return cls(
            row["shard"],
            row["is_word"],
            np.frombuffer(row["keys"], _KEY_DTYPES[row["is_word"]]),
        )

    def packed(self) -> dict:
        return self._asdict() | {"keys": self.keys.tobytes()}


class _Block(NamedTuple):
    """The concatenated token hashes of a batch of texts, with the token count of each text."""

    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Block":
        token_hashes = [
            hash_items([*tokenize_lowercase(text.as_py()), _END_TOKEN])
            for text in texts
        ]
        return cls(
            np.concatenate(token_hashes),
            np.array([len(tokens) for tokens in token_hashes]),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def has_ngram(self, order: int) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram of this order, assuming one end token before each text."""
        return (
            np.arange(len(self.tokens)) - np.repeat(self.starts, self.lengths)
            >= order - 2
        )

    def ngram_keys(self, highest: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, for each order up to ``highest``."""
        keys = [self.tokens]
        while len(keys) < highest:
            keys.append(
                splitmix64(np.roll(keys[-1], 1) * _ORDER_HASH_STEP + self.tokens)
            )
        return np.array(keys)

    def probes(self, highest: int, shards: int) -> tuple[list[_Probe], np.ndarray]:
        """Return the distinct `ngram_keys` split by shard, words first, and each n-gram's index into those keys."""
        keys = self.ngram_keys(highest)
        (words, word_indices), (ngrams, ngram_indices) = (
            np.unique(part, return_inverse=True) for part in (keys[:1], keys[1:])
        )
        probes = [
            probe
            for probe, _ in (
                *_split_keys_by_shard(words, True, shards),
                *_split_keys_by_shard(ngrams, False, shards),
            )
        ]
        return probes, np.concatenate([word_indices, ngram_indices + len(words)])

    def scores(
        self,
        doc_ids: pa.Array,
        levels: np.ndarray,
        exact_counts: np.ndarray,
        stats: ModelStats,
    ) -> pa.RecordBatch:
        """Score each text, given the filter level of each of the `ngram_keys` and the exact count of each token."""
        smoothed_total = stats.tokens + 0.5 * (stats.vocabulary + 1)
        level = levels[0]
        probability = np.minimum((estimate_counts(level) + 0.5) / smoothed_total, 1)
        for order in range(2, stats.order + 1):
            context_level = np.roll(level, 1) * self.has_ngram(order)
            # An n-gram cannot be more frequent than its prefix or suffix, which eliminates many false positives.
            level = np.minimum(levels[order - 1], np.minimum(level, context_level))
            context_count = estimate_counts(context_level)
            successors = stats.novelty * np.sqrt(np.maximum(context_count, 1))
            probability = (estimate_counts(level) + successors * probability) / (
                context_count + successors
            )
        baseline = (exact_counts + 0.5) / smoothed_total
        per_token = {
            "n_known": np.sign(exact_counts),
            "base_score": np.log10(baseline),
            "score": np.log10(probability),
        }
        sums = {
            name: np.add.reduceat(values, self.starts)
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": doc_ids, "n_tokens": self.lengths, **sums})


def _iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _SHUFFLED_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in pieces(pc.binary_length(batch["text"]).to_numpy(), block_bytes)
        )


def _split_keys_by_shard(
    keys: np.ndarray, is_word: bool, shards: int
) -> Iterator[tuple[_Probe, slice]]:
    """Split sorted keys by shard, yielding each shard's probe and its slice of ``keys``."""
    shard_ids = (keys >> 32) * shards >> 32
    probe_keys = keys.astype(_KEY_DTYPES[is_word])
    return (
        (
            _Probe(int(shard_ids[key_slice.start]), is_word, probe_keys[key_slice]),
            key_slice,
        )
        for key_slice in runs(shard_ids)
    )


def _count_ngrams(
    highest: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for text_batch in _iter_text_blocks(batches):
        block, rows = _Block.of(text_batch["text"]), []
        for order, keys in enumerate(block.ngram_keys(highest), 1):
            keys, counts = np.unique(keys[block.has_ngram(order)], return_counts=True)
            for probe, key_slice in _split_keys_by_shard(keys, order == 1, shards):
                rows.append(
                    probe.packed() | {"counts": _pack_counts(counts[key_slice])}
                )
        yield _to_record_batch(rows)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts using the smallest integer type that fits their maximum."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()


def _unpack_counts(packed: bytes, num_counts: int) -> np.ndarray:
    return np.frombuffer(
        packed, f"u{len(packed) // num_counts}" if packed else np.uint8
    )


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    """Build a record batch from rows whose first field is ``shard``, casting that column to int32."""
    batch = pa.RecordBatch.from_pylist(rows)
    return batch.set_column(0, "shard", batch["shard"].cast(pa.int32()))


class _Tally(NamedTuple):
    """Sorted, distinct keys and their counts."""

    keys: np.ndarray = np.empty(0, np.uint64)
    counts: np.ndarray = np.empty(0, np.int64)

    def plus(self, partial_counts: pa.Table) -> "_Tally":
        """Return this tally merged with the packed ``keys`` and ``counts`` of additional blocks."""
        rows = partial_counts.to_pylist()
        new_keys = [_Probe.unpacked(row).keys for row in rows]
        new_counts = (
            _unpack_counts(row["counts"], len(keys))
            for row, keys in zip(rows, new_keys)
        )
        keys = np.concatenate([self.keys, *new_keys])
        counts = np.concatenate([self.counts, *new_counts], dtype=np.int64)
        if not len(keys):
            return self
        counts = counts[np.argsort(keys)]
        keys.sort()
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return _Tally(keys[group_starts], np.add.reduceat(counts, group_starts))


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        words = ngrams = _Tally()
        for partial_counts in _buffer_batches(shard_batches):
            is_word = partial_counts["is_word"]
            words = words.plus(partial_counts.filter(is_word))
            ngrams = ngrams.plus(partial_counts.filter(pc.invert(is_word)))
        keys, counts = map(np.concatenate, zip(words, ngrams))
        arrays = {
            "cells": build_filter(_low_32_bits(keys), counts).tobytes(),
            "words": words.keys.tobytes(),
            "counts": _pack_counts(words.counts),
        }
        totals = {
            "tokens": words.counts.sum(),
            "vocabulary": len(words.keys),
            "bytes": sum(map(len, arrays.values())),
        }
        yield _to_record_batch([{"shard": shard, **arrays, **totals}])


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _MAX_UNMERGED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _low_32_bits(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32).astype(np.uint64)


def _lookup_in_shard(
    cells: bytes, words: bytes, counts: bytes, probe: _Probe
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a probe in one shard, returning each key's filter level and, for words, the exact counts."""
    return lookup_levels(
        np.frombuffer(cells, np.uint64), _low_32_bits(probe.keys)
    ), _lookup_exact_counts(words, counts, probe)


def _lookup_in_all_shards(
    cells: bytearray, shard_index: dict[int, tuple], probes: list[_Probe]
) -> dict[tuple, tuple]:
    """Like `_lookup_in_shard`, but with a single vectorized filter lookup regardless of the number of shards."""
    if not (probes := [probe for probe in probes if probe.shard in shard_index]):
        return {}
    lengths = [len(probe.keys) for probe in probes]
    keys = np.concatenate([probe.keys for probe in probes])
    extents = np.repeat(
        [shard_index[probe.shard][0] for probe in probes], lengths, axis=0
    )
    levels = np.split(
        lookup_levels(np.frombuffer(cells, np.uint64), _low_32_bits(keys), extents),
        np.cumsum(lengths),
    )
    return {
        probe[:2]: (
            probe_levels,
            _lookup_exact_counts(*shard_index[probe.shard][1:], probe),
        )
        for probe, probe_levels in zip(probes, levels)
    }


def _lookup_exact_counts(words: bytes, counts: bytes, probe: _Probe) -> np.ndarray:
    words = np.frombuffer(words, np.uint64)
    if not (probe.is_word and len(words)):
        return np.zeros(len(probe.keys) * probe.is_word, np.int64)
    indices = np.minimum(np.searchsorted(words, probe.keys), len(words) - 1)
    return _unpack_counts(counts, len(words))[indices].astype(np.int64) * (
        words[indices] == probe.keys
    )


def _scatter_lookup_results(
    results: dict, probes: list[_Probe], key_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map the lookup results for distinct keys back to each n-gram. Keys of a missing shard get zeros."""
    levels, exact_counts = zip(
        *(
            results.get(probe[:2]) or np.zeros((2, len(probe.keys)), np.uint8)
            for probe in probes
        )
    )
    return (
        np.concatenate(levels)[key_indices],
        np.concatenate(exact_counts, dtype=np.int64)[key_indices[0]],
    )


def _score_with_shard_lookups(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts without a broadcast: send each block's distinct keys to the shards, then cogroup the responses."""
    shards, stats = model.shards, model.totals

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in _iter_text_blocks(batches):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
            with pa.ipc.new_stream(sink, text_batch.schema, options=options) as writer:
                writer.write_batch(text_batch)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(batch["block"].to_pylist(), batch["rows"]):
                probes, _ = _Block.of(_deserialize_batch(serialized)["text"]).probes(
                    stats.order, shards
                )
                yield _to_record_batch(
                    [probe.packed() | {"block": block_id} for probe in probes]
                )

    def handle_requests(
        shard: pa.Table, requests: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrays = [shard[name][0].as_py() for name in ("cells", "words", "counts")]
        for batch in requests:
            results = (
                _lookup_in_shard(*arrays, _Probe.unpacked(row))
                for row in batch.to_pylist()
            )
            levels, exact_counts = zip(
                *(
                    (levels.tobytes(), _pack_counts(exact_counts))
                    for levels, exact_counts in results
                )
            )
            yield batch.drop_columns("keys").append_column(
                "levels", levels
            ).append_column("exact", exact_counts)

    def score_block(serialized: pa.Scalar, responses: pa.Table) -> pa.RecordBatch:
        text_batch = _deserialize_batch(serialized)
        block, results = _Block.of(text_batch["text"]), {}
        for response in responses.to_pylist():
            levels = np.frombuffer(response["levels"], np.uint8)
            results[response["shard"], response["is_word"]] = levels, _unpack_counts(
                response["exact"], len(levels)
            )
        return block.scores(
            text_batch["doc_id"],
            *_scatter_lookup_results(results, *block.probes(stats.order, shards)),
            stats,
        )

    def score_bundle(index_entries: pa.Table, responses: pa.Table) -> pa.Table:
        stored_blocks = read_indexed_rows(index_entries, "bundle")
        responses_by_block = (
            responses.filter(pc.equal(responses["block"], block_id))
            for block_id in stored_blocks["block"]
        )
        return pa.Table.from_batches(
            map(score_block, stored_blocks["rows"], responses_by_block)
        )

    bundle_id = F.expr(f"block div {_BLOCKS_PER_BUNDLE}")
    blocks = texts.mapInArrow(serialize_blocks, "rows binary").withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = materialize(
        blocks.withColumn("bundle", bundle_id),
        "text-blocks",
        maxRecordsPerFile=_BLOCKS_PER_BUNDLE,
    )
    requests = blocks.mapInArrow(
        build_requests, "shard int, is_word boolean, keys binary, block bigint"
    )
    response_schema = (
        "shard int, is_word boolean, block bigint, levels binary, exact binary"
    )
    responses = serve_from_parquet(
        build_file_index(model.table, "shard"),
        requests,
        shards,
        handle_requests,
        response_schema,
    )
    # The responses are small relative to the work they trigger, so their size must not determine the partition count.
    file_index = build_file_index(blocks, "bundle")
    num_partitions = min(max(file_index.count(), 1), _MAX_BUILD_TASKS)
    responses = (
        responses.withColumn("bundle", bundle_id)
        .repartition(num_partitions, "bundle")
        .groupBy("bundle")
    )
    return (
        file_index.repartition(num_partitions, "bundle")
        .groupBy("bundle")
        .cogroup(responses)
        .applyInArrow(score_bundle, _SCORES_SCHEMA)
    )


def _deserialize_batch(serialized: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch()
