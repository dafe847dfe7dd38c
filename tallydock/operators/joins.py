"""Joins that handle skewed keys and avoid shuffling large payload tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import fits_broadcast, with_join_hint

# Caps the bitmap at 16 MiB, since it is sent to every scan task.
_MAX_BITMAP_WORDS = 2**21
_BLOCK_BITS = 16


def skew_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``rows.join(table, key, how)`` so that adaptive query execution can split skewed partitions.

    Spark only splits a skewed partition if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. That rules out the most common case, joining an aggregate back on its
    grouping key. Adding the key's hash as an extra join column forces a dedicated shuffle for the join.
    """
    key_columns = [key] if isinstance(key, str) else list(key)
    left, right = (
        side.withColumn("_key_hash", F.hash(*key_columns)) for side in (rows, table)
    )
    return left.join(right, [*key_columns, "_key_hash"], how).drop("_key_hash")


def fetch_payloads(
    payloads: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join the columns of a large payload table onto the materialized ``lookup_df``.

    The first key column must be an id that increases with arrival order. Runs mostly need recent rows, so the
    scan skips ids below the minimum requested one. A small lookup is broadcast and no payloads are shuffled.
    For a large one, a bitmap of the requested ids filters the scan, so only requested payloads are shuffled.
    """
    candidates = _filter_from_min_id(payloads, lookup_df, key[0])
    if not fits_broadcast(lookup_df):
        candidates = candidates.where(_in_bitmap(F.col(key[0]), lookup_df))
    return candidates.join(with_join_hint(lookup_df), list(key))


def semi_join_keys(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in the materialized ``lookup_df``, pruning the scan by broadcast or Bloom filter."""
    keys = lookup_df.select(*key)
    candidates = (
        rows
        if fits_broadcast(keys)
        else rows.where(_in_bloom_filter(F.xxhash64(*key), keys))
    )
    return candidates.join(with_join_hint(keys), list(key), "semi").select(rows.columns)


def anti_join_history(
    incoming: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join a materialized table against a much larger history, shuffling only the history keys that match."""
    return incoming.join(
        semi_join_keys(history.select(*key), incoming, key), list(key), "anti"
    )


def semi_join_recent(
    rows: DataFrame, lookup_df: DataFrame, id_column: str
) -> DataFrame:
    """Apply `semi_join_keys` on an id that increases with arrival order, also skipping ids below the lookup minimum."""
    return semi_join_keys(
        _filter_from_min_id(rows, lookup_df, id_column), lookup_df, [id_column]
    )


def anti_join_processed(
    payloads: DataFrame, processed: DataFrame, id_column: str
) -> DataFrame:
    """Return the rows whose id is not in ``processed``. Ids are compared first, without reading the payloads.

    All ids above the maximum processed id are new. For the rest, both sides are compared by count and checksum in
    blocks of consecutive ids, and only the ids in mismatched blocks are shuffled.
    """
    if processed.isEmpty():
        return payloads
    max_processed_id = processed.agg(F.max(id_column)).first()[0]
    block = F.shiftright(id_column, _BLOCK_BITS).alias("block")
    is_new = F.col(id_column) > max_processed_id
    payload_ids = payloads.where(~is_new).select(
        id_column, block, F.lit(1).alias("sign")
    )
    processed_ids = processed.select(id_column, block, F.lit(-1).alias("sign"))
    is_mismatch = (F.sum("sign") != 0) | (F.bit_xor(F.xxhash64(id_column)) != 0)
    mismatched_blocks = materialize(
        payload_ids.union(processed_ids)
        .groupBy("block")
        .agg(is_mismatch.alias("differs"))
        .where("differs"),
        "blocks",
    )
    payload_ids, processed_ids = (
        semi_join_keys(side, mismatched_blocks, ["block"]).select(id_column)
        for side in (payload_ids, processed_ids)
    )
    pending_ids = (
        payloads.where(is_new)
        .select(id_column)
        .union(payload_ids.join(processed_ids, id_column, "anti"))
    )
    pending_ids = materialize(pending_ids, "pending")
    return (
        payloads.limit(0)
        if pending_ids.isEmpty()
        else fetch_payloads(payloads, pending_ids, [id_column])
    )


def _filter_from_min_id(
    rows: DataFrame, lookup_df: DataFrame, id_column: str
) -> DataFrame:
    return rows.where(F.col(id_column) >= lookup_df.agg(F.min(id_column)).scalar())


def _in_bitmap(id_column: Column, lookup_df: DataFrame) -> Column:
    """Test whether an id is in ``lookup_df``. Ids that collide modulo the bitmap length are false positives."""
    num_words = min(lookup_df.count() + 1, _MAX_BITMAP_WORDS)
    word_index = F.pmod(F.shiftright(id_column, 6), F.lit(num_words))
    bit_index = F.pmod(id_column, F.lit(64)).cast("int")
    return (
        F.getbit(
            _lookup_bitset_word(lookup_df, num_words, word_index, _bit_mask(bit_index)),
            bit_index,
        )
        == 1
    )


def _in_bloom_filter(key_hash: Column, lookup_df: DataFrame) -> Column:
    """Test whether a key is in ``lookup_df``, with a few false positives per million until the size cap is reached."""
    num_words = min(4 * lookup_df.count() + 1, _MAX_BITMAP_WORDS)
    bit_indices = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63)
        for shift in range(28, 64, 6)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_indices))
    return (
        _lookup_bitset_word(
            lookup_df, num_words, F.pmod(key_hash, F.lit(num_words)), mask
        ).bitwiseAND(mask)
        == mask
    )


def _lookup_bitset_word(
    lookup_df: DataFrame, num_words: int, word_index: Column, mask: Column
) -> Column:
    """Return the word at ``word_index`` of a ``num_words`` bitset in which each lookup row has set its ``mask``."""
    zeros = lookup_df.sparkSession.range(num_words).withColumn("bits", F.lit(0))
    bitset = (
        zeros.union(lookup_df.select(word_index, mask))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return F.get(
        bitset.agg(
            F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
        ).scalar(),
        word_index.cast("int"),
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))
