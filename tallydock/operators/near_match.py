"""Find all strings with a match within edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.runtime.sizing import repartition_by_cost

_CHARACTERS_PER_TASK = 1_000_000
# Salts for two independent 64-bit hashes, which make collisions as unlikely as with a 128-bit digest.
_HALVES = ("left", "right")


def nearest_within_one_edit(queries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the best match in ``catalogue(text, id)`` for distinct ``queries(text)``, as ``(text, distance, id)``.

    Matches are ranked by edit distance, then by lowest id. Queries without a match are omitted.

    Uses a symmetric delete index: each catalogue text is indexed under itself and under each of its
    single-character deletions. A query probes the keys under which its one-edit neighbours would be indexed.
    The deletion position is part of the key, so there are no false positives: the catalogue can be
    pre-aggregated to one id per key, and each side shuffles a few short keys per character.
    """
    entries = catalogue.groupBy("text").agg(F.min("id").alias("id"))
    unmatched_queries = queries.join(entries, "text", "anti")
    lengths = unmatched_queries.select(
        F.explode(F.sequence(F.length("text") - 1, F.length("text") + 1)).alias(
            "length"
        )
    )
    candidates = entries.join(
        lengths.distinct(), F.length("text") == F.col("length"), "semi"
    )
    # The position past the end of a text deletes nothing, so it represents the text itself and is indexed as 0.
    deletion_position = (
        F.when(F.col("rest") == F.col("whole"), 0)
        .otherwise(F.col("hole"))
        .alias("hole")
    )
    index = (
        _build_deletion_hashes(candidates, "id")
        .groupBy(deletion_position, "rest")
        .agg(F.min("id").alias("id"))
    )

    def build_probe_key(position: Column, hash_column: str) -> Column:
        return F.struct(position.alias("hole"), F.col(hash_column).alias("rest"))

    substitution = build_probe_key(F.col("hole"), "rest")
    insertion = build_probe_key(F.lit(0), "rest")
    deletion = build_probe_key(F.col("hole"), "whole")
    fuzzy_matches = (
        _build_deletion_hashes(unmatched_queries)
        .select("digest", F.inline(F.array(substitution, insertion, deletion)))
        .join(index.hint("merge"), ["hole", "rest"])
        .groupBy("digest")
        .agg(F.min("id").alias("id"))
        .join(queries.select("text", _text_digest()), "digest")
        .select("text", F.lit(1).alias("distance"), "id")
    )
    return (
        queries.join(entries, "text")
        .select("text", F.lit(0).alias("distance"), "id")
        .unionByName(fuzzy_matches)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _build_deletion_hashes(texts: DataFrame, *extra_columns: str) -> DataFrame:
    """Hash each text in full (``whole``) and with each position ``hole``, from 1 to length + 1, deleted (``rest``).

    A text's hash is the XOR of the hashes of its (position, character) pairs. Deleting a character keeps the
    preceding terms and shifts the following ones left by one, so prefix XORs give all the hashes in linear time.
    """
    characters = (
        repartition_by_cost(
            texts.select(_text_digest(), "text", *extra_columns),
            F.length("text") / _CHARACTERS_PER_TASK,
            "digest",
        )
        .select(
            "digest",
            *extra_columns,
            F.posexplode(F.regexp_extract_all("text", F.lit(r"(?s).|\z"), 0)),
        )
        .withColumn("hole", F.col("pos") + 1)
    )
    text_window = Window.partitionBy("digest").orderBy("hole")
    exclusive_prefix, inclusive_prefix = (
        text_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    full_frame = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def xor_hash(salt: str, shift: int, frame: Window) -> Column:
        char_hash = F.when(
            F.col("col") != "", F.xxhash64(F.lit(salt), F.col("hole") + shift, "col")
        )
        return F.coalesce(F.bit_xor(char_hash).over(frame), F.lit(0))

    def deletion_hash(salt: str) -> Column:
        return (
            xor_hash(salt, 0, exclusive_prefix)
            .bitwiseXOR(xor_hash(salt, -1, inclusive_prefix))
            .bitwiseXOR(xor_hash(salt, -1, full_frame))
        )

    return characters.select(
        "digest",
        *extra_columns,
        "hole",
        F.struct(*(deletion_hash(salt).alias(salt) for salt in _HALVES)).alias("rest"),
        F.struct(
            *(xor_hash(salt, 0, full_frame).alias(salt) for salt in _HALVES)
        ).alias("whole"),
    )
