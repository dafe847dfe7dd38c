"""An exact substring containment join that avoids a cross join of texts and patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import with_join_hint, repartition_by_cost

# A pattern's anchor uses the first of these lengths that does not exceed the pattern's length.
_ANCHOR_LENGTHS = (12, 6, 3, 1, 0)
# Spark scans a string from the start to reach a position, so long texts are first split into overlapping chunks.
_STARTS_PER_PASSAGE = 256
_CHARACTERS_PER_TASK = 4_000_000


def join_contained(
    df: DataFrame, text_column: str, patterns: DataFrame, pattern_column: str
) -> DataFrame:
    """Join each row to every distinct pattern that is a literal substring of its text.

    Each pattern is indexed by an *anchor*, its rarest n-gram across all patterns. The n-grams of each distinct text
    are joined to the anchors, and only the resulting candidates are verified. ``patterns`` must be materialized.
    """
    text = F.col(text_column)
    text_id = F.unhex(F.sha2(text_column, 256)).alias("_text_id")
    anchors = materialize(
        _select_anchors(patterns.select(pattern_column).distinct(), pattern_column),
        "anchors",
    )
    anchor_lengths = anchors.agg(F.collect_set(F.length("_piece"))).scalar()
    texts = df.select(text_column).distinct().select(text, text_id)
    texts = repartition_by_cost(
        texts, F.length(text) / _CHARACTERS_PER_TASK, "_text_id"
    ).withColumn("_lengths", anchor_lengths)
    ngrams = _explode_substrings(
        texts.withColumn("_length", F.explode_outer("_lengths")), text, "_text_id"
    )
    candidates = (
        ngrams.join(with_join_hint(anchors), "_piece")
        .select("_text_id", pattern_column)
        .distinct()
    )
    joined = skew_join(df.select("*", text_id), candidates, "_text_id").drop("_text_id")
    return joined.where(text.contains(F.col(pattern_column)))


def _select_anchors(patterns: DataFrame, pattern_column: str) -> DataFrame:
    anchor_length = F.coalesce(
        *(F.when(F.length(pattern_column) >= size, size) for size in _ANCHOR_LENGTHS)
    )
    patterns = patterns.withColumns(
        {"_length": anchor_length, "_part_id": F.unhex(F.sha2(pattern_column, 256))}
    )
    ngrams = _explode_substrings(patterns, F.col(pattern_column), "_part_id")
    with_counts = skew_join(ngrams, ngrams.groupBy("_piece").count(), "_piece")
    rarest_ngrams = with_counts.groupBy("_part_id").agg(
        F.min(F.struct("count", "_piece"))["_piece"].alias("_piece")
    )
    return patterns.join(rarest_ngrams, "_part_id").select("_piece", pattern_column)


def _explode_substrings(df: DataFrame, text: Column, key: str) -> DataFrame:
    """Return ``(key, _piece)`` for every character n-gram of the text, where n is the row's ``_length``."""
    length = F.col("_length")
    return (
        df.where(length <= F.length(text))
        .withColumn(
            "_offset",
            F.explode(
                F.sequence(
                    F.lit(1), F.length(text) - length + 1, F.lit(_STARTS_PER_PASSAGE)
                )
            ),
        )
        .select(
            key,
            length,
            F.substring(text, F.col("_offset"), length + _STARTS_PER_PASSAGE - 1).alias(
                "_passage"
            ),
        )
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), F.length("_passage") - length + 1))
        )
        .select(key, F.substring("_passage", F.col("_start"), length).alias("_piece"))
    )
