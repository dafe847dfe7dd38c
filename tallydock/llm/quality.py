"""Document quality scoring with a few interpretable rules over text statistics. Scoring uses no Python UDFs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.rule_ensemble import RuleEnsemble, fit_rules
from tallydock.llm.sampling import collect_bounded_sample
from tallydock.llm.words import WORD_PATTERN, text_or_empty


def compute_text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` plus statistics of the full ``text``, which are language-agnostic and never null."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    non_letters = F.col("marks")

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_matches(column: Column, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def duplicate_ratio(items: Column) -> Column:
        return safe_ratio(
            F.size(items) - F.size(F.array_distinct(items)), F.size(items)
        )

    tokenized = docs.select(*keep_cols, text_or_empty().alias("text")).withColumns(
        {
            "length": F.length(text),
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.array_remove(F.split(text, "\n"), ""),
            # Removing letters and whitespace leaves a short string that is cheap to scan repeatedly.
            "marks": F.regexp_replace(text, r"[a-z\s\p{L}\p{M}]+", ""),
        }
    )
    length = F.col("length")
    statistics = {
        "word_count": F.size(words),
        "characters_per_word": safe_ratio(length, F.size(words)),
        "words_per_line": safe_ratio(F.size(words), F.size(lines)),
        "repeated_words": duplicate_ratio(words),
        # Herdan's C (log type-token ratio), which unlike the duplicate ratio is nearly independent of text length.
        "word_variety": F.log(F.size(F.array_distinct(words)) + 2)
        / F.log(F.size(words) + 2),
        "repeated_lines": duplicate_ratio(lines),
        "capitals": safe_ratio(count_matches(text, r"\p{Lu}"), length),
        "non_letters": safe_ratio(F.length(non_letters), length),
        "digits": safe_ratio(count_matches(non_letters, r"\p{N}"), length),
        "symbols": safe_ratio(count_matches(non_letters, r"[\p{S}#%&*@_/\\]"), length),
        "full_stops_per_word": safe_ratio(
            count_matches(non_letters, r"[.。]"), F.size(words)
        ),
        "commas_per_word": safe_ratio(
            count_matches(non_letters, r"[,;，、]"), F.size(words)
        ),
        "exclamations_per_word": safe_ratio(
            count_matches(non_letters, r"[!?！？]"), F.size(words)
        ),
    }
    return tokenized.select(
        *keep_cols,
        *(value.cast("double").alias(name) for name, value in statistics.items()),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 20_000
) -> RuleEnsemble:
    """Fit rules that predict ``quality`` (0 or 1 per ``doc_id``) on a random sample of up to ``max_documents`` labels.

    Labels with any other value or no matching document are ignored. If a document has several, the lowest is used.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = collect_bounded_sample(
        valid_labels,
        "doc_id",
        max_documents / max(valid_labels.count(), 1),
        max_documents,
        "doc_id",
        "quality",
    )
    sampled_labels = F.broadcast(docs.sparkSession.createDataFrame(sampled_labels))
    training_df = compute_text_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        "doc_id",
        "quality",
    )
    training_df = (
        training_df.groupBy("doc_id")
        .agg(F.min(F.struct(training_df.columns)).alias("row"))
        .select("row.*")
    )
    table = training_df.toArrow().sort_by("doc_id").drop_columns("doc_id")
    statistics = {
        name: table[name].to_numpy().astype(np.float64) for name in table.column_names
    }
    return fit_rules(statistics, statistics.pop("quality"))


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row: the probability that quality is 1, based only on ``text``.

    A null text is scored as empty. Duplicate rows are preserved and other columns are ignored. Spark prunes
    any statistics that the rules do not use.
    """
    return compute_text_statistics(docs, "doc_id").select(
        "doc_id", rules.probability().alias("score")
    )
