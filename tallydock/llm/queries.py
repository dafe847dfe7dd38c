"""Queries that run each operator on its full table with production settings. Each takes ``(spark, tables_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.curriculum import (
    plan_data_mix,
    build_round_robin_schedule,
    build_training_order,
)
from tallydock.llm.decontamination import flag_contaminated
from tallydock.llm.divergence import profile_sources
from tallydock.llm.language import fit_language_model, identify_languages
from tallydock.llm.neighbours import build_index
from tallydock.llm.ngram_model import score_texts, train_model
from tallydock.llm.page_text import extract_main_text
from tallydock.llm.quality import fit_quality_model, score_quality
from tallydock.llm.repetition import collapse_runs
from tallydock.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallydock.llm.settings import (
    CLASSIFIER_FOLDS,
    LANGUAGE_MODEL_FOLDS,
    URL_DOC_ID_PATTERN,
    SOURCE_WEIGHTS,
    URL_RULES,
)
from tallydock.llm.simhash import find_near_duplicate_groups
from tallydock.llm.tables import is_held_out, read_table
from tallydock.llm.url_filter import (
    classify_urls,
    fit_host_reputation,
    create_rule_table,
)
from tallydock.llm.web_archive import WebArchive


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 approximate neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.where(F.col("vec_id") % 20 == 0), 20
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a SHA-256 of the pattern-matched spans.

    A pattern's span covers the whole match, so an assignment's span runs from the keyword to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, tables_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the number of lines shared with neighbouring pages."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "shared_lines",
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def ngram_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split, and an exact unigram baseline."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_model(docs.where(~is_held_out(LANGUAGE_MODEL_FOLDS)))
    train_tokens = F.lit(model.totals.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write the pages to an indexed web archive and return each record's metadata, read back through the index."""
    archive = WebArchive(spark, output_root)
    archive.write(read_table(spark, tables_dir, "pages"))
    records = archive.read(archive.captures_under(), with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix and its first word offset."""
    docs = read_table(spark, tables_dir, "documents")
    plan = plan_data_mix(docs, build_round_robin_schedule(docs, SOURCE_WEIGHTS))
    first_offsets = (
        build_training_order(plan)
        .groupBy("doc_id")
        .agg(F.min("word_offset").alias("first_word_offset"))
    )
    mix = plan.join(first_offsets, "doc_id", "left").withColumn(
        "taken", F.col("size") * F.size("positions")
    )
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_word_offset",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of good quality, using rules fitted on a two-thirds training split."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs, fit_quality_model(docs, labels.where(~is_held_out(CLASSIFIER_FOLDS)))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(CLASSIFIER_FOLDS), "score", predicted)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with a few words replaced."""
    return flag_contaminated(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on a two-thirds training split."""
    docs = read_table(spark, tables_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out(CLASSIFIER_FOLDS)))
    )
    return predictions.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, by URL rule or by its host's rate of low-quality or toxic documents."""
    pages, labels = (
        read_table(spark, tables_dir, name) for name in ("pages", "labels")
    )
    url_doc_ids = pages.select(
        "url",
        F.regexp_extract("url", URL_DOC_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("doc_id"),
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1).alias("is_bad")
    reputation = fit_host_reputation(
        url_doc_ids.join(labels.select("doc_id", is_bad), "doc_id")
    )
    return classify_urls(pages, create_rule_table(spark, URL_RULES), reputation)


def collapsed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with repeated runs collapsed to one period, and the positions of those runs."""
    return collapse_runs(read_table(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language and source, return its distance to every other source and its 50 most distinctive terms."""
    profiles = profile_sources(read_table(spark, tables_dir, "documents"))
    pairs, terms = (
        report.toDF("lang", "source", "item", "value", "rank").withColumn(
            "part", F.lit(part)
        )
        for part, report in (
            ("pair", profiles.distances()),
            ("term", profiles.typical_terms()),
        )
    )
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")
