"""Build a training mix from raw documents: identify languages, deduplicate, decontaminate, redact, and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last preserve the input columns. Every stage handles texts of any length without truncation, passes
extra columns through, and returns no rows for empty input. To run the full pipeline:

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output> [--work <folder>]
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.curriculum import (
    apply_mix_plan,
    plan_data_mix,
    build_round_robin_schedule,
)
from tallydock.llm.decontamination import drop_contaminated
from tallydock.llm.language import fit_language_model, filter_by_language
from tallydock.llm.secret_scan import redact_secrets
from tallydock.llm.settings import SOURCE_WEIGHTS
from tallydock.llm.simhash import drop_near_duplicates
from tallydock.llm.tables import read_table
from tallydock.runtime.scratch import discarding_scratch, materialize
from tallydock.runtime.session import build_session
from tallydock.sinks.store import TableStore


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts with no letters or no language reaching probability 0.5.

    Null and empty texts are dropped, while a null ``lang`` only excludes the row from training. Duplicate rows
    get the same result.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of 4-word shingles, keeping the lowest id per cluster linked within Hamming distance 4.

    Null and empty texts form one cluster. Among rows with the same id, the one whose text sorts first is kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Rows with null or empty text, or a null id, are kept. Rows with the same id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null text stays null.
    """
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, repeated according to the mix, with ``epoch`` and ``position``.

    Existing columns with those names are overwritten. A null source is treated like any other source. Texts with
    no words and rows with a null id are excluded. Samples of rows that share an id all use the row whose text
    sorts first.
    """
    return apply_mix_plan(
        docs, plan_data_mix(docs, build_round_robin_schedule(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, *, work_root: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory.

    If ``work_root`` is set, results are persisted there instead, and an interrupted run resumes from the first
    incomplete stage. Completed stages are not invalidated when the input changes, so use a new root for new input.
    """
    return _run_stages(STAGES, spark, sf_dir, work_root)


def _run_stages(
    stages: list[tuple[str, Callable]],
    spark: SparkSession,
    sf_dir: str,
    work_root: str | None,
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            _load_or_compute_stage(TableStore(spark, work_root), name, compute)
            if work_root
            else materialize(compute(), name)
        )
    return docs


def _load_or_compute_stage(
    store: TableStore, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's result from the store, computing it first if no previous run has committed it."""
    if not store.has(name):
        with discarding_scratch(store.spark), store.commit(name) as transaction:
            transaction.replace(name, compute())
    # Read the Parquet files directly to preserve any ``version`` column, a name that `TableStore.read` reserves.
    return store.spark.read.parquet(*store.folders(name))


def main() -> None:
    """Write the mix as Parquet, with both file names and rows in training order."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--work", help="keep each stage's result here, and resume from it after a stop"
    )
    args = parser.parse_args()
    spark = build_session()
    with discarding_scratch(spark):
        cleaned_df = _run_stages(STAGES[:-1], spark, args.tables, args.work)
        mix_sources(spark, cleaned_df, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
