"""Job that resumes retail batches stopped by invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators import retail_feed
from tallydock.operators.batches import (
    CheckedFeed,
    get_quarantined_files,
    with_run_numbers,
)
from tallydock.operators.joins import anti_join_processed
from tallydock.plans.retail.monthly_facts import MonthlyFacts
from tallydock.runtime.scratch import materialize
from tallydock.settings import RETAIL_LAYOUT, RetailLayout
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables

_PROGRESS_SCHEMA = "file_id bigint, run_no int, fault string"


def resume_retail_load(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    runs: int | None = None,
    layout: RetailLayout = RETAIL_LAYOUT,
) -> DataFrame:
    """Resume stopped batches until every file is loaded or quarantined, skipping processed files.

    Each run processes a batch up to its first invalid file and quarantines that file. A file's run
    number is derived from the invalid files before it, so any number of runs takes a single pass;
    ``runs`` limits that number. ``file_progress`` tracks the files processed so far.

    Returns each processed file's run number and outcome: rejected, live, or superseded by a newer file.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    monthly_facts = MonthlyFacts(store)
    progress = store.read("file_progress", _PROGRESS_SCHEMA)
    pending_files = anti_join_processed(tables.files("retail"), progress, "file_id")

    lines = materialize(retail_feed.read_lines(pending_files, layout), "retail-lines")
    validation_results = materialize(
        retail_feed.assess_files(lines, tables["calendar_days"]), "retail-verdicts"
    )
    file_runs = with_run_numbers(validation_results)
    if runs is not None:
        file_runs = file_runs.where(F.col("run_no") <= runs)
    last_run_no = progress.agg(F.coalesce(F.max("run_no"), F.lit(0))).scalar()
    processed_files = materialize(
        file_runs.withColumn("run_no", F.col("run_no") + last_run_no), "handled-files"
    )
    with store.commit() as out:
        monthly_facts.load(out, CheckedFeed(processed_files, lines))
        out.append("quarantine", get_quarantined_files(processed_files, pending_files))
        out.append(
            "file_progress", processed_files.select("file_id", "run_no", "fault")
        )

    live_fact_count = F.col("sales_facts") + F.col("stock_facts")
    outcome = (
        F.when(F.col("fault").isNotNull(), "rejected")
        .when(live_fact_count.isNull(), "superseded")
        .otherwise("live")
    )
    return (
        store.read("file_progress", _PROGRESS_SCHEMA)
        .join(monthly_facts.totals(), "file_id", "left")
        .select(
            "file_id",
            "run_no",
            outcome.alias("outcome"),
            F.coalesce(live_fact_count, F.lit(0)).alias("live_facts"),
        )
    )
