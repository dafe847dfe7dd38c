"""Jobs that export results as files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.film_report import assemble_report
from tallydock.operators.video_star import MEASURES, with_week_id
from tallydock.plans.report.weekly import build_report_parts
from tallydock.runtime.scratch import releasing_scratch
from tallydock.settings import CHANNELS, REPORT_SCOPE, ReportScope
from tallydock.sinks.exports import (
    csv_writer,
    json_writer,
    read_csv_export,
    read_json_export,
    with_decimal_commas,
)
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables

_log = logging.getLogger(__name__)


@releasing_scratch
def export_title_report_csv(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    scope: ReportScope = REPORT_SCOPE,
) -> DataFrame:
    """Export the weekly film report as gzipped CSV with decimal commas, for European spreadsheets.

    Overwrites the ``title_report_csv`` export and returns its records as strings. The file
    ``title_report_csv.current`` in the output root always points to the latest export folder.
    """
    # Format before the join, which repeats each title's totals on all of its rows.
    report = assemble_report(
        *map(
            with_decimal_commas,
            build_report_parts(InputTables(spark, tables_dir), scope),
        )
    )
    with TableStore(spark, output_root).commit() as out:
        export_dir = out.export("title_report_csv", csv_writer(report, "gzip"))
    return read_csv_export(spark, export_dir, report.columns)


def export_json_records(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export every purchase and rental, with its title, store and week, as JSON records."""
    return publish_json(
        build_labelled_sales(InputTables(spark, tables_dir)),
        TableStore(spark, output_root),
        compression,
    )


def build_labelled_sales(tables: InputTables) -> DataFrame:
    """Return purchase and rental facts enriched with their title, store and week."""
    channel_products = tables["video_products"].where(F.col("channel").isin(*CHANNELS))
    return (
        with_week_id(
            tables["video_facts"].join(channel_products, "product_id"),
            tables["calendar_days"],
        )
        .join(tables["video_sources"], "source_id")
        .select("fact_id", "title", "channel", "source_name", "week_id", *MEASURES)
    )


def publish_json(
    result: DataFrame, store: TableStore, compression: str = "gzip"
) -> DataFrame:
    """Overwrite the ``records_json`` export with ``result`` and return the records as written.

    The ``export_status`` table is set to ``ok`` or ``no data``, so consumers can distinguish an empty
    result from a failed run. Files are gzipped by default because every record repeats the column
    names; pass ``compression="none"`` for plain text.
    """
    with store.commit() as out:
        export_dir = out.export("records_json", json_writer(result, compression))
        records = read_json_export(store.spark, export_dir, result.schema)
        status = "no data" if records.isEmpty() else "ok"
        if status != "ok":
            _log.warning("No data: the export in %s is empty", export_dir)
        out.replace(
            "export_status",
            store.spark.sql("SELECT :status AS status", {"status": status}),
        )
    return records
