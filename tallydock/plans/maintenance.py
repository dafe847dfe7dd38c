"""Table compaction, which keeps reads from an output root fast after many runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.plans.intake import folders, ledgers, mail, progress
from tallydock.plans.retail.monthly_facts import MONTHLY_FACTS_TABLE, MonthlyFacts
from tallydock.plans.retail.warehouse import RetailWarehouse
from tallydock.plans.video.warehouse import VideoWarehouse
from tallydock.runtime.scratch import releasing_scratch
from tallydock.runtime.sizing import stored_bytes
from tallydock.sinks.store import TableStore
from tallydock.sources.tables import InputTables

_KEYED_LOGS = (
    folders.DELIVERED_FILES_LOG,
    mail.DELIVERED_ATTACHMENTS_LOG,
    ledgers.LEDGER_LOG,
    ledgers.BOOKMARKS_LOG,
    ledgers.FILES_READ_LOG,
    progress.CHECKSUMS_LOG,
)
# Append-only tables that average at least this size per version do not benefit from compaction.
_LARGE_VERSION_BYTES = 128 * 2**20


@releasing_scratch
def compact_output(
    spark: SparkSession, tables_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Compact each multi-version table into a single version, dropping superseded rows.

    Job results are unaffected. Each table is committed separately, so an interrupted compaction keeps its progress.
    Returns each compacted table with its previous version count.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    custom_compactors = {
        "retail_facts": RetailWarehouse(tables, store).compact,
        "video_facts": VideoWarehouse(tables, store).compact,
        MONTHLY_FACTS_TABLE: MonthlyFacts(store).compact,
        **{log.name: partial(log.compact, store) for log in _KEYED_LOGS},
    }
    compacted_tables = []
    for name in store.tables():
        version_count = len(store.folders(name))
        if version_count > 1 and (
            name in custom_compactors
            or stored_bytes(store.read(name)) < version_count * _LARGE_VERSION_BYTES
        ):
            custom_compactors.get(name, partial(store.compact, name))()
            compacted_tables.append((name, version_count))
    return spark.createDataFrame(compacted_tables, "table string, versions int")
