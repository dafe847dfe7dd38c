"""Retail fact table that uses the retailers' natural keys and is overwritten by source and month."""

from pyspark.sql import DataFrame

from tallydock.functions.numbers import coalesce_to_zero
from tallydock.operators import retail_feed
from tallydock.operators.batches import CheckedFeed
from tallydock.operators.retail_feed import MONTH_SLICE, RETAIL_MEASURES
from tallydock.runtime.scratch import materialize
from tallydock.sinks.shelves import PeriodPartitionedTable
from tallydock.sinks.store import Commit, TableStore

MONTHLY_FACTS_TABLE = "monthly_facts"

_FACTS_SCHEMA = """
    source_name string, month_id int, day_id bigint, file_id bigint, row_no int, product_code string,
    outlet_code string, sales_volume decimal(18,4), sales_value decimal(18,4), stock_volume decimal(18,4)"""


class MonthlyFacts:
    """The period-partitioned ``monthly_facts`` table. The latest file per source and month takes precedence."""

    def __init__(self, store: TableStore):
        self._store = store
        self._shelves = PeriodPartitionedTable(
            store, MONTHLY_FACTS_TABLE, _FACTS_SCHEMA, MONTH_SLICE
        )

    def load(self, out: Commit, feed: CheckedFeed) -> None:
        """Load the valid files. Rows from files that are already superseded are never written."""
        valid_files = feed.sound().verdicts.withColumnsRenamed(
            {"folder": "source_name", "reading_count": "row_count"}
        )
        partition_plan = materialize(self._shelves.plan(valid_files), "shelves")
        latest_files = self._shelves.won(partition_plan).join(
            valid_files.select("file_id", "day_id"), "file_id"
        )
        self._shelves.write(
            out, partition_plan, retail_feed.readings(feed.lines, latest_files)
        )

    def facts(self) -> DataFrame:
        """Return the current fact rows."""
        return self._shelves.rows()

    def totals(self) -> DataFrame:
        """Return one row per source and month with its file ID, counts and sums (0 if the file has no facts)."""
        file_totals = self.facts().groupBy("file_id").agg(*retail_feed.reading_totals())
        monthly_totals = self._shelves.slices().join(file_totals, "file_id", "left")
        count_columns = ["sales_facts", "stock_facts"]
        sum_columns = (coalesce_to_zero(name).alias(name) for name in RETAIL_MEASURES)
        return monthly_totals.fillna(0, count_columns).select(
            *MONTH_SLICE, "file_id", *count_columns, *sum_columns
        )

    def compact(self) -> None:
        """Repack the undersized partitions left by many small loads."""
        with self._store.commit(f"compact_{MONTHLY_FACTS_TABLE}") as out:
            out.clear(MONTHLY_FACTS_TABLE)
            self._shelves.write(
                out,
                materialize(
                    self._shelves.plan(self._shelves.slices(), repack=True), "shelves"
                ),
            )
