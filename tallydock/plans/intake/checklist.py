"""Delivery tracker state across all intake jobs. The tracker is maintained manually; runs only log received rows."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators import tracker
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.tables import InputTables

TICKS_TABLE = "tracker_ticks"

# Takes (tracker rows, deliveries) and returns the ``row_id`` of each tracker row that matches a delivery.
RowFinder = Callable[[DataFrame, DataFrame], DataFrame]


class DeliveryTracker:
    """A merge-on-read view of the ``tracker_rows`` input table and the stored ``tracker_ticks`` log."""

    def __init__(self, tables: InputTables, store: TableStore):
        self._tracker = tables["tracker_rows"]
        self._store = store

    def rows(self) -> DataFrame:
        """Return the current tracker, including new tabs and rows, with ``ticked`` set on rows logged by a run."""
        return tracker.tick(
            self._tracker, self._store.read(TICKS_TABLE, "row_id bigint")
        )

    def tick(
        self, commit: Commit, deliveries: DataFrame, find_rows: RowFinder
    ) -> Future[DataFrame]:
        """Log and return the rows that match the deliveries. Write deliveries without a tab to ``missing_tabs``.

        Only the deliveries' tabs are searched. There are at most 100, as tab names end in a two-digit week number.
        """
        commit.meanwhile(
            lambda: commit.replace(
                "missing_tabs",
                tracker.get_deliveries_without_tab(deliveries, self._tracker),
            )
        )
        candidate_rows = self._tracker.join(
            F.broadcast(deliveries.select("tab_name").distinct()), "tab_name", "semi"
        )
        matched_rows = (
            find_rows(candidate_rows, deliveries)
            .distinct()
            .withColumn("ticked_at", F.current_timestamp())
        )
        return commit.append(TICKS_TABLE, matched_rows)
