"""Current state of the video fact and product tables after operator loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.video_merge import BOOKING_KEY
from tallydock.runtime.scratch import materialize
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.tables import SCHEMAS, InputTables

_FACTS = "video_facts"
_PRODUCTS = "video_products"
_SLICES = "video_slices"
_HIGHEST_IDS = "video_highest_ids"

_SLICES_SCHEMA = (
    "source_id bigint, day_id bigint, file_id bigint, refilled boolean, edition int"
)
_ID_COLUMNS = ["fact_id", "product_id"]


class VideoWarehouse:
    """The input tables as a baseline, overlaid with the day partitions that loads have rewritten.

    A load appends a new version (``edition``) of only the affected days, partitioned by day and edition, and
    records in ``video_slices`` which file restated each source and day. A day's latest edition is a full
    snapshot of that day, even if empty, and readers skip older editions. The driver holds only one edition
    number per day, so memory use is bounded by the calendar.
    """

    def __init__(self, tables: InputTables, store: TableStore):
        self.tables, self.store = tables, store

    def products(self) -> DataFrame:
        """Return the product catalogue, including products added by loads."""
        return self.tables[_PRODUCTS].unionByName(
            self.store.read(_PRODUCTS, SCHEMAS[_PRODUCTS])
        )

    def facts(self) -> DataFrame:
        """Return the current facts. The read requires no join."""
        return self.traced_facts().drop("file_id")

    def traced_facts(self) -> DataFrame:
        """Return the current facts with their source ``file_id``, which is null for baseline facts."""
        baseline_facts = self.tables[_FACTS]
        editions = self._editions()
        day_id = F.col("day_id")
        unchanged_facts = baseline_facts.where(
            day_id.isNull() | ~day_id.isin(list(editions))
        )
        return unchanged_facts.unionByName(
            self._stored(editions).drop("edition"), allowMissingColumns=True
        )

    def compact(self) -> None:
        """Rewrite the stored facts with only each day's latest edition, so readers no longer list old partitions."""
        if editions := self._editions():
            with self.store.commit("compaction") as commit:
                commit.replace(_FACTS, self._stored(editions), "day_id", "edition")
                commit.replace(_SLICES, self.store.read(_SLICES, _SLICES_SCHEMA))

    def highest_ids(self) -> DataFrame:
        """Return the high-water marks of fact and product ids in the facts. Only the first load scans for them."""
        if self.store.has(_HIGHEST_IDS):
            return self.store.read(_HIGHEST_IDS)
        return materialize(_max_ids(self.tables[_FACTS]), "highest-ids")

    def unsettled(self, latest_files: DataFrame, refill: bool) -> DataFrame:
        """Return the slices not yet cleared by their latest file or, with ``refill``, not yet reloaded from it."""
        applied = self.store.read(_SLICES, _SLICES_SCHEMA).where(
            F.col("refilled") | F.lit(not refill)
        )
        last_applied = applied.groupBy(BOOKING_KEY).agg(
            F.max("file_id").alias("settled_by")
        )
        is_newer = F.coalesce(F.col("file_id") > F.col("settled_by"), F.lit(True))
        return (
            latest_files.join(last_applied, BOOKING_KEY, "left")
            .where(is_newer)
            .drop("settled_by")
        )

    def facts_on_days_of(self, slices: DataFrame) -> DataFrame:
        """Return the `traced_facts` for the days in ``slices``; other days are pruned from the scans."""
        day_ids = [row.day_id for row in slices.select("day_id").distinct().collect()]
        return self.traced_facts().where(F.col("day_id").isin(day_ids))

    def rewrite_days(
        self, commit: Commit, slices: DataFrame, facts: DataFrame, refilled: bool
    ) -> DataFrame:
        """Overwrite all facts for the days in ``slices`` with ``facts``, and return the stored rows."""
        next_edition = F.lit(max(self._editions().values(), default=0) + 1).alias(
            "edition"
        )
        commit.append(
            _SLICES,
            slices.select(
                *BOOKING_KEY, "file_id", F.lit(refilled).alias("refilled"), next_edition
            ),
        )
        return commit.append(
            _FACTS, facts.select("*", next_edition), "day_id", "edition"
        ).result()

    def add_products(
        self, commit: Commit, products: DataFrame, used_ids: DataFrame, facts: DataFrame
    ) -> None:
        """Append products and update the id high-water marks for the next load."""
        commit.append(_PRODUCTS, products)
        commit.replace(
            _HIGHEST_IDS, _max_ids(used_ids.union(facts.select(_ID_COLUMNS)))
        )

    def _stored(self, editions: dict[int, int]) -> DataFrame:
        partition_keys = [f"{day_id}/{edition}" for day_id, edition in editions.items()]
        stored_facts = self.store.read(
            _FACTS, f"{SCHEMAS[_FACTS]}, file_id bigint, edition int"
        )
        # Both are partition columns, so this filter prunes partitions and is never evaluated per row.
        return stored_facts.where(
            F.concat_ws("/", "day_id", "edition").isin(partition_keys)
        )

    def _editions(self) -> dict[int, int]:
        if not self.store.has(_SLICES):
            return {}
        return dict(
            self.store.read(_SLICES, _SLICES_SCHEMA)
            .groupBy("day_id")
            .max("edition")
            .collect()
        )


def _max_ids(facts: DataFrame) -> DataFrame:
    return facts.agg(*(F.max(column).alias(column) for column in _ID_COLUMNS))
