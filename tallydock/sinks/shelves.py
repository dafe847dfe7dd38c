"""A copy-on-write table whose slices are overwritten in full, so readers never scan superseded rows.

A *slice* is the unit of data that one file covers, such as one month for a source; the file with the highest id
owns it. Slices are stored in subpartitions of the period partition, identified by the ``shelf`` column. A large
slice gets its own subpartition, while small slices of a period share one to avoid small files. A load that
overwrites a slice retires its subpartition and rewrites the other slices in it along with the new rows. Active
subpartitions therefore hold only current rows, and write amplification is at most about one subpartition per slice.

The ``<name>_slices`` table records each slice's owning file and subpartition. Readers hold one id per active
subpartition in memory, which is less than Spark needs for the file listing.
"""

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.functions.numbers import isin_integers
from tallydock.operators.joins import skew_join
from tallydock.runtime.sizing import with_join_hint
from tallydock.sinks.store import Commit, TableStore

PARTITION_ROWS_CONF = "spark.tallydock.shelfRows"
_DEFAULT_PARTITION_ROWS = 250_000
# A subpartition id is the number of the commit that wrote it, followed by this many position bits.
_POSITION_BITS = 32


class PeriodPartitionedTable:
    """A stored table that is overwritten by slice. The last column of ``slice_key`` is the period."""

    def __init__(
        self, store: TableStore, name: str, schema: str, slice_key: Sequence[str]
    ):
        self._store = store
        self._name = name
        self._key = list(slice_key)
        self._schema = StructType.fromDDL(f"{schema}, shelf bigint")
        metadata_schema = StructType.fromDDL(
            "file_id bigint, row_count bigint, shelf bigint"
        )
        self._slices_schema = StructType(
            [*(self._schema[column] for column in slice_key), *metadata_schema]
        )

    def slices(self) -> DataFrame:
        """Return each slice with its owning ``file_id``, including empty slices."""
        return self._store.read(f"{self._name}_slices", self._slices_schema)

    def rows(self) -> DataFrame:
        """Return the current rows. The read requires no join, and a filter on the period prunes further partitions."""
        return self._on_shelves_of(self.slices()).drop("shelf")

    def plan(self, incoming_slices: DataFrame, *, repack: bool = False) -> DataFrame:
        """Build a write plan for incoming ``(slice key, file_id, row_count)`` rows; the count may be an estimate.

        The plan lists all slices and must be materialized by the caller. New and overwritten slices have a null
        ``shelf``. They, and existing slices that must be relocated, have a ``new_place``. With ``repack``, all
        slices are relocated.
        """
        partition_id = F.col("shelf")
        period_column = self._key[-1]
        candidates = incoming_slices.select(
            *self._key, "file_id", "row_count"
        ).unionByName(self.slices(), allowMissingColumns=True)
        latest_file = F.max(F.struct("file_id", "shelf", "row_count")).alias("owner")
        slices = candidates.groupBy(self._key).agg(
            latest_file, F.max(partition_id).alias("former")
        )
        slices = slices.select(
            *self._key, "owner.*", "former", F.xxhash64(period_column).alias("period")
        )
        if repack or not self._store.has(self._name):
            slices = slices.withColumn("moves", F.lit(True))
        else:
            partition_window = Window.partitionBy(
                "former", F.when(F.col("former").isNull(), F.xxhash64(*self._key))
            )
            slices = slices.withColumn(
                "moves", F.bool_or(partition_id.isNull()).over(partition_window)
            )

        fill_ratio = F.greatest("row_count", F.lit(1)) / int(
            self._store.spark.conf.get(
                PARTITION_ROWS_CONF, str(_DEFAULT_PARTITION_ROWS)
            )
        )
        num_shared_partitions = F.ceil(
            F.sum(F.when(F.col("moves") & (fill_ratio < 0.5), fill_ratio))
        ).alias("shared_shelves")
        slice_hash = F.xxhash64(*self._key)
        partition_hash = F.when(
            fill_ratio < 0.5, F.xxhash64("period", F.pmod(slice_hash, "shared_shelves"))
        ).otherwise(slice_hash)
        new_position = F.when(
            F.col("moves"), F.pmod(partition_hash, F.lit(2**_POSITION_BITS))
        ).alias("new_place")
        slices_with_counts = skew_join(
            slices, slices.groupBy("period").agg(num_shared_partitions), "period"
        )
        return slices_with_counts.select(*self._slices_schema.names, new_position)

    def won(self, plan: DataFrame) -> DataFrame:
        """Return the plan's new and overwritten slices, with the ``new_place`` that their rows must have."""
        return plan.where(F.col("shelf").isNull()).select(
            *self._key, "file_id", "new_place"
        )

    def placed(self, df: DataFrame, slices: DataFrame) -> DataFrame:
        """Return the rows that belong to the given planned slices, with their ``new_place``. The join is null-safe."""
        join_key = F.struct(*self._key).alias("_slice")
        positions = with_join_hint(slices.select(join_key, "new_place"))
        return df.select("*", join_key).join(positions, "_slice").drop("_slice")

    def write(
        self, commit: Commit, plan: DataFrame, new_rows: DataFrame | None = None
    ) -> Future[DataFrame]:
        """Execute a materialized plan, given the rows of the slices from `won`. Returns a future of all rows written."""
        relocated_slices = plan.where(
            F.col("shelf").isNotNull() & F.col("new_place").isNotNull()
        )
        output_df = self.placed(
            self._on_shelves_of(relocated_slices).drop("shelf"), relocated_slices
        )
        if new_rows is not None:
            output_df = output_df.unionByName(new_rows)
        new_partition_id = F.col("new_place") + (commit.number << _POSITION_BITS)
        commit.replace(
            f"{self._name}_slices",
            plan.withColumn("shelf", F.coalesce(new_partition_id, "shelf")).drop(
                "new_place"
            ),
        )
        return commit.append(
            self._name,
            output_df.withColumn("shelf", new_partition_id).drop("new_place"),
            self._key[-1],
            "shelf",
        )

    def _on_shelves_of(self, slices: DataFrame) -> DataFrame:
        active_partitions = (
            slices.select("shelf").distinct().collect()
            if self._store.has(self._name)
            else []
        )
        partition_ids = [row.shelf for row in active_partitions]
        stored_df = self._store.read_versions(
            self._name,
            self._schema,
            {partition_id >> _POSITION_BITS for partition_id in partition_ids},
        )
        return stored_df.where(isin_integers("shelf", partition_ids)).select(
            self._schema.names
        )
