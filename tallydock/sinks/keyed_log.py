"""Append-only keyed state whose lookup cost scales with the requested keys rather than the table's history.

A run appends only the keys it changes, and each key's rows are merged on read. An append is bucketed by a prefix
of the key's hash: zero bits for a small append, and more bits for a larger one. A bucket id is a leading 1 bit
followed by that prefix, so appends of any size can coexist and a lookup reads one bucket per append per key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.functions.numbers import isin_integers
from tallydock.operators.joins import semi_join_keys
from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import stored_bytes
from tallydock.sinks.store import BUCKET_COLUMN, Commit, TableStore

BUCKET_BYTES_CONF = "spark.tallydock.bucketBytes"
_BUCKET_BYTES = 32 * 2**20
_MAX_BUCKET_BITS = 14


@dataclass(frozen=True)
class KeyedLog:
    """A merge-on-read table. A key's current row has the highest ``latest_by``; ties go to the newest version."""

    name: str
    schema: str
    key: Sequence[str]
    latest_by: Sequence[str] = ()

    def add(self, commit: Commit, df: DataFrame, *source_tables: DataFrame) -> None:
        """Append rows. If ``df`` is not a stored table, pass the stored ``source_tables`` that bound its size."""
        bucket_bytes = int(
            df.sparkSession.conf.get(BUCKET_BYTES_CONF, str(_BUCKET_BYTES))
        )
        num_buckets = max(
            sum(map(stored_bytes, source_tables or [df])) / bucket_bytes, 1
        )
        prefix_bits = min(math.ceil(math.log2(num_buckets)), _MAX_BUCKET_BITS)
        columns = [
            name for name in StructType.fromDDL(self.schema).names if name in df.columns
        ]
        bucket = F.shiftright(
            self._finest_bucket(), _MAX_BUCKET_BITS - prefix_bits
        ).alias(BUCKET_COLUMN)
        commit.append(self.name, df.select(*columns, bucket), BUCKET_COLUMN)

    def current(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self._log(store))

    def lookup(self, store: TableStore, lookup_keys: DataFrame) -> DataFrame:
        """Return the `current` rows for ``lookup_keys``. Other buckets are pruned and other keys are not shuffled."""
        if not store.has(self.name):
            return store.read(self.name, self.schema)
        keys = materialize(
            lookup_keys.select(*self.key).distinct(), f"{self.name}-keys"
        )
        leaf_buckets = [
            row[0] for row in keys.select(self._finest_bucket()).distinct().collect()
        ]
        buckets = {
            bucket >> shift
            for bucket in leaf_buckets
            for shift in range(_MAX_BUCKET_BITS + 1)
        }
        return self._merged(
            semi_join_keys(
                self._log(store).where(isin_integers(BUCKET_COLUMN, buckets)),
                keys,
                self.key,
            )
        )

    def compact(self, store: TableStore) -> None:
        """Rewrite the table with only its `current` rows, choosing the bucket count by size."""
        with store.commit(f"compact_{self.name}") as commit:
            commit.clear(self.name)
            self.add(commit, self.current(store), self._log(store))

    def _log(self, store: TableStore) -> DataFrame:
        return store.read_versions(
            self.name, f"{self.schema}, version string, {BUCKET_COLUMN} int"
        )

    def _merged(self, log: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        value_struct = F.struct(*(name for name in columns if name not in self.key))
        latest = F.max_by(value_struct, F.struct(*self.latest_by, "version")).alias(
            "latest"
        )
        return (
            log.groupBy(*self.key)
            .agg(latest)
            .select(*self.key, "latest.*")
            .select(columns)
        )

    def _finest_bucket(self) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(*self.key), 64 - _MAX_BUCKET_BITS)
            + 2**_MAX_BUCKET_BITS
        ).cast("int")
