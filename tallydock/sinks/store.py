"""Versioned storage for a job's output tables, with atomic multi-table commits.

Each run writes to new folders, ``<root>/<table>/version=<commit>.<append|replace>``, and finishes
by creating the marker ``<root>/_commits/<commit>``. Readers ignore folders without a marker, so an
interrupted run has no effect, and no data is ever overwritten or deleted. A table consists of its
latest replace version plus all later appends. Each root supports only one writer at a time.

For external readers, the pointer file ``<root>/<export>.current`` contains an export's current folder.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallydock.runtime.scratch import new_work_folder, submit_step

# Partition column for tables that are looked up by key; see `tallydock.sinks.keyed_log`.
BUCKET_COLUMN = "key_bucket"

_MAX_CONCURRENT_WRITES = 12


class TableStore:
    """Reads and writes the tables under an output root. Uses a new work folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._path(str(root) if root else new_work_folder(spark, "output"))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(root_path).toString()

    def folders(self, table: str) -> list[str]:
        """Return the table's active version folders, oldest first, or an empty list if it was never written."""
        versions, active_folders = self._list(table), []
        commit_ids = set(self._list("_commits")) if versions else ()
        for name in versions:
            commit_id, _, mode = name.removeprefix("version=").rpartition(".")
            if commit_id in commit_ids:
                active_folders = [
                    *(active_folders if mode == "append" else []),
                    f"{self.root}/{table}/{name}",
                ]
        return active_folders

    def tables(self) -> list[str]:
        """Return the names of all committed tables and exports."""
        return sorted(
            {name for name in self._list("") if name.isidentifier() and self.has(name)}
        )

    def has(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folders(table))

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Read the table's current rows. If a schema is given, a missing table returns an empty DataFrame."""
        return self.read_versions(table, schema).drop("version", BUCKET_COLUMN)

    def read_versions(
        self,
        table: str,
        schema: str | StructType | None = None,
        commit_numbers: Collection[int] | None = None,
    ) -> DataFrame:
        """Like `read`, but keep all partition columns and optionally filter to the given ``commit_numbers``."""
        folders = self.folders(table)
        if commit_numbers is not None:
            folders = [
                folder
                for folder in folders
                if _parse_commit_number(folder) in commit_numbers
            ]
        if schema is None and not folders:
            raise FileNotFoundError(
                f"No table {table!r} has been written under {self.root}"
            )
        if not folders:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in fields
            ]
            return self.spark.range(1).selectExpr(null_exprs).limit(0)
        reader = (
            self.spark.read.option("mergeSchema", True)
            if schema is None
            else self.spark.read.schema(schema)
        )
        return reader.option("basePath", f"{self.root}/{table}").parquet(*folders)

    def read_or(self, table: str, default_df: DataFrame) -> DataFrame:
        """Read the table's current rows, or return ``default_df`` if it has not been written yet."""
        return self.read(table, default_df.schema) if self.has(table) else default_df

    def holds(self, table: str, rows: DataFrame) -> bool:
        """Return whether the table exists and contains exactly the given rows."""
        stored_df = self.read(table, rows.schema)
        return (
            self.has(table)
            and not rows.exceptAll(stored_df).union(stored_df.exceptAll(rows)).count()
        )

    def update(self, table: str, rows: DataFrame) -> None:
        """Replace a table in a separate commit, skipping the write if its contents are unchanged."""
        if not self.holds(table, rows):
            with self.commit(table) as commit:
                commit.replace(table, rows)

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label has been published."""
        return any(
            commit_id.split("-", 2)[2] == label for commit_id in self._list("_commits")
        )

    @contextmanager
    def commit(self, label: str = "run") -> Iterator["Commit"]:
        """Open a commit and publish its writes, if any, when the block exits without an error."""
        prior_commits = self._list("_commits")
        commit_id = f"{len(prior_commits) + 1:08}-{uuid.uuid4().hex[:8]}-{label}"
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            commit = Commit(self, commit_id, pool)
            yield commit
            commit.wait()
        if commit.is_empty():
            return
        if self._list("_commits") != prior_commits:
            raise RuntimeError(
                f"Another job wrote to {self.root} meanwhile; this run is not published"
            )
        self._files.create(
            self._path(f"{self.root}/_commits/{commit_id}"), False
        ).close()
        for name, folder in commit.exports.items():
            with closing(
                self._files.create(self._path(f"{self.root}/{name}.current"), True)
            ) as pointer_file:
                pointer_file.write(f"{folder}\n".encode())

    def compact(self, table: str) -> None:
        """Compact a table's appended versions into a single version, which is faster to open."""
        with self.commit(f"compact_{table}") as commit:
            commit.replace(table, self.read(table))

    def _list(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        if not self._files.exists(path):
            return []
        # Stringify all paths in a single JVM call; fetching the names individually takes three calls per path.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(path)
        )
        paths_str = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(rf"{re.escape(path.toString())}/([^,}}]+)", paths_str))


class Commit:
    """Tracks the writes of one run. Writes start immediately and run concurrently.

    ``append`` and ``replace`` return a future of the written DataFrame for use in downstream steps.
    """

    def __init__(self, store: TableStore, commit_id: str, pool: ThreadPoolExecutor):
        self._store = store
        self._id = commit_id
        self._pool = pool
        self._writes: list[Future] = []
        self._cleared: set[str] = set()
        self.exports: dict[str, str] = {}
        self.number = _parse_commit_number(commit_id)

    def append(
        self, table: str, rows: DataFrame, *partition_by: str
    ) -> Future[DataFrame]:
        """Append the rows to a Parquet table."""
        mode = "replace" if table in self._cleared else "append"
        return self._write_parquet(self._folder(table, mode), rows, partition_by)

    def clear(self, table: str) -> None:
        """Mark the table so that a later append in this commit replaces its contents."""
        self._cleared.add(table)

    def replace(
        self, table: str, rows: DataFrame, *partition_by: str
    ) -> Future[DataFrame]:
        """Replace the contents of a Parquet table with the rows."""
        return self._write_parquet(self._folder(table, "replace"), rows, partition_by)

    def export(self, name: str, writer: DataFrameWriter) -> str:
        """Replace an export using a configured writer and return the output folder."""
        folder = self.exports[name] = self._folder(name, "replace")
        writer.save(folder)
        return folder

    def meanwhile[Result](self, step: Callable[[], Result]) -> Future[Result]:
        """Run a step that triggers further writes in the background. The commit waits for it and fails if it fails."""
        future = submit_step(self._pool, self._store.spark, step)
        self._writes.append(future)
        return future

    def is_empty(self) -> bool:
        """Return whether the commit has no writes or exports."""
        return not self._writes and not self.exports

    def wait(self) -> None:
        """Block until all writes complete, raising the first error encountered."""
        for future in self._writes:
            future.result()

    def _folder(self, table: str, mode: str) -> str:
        return f"{self._store.root}/{table}/version={self._id}.{mode}"

    def _write_parquet(
        self, folder: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> Future[DataFrame]:
        spark = self._store.spark

        def write() -> DataFrame:
            if partition_by:
                # Rebalancing keeps the file count per partition low while still splitting skewed partitions.
                rows.hint("rebalance", *partition_by).write.partitionBy(
                    *partition_by
                ).parquet(folder)
            else:
                rows.write.parquet(folder)
            return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)

        return self.meanwhile(write)


def _parse_commit_number(commit_id_or_folder: str) -> int:
    return int(commit_id_or_folder.rpartition("version=")[2].partition("-")[0])
