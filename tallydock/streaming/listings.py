"""A streaming data source that emits folder listings.

Spark's file source skips hidden and empty files, fails on a missing folder, lists on the driver and keeps all names
in driver memory. In this source, each offset represents one listing, run on the executors, and each micro-batch is a
full snapshot of the folders. The consumer compares it with the files already ingested and updates that state in the
same commit as its output. A batch replayed after a restart may list more files, but each is ingested exactly once.
"""

import time
from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tallydock.runtime.filesystem import SharedFolder
from tallydock.runtime.scratch import new_scratch_folder
from tallydock.sources.folders import (
    LISTING_SCHEMA,
    folder_entries,
    partition_folders,
    with_modified_timestamps,
)


def read_listing_stream(
    spark: SparkSession, root: str, folders_df: DataFrame | None = None
) -> DataFrame:
    """Stream `list_folders` rows, relisting each ``folder`` under ``root`` (or ``root`` itself) every micro-batch."""
    spark.dataSource.register(FolderListingDataSource)
    reader = spark.readStream.format(FolderListingDataSource.name()).option(
        "root", root
    )
    if folders_df is not None:
        table_path = new_scratch_folder(spark, "followed-folders")
        partition_folders(folders_df).write.parquet(table_path)
        reader = reader.option("folders", table_path)
    return with_modified_timestamps(reader.load())


class FolderListingDataSource(DataSource):
    """Streaming source of folder listings.

    Options: ``root``, and ``folders``, a Parquet table of folders under it. Each Parquet file becomes one partition.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_listings"

    def schema(self) -> str:
        return f"folder string, {LISTING_SCHEMA}"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["root"], self.options.get("folders"))


class _ListingReader(DataSourceStreamReader):
    def __init__(self, root: str, folder_table: str | None):
        self._root = root
        self._folder_table = folder_table

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        return {"listing": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if self._folder_table is None:
            return [InputPartition(None)]
        names = (
            name for name, _, _ in SharedFolder(self._folder_table).list_files(".")
        )
        return [
            InputPartition(name) for name in sorted(names) if name.endswith(".parquet")
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        drive, folders = SharedFolder(self._root), ["."]
        if partition.value is not None:
            with SharedFolder(self._folder_table).open(partition.value) as file:
                folders = (
                    pq.ParquetFile(file).read(use_threads=False)["folder"].to_pylist()
                )
        return (
            (folder, *entry)
            for folder in folders
            for entry in folder_entries(drive, folder)
        )
