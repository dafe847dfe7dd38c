"""Read Parquet rows directly from storage in the task that needs them, to avoid shuffling the data.

Only a ``key, file`` index is shuffled. Like the checkpoint directory, the table must be on storage that Python
workers can access. A retried task rereads its rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.batches import cogroup_by_shard
from tallydock.runtime.filesystem import SharedFolder


def build_file_index(parquet_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct pairs of integer ``key`` and source ``file`` for a DataFrame read from Parquet."""
    return parquet_df.select(key, F.input_file_name().alias("file")).distinct()


def read_indexed_rows(file_index: pa.Table, key: str) -> pa.Table:
    """Read the rows referenced by `build_file_index` entries from within a task, skipping non-matching row groups."""
    keys_by_file = defaultdict(list)
    for entry in file_index.to_pylist():
        keys_by_file[entry["file"]].append(entry[key])
    return pa.concat_tables(
        table
        for uri, key_values in keys_by_file.items()
        for table in _read_matching_rows(uri, key, key_values)
    )


def serve_from_parquet(
    file_index_df: DataFrame,
    requests_df: DataFrame,
    num_shards: int,
    handler: Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    output_schema: str,
    key: str = "shard",
) -> DataFrame:
    """Run `cogroup_by_shard`, loading the rows for each ``shard`` from Parquet using its file index entries."""
    return cogroup_by_shard(
        file_index_df,
        requests_df,
        num_shards,
        lambda entries, requests: handler(read_indexed_rows(entries, key), requests),
        output_schema,
    )


def _read_matching_rows(
    uri: str, key: str, key_values: list[int]
) -> Iterator[pa.Table]:
    folder, _, filename = unquote(uri).rpartition("/")
    with SharedFolder(folder).open(filename) as stream, pq.ParquetFile(
        stream
    ) as parquet_file:
        key_index = [column.path for column in parquet_file.schema].index(key)
        for row_group in range(parquet_file.num_row_groups):
            stats = (
                parquet_file.metadata.row_group(row_group).column(key_index).statistics
            )
            if (
                stats is None
                or not stats.has_min_max
                or any(stats.min <= value <= stats.max for value in key_values)
            ):
                table = parquet_file.read_row_group(row_group, use_threads=False)
                yield table.filter(np.isin(table[key].to_numpy(), key_values))
