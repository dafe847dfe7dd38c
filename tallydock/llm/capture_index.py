"""A two-level index from URL keys to archive records, modelled on the ZipNum indexes used by web archives.

Captures are sorted by key and written as JSON lines in compressed blocks. The directory has one row per
block, with its first and last key. A lookup binary-searches the directory and reads only the blocks it needs.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.batches import cogroup_by_shard
from tallydock.llm.member_files import new_file, read_range
from tallydock.runtime.filesystem import SharedFolder

CAPTURES_SCHEMA = (
    "key string, page_id bigint, file string, offset bigint, length bigint"
)
DIRECTORY_SCHEMA = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)
_CAPTURE_COLUMNS = CAPTURES_SCHEMA.split()[::2]


def write_index_blocks(
    captures: DataFrame, folder: SharedFolder, rows_per_block: int
) -> DataFrame:
    """Return the block directory for materialized captures. Evaluating it writes the blocks, one file per key range."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        if (first_row := next(rows, None)) is None:
            return
        entries = []
        with new_file(folder, "blocks", ".jsonl.gz") as (file_name, stream):
            for block in batched(chain([first_row], rows), rows_per_block):
                gzip_member = gzip.compress(
                    "".join(json.dumps(row) + "\n" for row in block).encode(),
                    6,
                    mtime=0,
                )
                location = {
                    "file": file_name,
                    "offset": stream.tell(),
                    "length": stream.write(gzip_member),
                }
                entries.append(
                    {"first_key": block[0][0], "last_key": block[-1][0], **location}
                )
        yield pa.RecordBatch.from_pylist(entries)

    partitioned = captures.select(_CAPTURE_COLUMNS).repartitionByRange(
        *_CAPTURE_COLUMNS
    )
    return partitioned.sortWithinPartitions(_CAPTURE_COLUMNS).mapInArrow(
        write_partition, DIRECTORY_SCHEMA
    )


def find_captures(
    directory: DataFrame, folder: SharedFolder, ranges: DataFrame
) -> DataFrame:
    """Return the captures with a key between ``low`` and ``high`` inclusive, once per distinct matching range.

    Only the first and last key of each index file are broadcast, which is one row per writer task. These bounds
    route each range to the files it overlaps, and the task for each file then searches that file's directory.
    """
    file_bounds = (
        directory.groupBy("file").agg(F.min("first_key"), F.max("last_key")).collect()
    )
    if not file_bounds:
        return directory.sparkSession.createDataFrame([], CAPTURES_SCHEMA)
    first_keys, last_keys, files = zip(
        *sorted(
            (first_key, last_key, file) for file, first_key, last_key in file_bounds
        )
    )

    @F.arrow_udf("array<int>")
    def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
        key_ranges = zip(lows.to_pylist(), highs.to_pylist())
        return pa.array(
            [
                list(_find_overlapping_ranges(first_keys, last_keys, low, high))
                for low, high in key_ranges
            ],
            pa.list_(pa.int32()),
        )

    file_shards = directory.sparkSession.createDataFrame(
        pa.table({"file": files, "shard": range(len(files))})
    )
    sharded_directory = directory.join(
        F.broadcast(file_shards.withColumn("shard", F.col("shard").cast("int"))), "file"
    )
    requests = ranges.select("low", "high").dropna().distinct()
    requests = requests.withColumn(
        "shard", F.explode(find_overlapping_shards("low", "high"))
    )
    return cogroup_by_shard(
        sharded_directory,
        requests,
        len(files),
        partial(_search_index_file, folder),
        CAPTURES_SCHEMA,
    )


def _find_overlapping_ranges(
    first_keys: Sequence[str], last_keys: Sequence[str], low: str, high: str
) -> range:
    """Return the indices of the sorted key ranges that overlap ``[low, high]``."""
    return range(bisect_left(last_keys, low), bisect_right(first_keys, high))


def _search_index_file(
    folder: SharedFolder, blocks: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    directory = blocks.sort_by("offset").to_pydict()
    for batch in requests:
        ranges_by_block = defaultdict(list)
        for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
            for block_index in _find_overlapping_ranges(
                directory["first_key"], directory["last_key"], low, high
            ):
                ranges_by_block[block_index].append((low, high))
        for block_index, key_ranges in sorted(ranges_by_block.items()):
            gzip_member = read_range(
                folder,
                *(
                    directory[column][block_index]
                    for column in ("file", "offset", "length")
                ),
            )
            rows = json.loads(
                b"[%s]" % b",".join(gzip.decompress(gzip_member).splitlines())
            )
            keys = [row[0] for row in rows]
            if matches := [
                rows[index]
                for low, high in key_ranges
                for index in _find_overlapping_ranges(keys, keys, low, high)
            ]:
                yield pa.record_batch(list(zip(*matches)), _CAPTURE_COLUMNS)
