"""Numpy work inside tasks: Arrow conversions, bounded pieces of a batch, and shards that answer requests."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_TASKS = 2**15


def pieces(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut consecutive rows into slices whose sizes add up to about ``budget``. No row is split."""
    return runs((np.cumsum(sizes) - sizes) // budget)


def runs(keys: np.ndarray) -> Iterator[slice]:
    """The stretches of equal neighbours in an array."""
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(edges) if start < stop)


def rank_within_runs(keys: np.ndarray) -> np.ndarray:
    """For a sorted array, how many equal values come before each one."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """For batches that are sorted by a whole number, each number with a stream of its rows."""

    def stretches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from ((int(keys[run.start]), batch[run]) for run in runs(keys))

    return (
        (number, map(itemgetter(1), group))
        for number, group in groupby(stretches(), itemgetter(0))
    )


def repartition_by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """The rows of each ``shard`` together, and in a partition of their own unless the shards are very many."""
    rows = rows.repartitionById(min(shards, _MAX_TASKS), F.col("shard"))
    return rows.sortWithinPartitions("shard") if shards > _MAX_TASKS else rows


def cogroup_by_shard(
    resident: DataFrame,
    requests: DataFrame,
    shards: int,
    answer: Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    """Call ``answer(resident rows, batches of requests)`` for each ``shard`` that has both, one at a time in a task.

    Both tables number their shards from 0 in a column ``shard``. Unlike a cogroup, this holds only the
    resident side in memory: the requests stream past it, however many one shard attracts.
    """
    resident_columns = resident.columns
    request_columns = requests.columns

    def run_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_side, held = None, None
        for side, group in group_sorted_batches(batches, "side"):
            if side % 2 == 0:
                held_side = side
                held = pa.Table.from_batches(
                    batch.select(resident_columns) for batch in group
                )
            elif side - 1 == held_side:
                yield from answer(
                    held, (batch.select(request_columns) for batch in group)
                )

    shard = F.col("shard")
    return (
        resident.withColumn("side", shard * 2)
        .unionByName(
            requests.withColumn("side", shard * 2 + 1), allowMissingColumns=True
        )
        .repartitionById(min(shards, _MAX_TASKS), shard)
        .sortWithinPartitions("side")
        .mapInArrow(run_shards, returns)
    )
