"""Shard layout for posting lists, and second-level centroids for splitting long lists.

The first level is fitted in driver memory, which limits the number of lists. Once a table outgrows that limit,
executors split each list into sublists with their own centroid graph. These graphs are stored in a table, and
postings and queries are shuffled to the tasks that load them. The default sample size supports 4,096 lists of
4,096 sublists each.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.batches import rank_within_runs, runs, to_matrix
from tallydock.llm.centroid_graph import CentroidGraph
from tallydock.llm.stored_rows import build_file_index, serve_from_parquet
from tallydock.runtime.scratch import materialize

# Minimum number of sampled vectors per centroid.
POINTS_PER_CENTROID = 8
_SEARCH_BATCH_SIZE = 512
_SUBLISTS_SCHEMA = "list int, centroid array<double>, links array<bigint>, start bigint"


class ShardLayout(NamedTuple):
    """Contiguous posting lists, with list ``i`` starting at slot ``offsets[i]`` and ``shard_size`` slots per shard.

    A list skewed by duplicate vectors therefore spans several shards, and no task holds more than one shard.
    """

    offsets: np.ndarray
    shard_size: int

    @property
    def lists(self) -> int:
        """The number of lists."""
        return len(self.offsets) - 1

    @property
    def shards(self) -> int:
        """The number of shards needed to cover all lists."""
        return math.ceil(self.offsets[-1] / self.shard_size)

    def place_in_list(self, *columns: str) -> Column:
        """Hash the columns to a slot in each row's ``list``, relative to the start of that list."""
        return F.pmod(
            F.xxhash64(*columns),
            F.greatest(self._offset(1) - self._offset(0), F.lit(1)),
        )

    def some_shard(self, *columns: str) -> Column:
        """Return the shard containing the slot chosen by `place_in_list`."""
        return self._shard(self._offset(0) + self.place_in_list(*columns))

    def all_shards(self) -> Column:
        """Return the shards spanned by each row's ``list``, which must be non-empty."""
        return F.sequence(
            self._shard(self._offset(0)), self._shard(self._offset(1) - 1)
        )

    def draw_shards(self, list_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """NumPy equivalent of `some_shard`, for use inside a task."""
        return (
            self.offsets[list_ids] + hashes % np.diff(self.offsets)[list_ids]
        ) // self.shard_size

    def spans(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """NumPy equivalent of `all_shards`, returning parallel arrays of indices into ``list_ids`` and shard IDs."""
        first_shard = self.offsets[list_ids] // self.shard_size
        last_shard = (self.offsets[list_ids + 1] - 1) // self.shard_size
        indices = np.repeat(np.arange(len(list_ids)), last_shard - first_shard + 1)
        return indices, first_shard[indices] + rank_within_runs(indices)

    def _offset(self, delta: int) -> Column:
        return F.lit(self.offsets)[F.col("list") + delta]

    def _shard(self, slot: Column) -> Column:
        return F.floor(slot / self.shard_size).cast("int")


class SplitList(NamedTuple):
    """The sublists of one posting list: their centroid graph, layout within the parent list, and global IDs."""

    graph: CentroidGraph
    layout: ShardLayout
    numbers: np.ndarray


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice record batches into chunks small enough for a vectorized graph search."""
    for batch in batches:
        yield from (
            batch.slice(start, _SEARCH_BATCH_SIZE)
            for start in range(0, len(batch), _SEARCH_BATCH_SIZE)
        )


def fit_sublists(
    postings_df: DataFrame,
    layout: ShardLayout,
    to_points: Callable[[np.ndarray], np.ndarray],
    list_size: int,
    sample_size: int,
) -> DataFrame:
    """Fit sublists of about ``list_size`` postings and materialize one ``list, centroid, links, start`` row for each.

    Each list is clustered on a sample of about ``sample_size`` postings, with identical vectors counted and
    deduplicated before fitting. Its slots are allocated to sublists in proportion to their sample counts, so a
    sublist with many duplicates spans several shards.
    """

    def split_list(sample: pa.Table) -> pa.Table:
        list_id = sample["list"][0].as_py()
        points = to_points(to_matrix(sample["vector"]))
        order = np.lexsort(points.T)
        points = points[order]
        counts = sample["count"].to_numpy()[order]
        start, stop = layout.offsets[list_id : list_id + 2].tolist()
        num_sublists = max(
            1, min((stop - start) // list_size, len(points) // POINTS_PER_CENTROID)
        )
        graph = CentroidGraph.fit(points, num_sublists)
        chunks = np.array_split(points, math.ceil(len(points) / _SEARCH_BATCH_SIZE))
        sizes = (
            np.bincount(
                np.concatenate([graph.nearest(chunk) for chunk in chunks]),
                counts,
                num_sublists,
            )
            + 1
        )
        extra_slot_offsets = (
            (np.cumsum(sizes) - sizes) / sizes.sum() * (stop - start - num_sublists)
        )
        starts = start + np.arange(num_sublists) + extra_slot_offsets.astype(np.int64)
        list_ids = np.full(num_sublists, list_id, np.int32)
        return pa.table(
            {
                "list": list_ids,
                "centroid": [*graph.centroids],
                "links": [*graph.links],
                "start": starts,
            }
        )

    sample_df = (
        postings_df.where(layout.place_in_list("vec_id", "vector") < sample_size)
        .groupBy("list", "vector")
        .count()
    )
    grouped_by_list = sample_df.repartition(
        min(layout.lists, layout.shards), "list"
    ).groupBy("list")
    return materialize(
        grouped_by_list.applyInArrow(split_list, _SUBLISTS_SCHEMA), "sublists"
    )


def map_sublists(
    sublists_df: DataFrame,
    layout: ShardLayout,
    df: DataFrame,
    func: Callable[[SplitList, pa.RecordBatch], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to the sublists and rows of each ``list``, using one task per shard that the list spans.

    Sublist ``j`` of list ``i`` has the global ID ``i + j * layout.lists``. Rows for an empty list produce no output.
    """

    def process_shard(
        sublists: pa.Table, requests: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sublists, splits_by_list = sublists.sort_by("start"), {}
        for group in (sublists[run] for run in runs(sublists["list"].to_numpy())):
            list_id = group["list"][0].as_py()
            graph = CentroidGraph(
                to_matrix(group["centroid"]), to_matrix(group["links"])
            )
            sublist_layout = layout._replace(
                offsets=np.append(group["start"], layout.offsets[list_id + 1])
            )
            splits_by_list[list_id] = SplitList(
                graph, sublist_layout, list_id + layout.lists * np.arange(len(group))
            )
        for batch in (
            batch.drop_columns("shard").sort_by("list") for batch in requests
        ):
            for chunk in split_batches(
                batch[run] for run in runs(batch["list"].to_numpy())
            ):
                if split := splits_by_list.get(chunk["list"][0].as_py()):
                    yield func(split, chunk.drop_columns("list"))

    file_index_df = build_file_index(sublists_df, "list").withColumn(
        "shard", F.explode(layout.all_shards())
    )
    requests_df = df.withColumn("shard", layout.some_shard(*df.columns))
    return serve_from_parquet(
        file_index_df,
        requests_df,
        layout.shards,
        process_shard,
        output_schema,
        key="list",
    )
