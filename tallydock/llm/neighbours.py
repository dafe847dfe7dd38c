"""Approximate nearest neighbour search by inner product over balanced posting lists (Chen et al., "SPANN", 2021).

Only the centroids and their graph are held in memory. Each vector is assigned to its nearest centroid's list,
and boundary vectors are replicated to the next nearest lists. A query probes the lists whose centroids are within
a ratio of its nearest centroid's distance. Lists are packed into equally sized shards, and queries are routed to them.
Shards are written once and read in place. Tables too large for one level of centroids also use `sublists`.

Inner product search is reduced to distance search by adding a coordinate that gives all indexed vectors the same
norm (Bachrach et al., 2014). This only affects candidate selection: scores are computed from the original vectors.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.batches import (
    repartition_by_shard,
    rank_within_runs,
    runs,
    to_matrix,
)
from tallydock.llm.centroid_graph import CentroidGraph, Nearby
from tallydock.llm.sampling import collect_bounded_sample
from tallydock.llm.stored_rows import build_file_index, serve_from_parquet
from tallydock.llm.sublists import (
    POINTS_PER_CENTROID,
    ShardLayout,
    SplitList,
    map_sublists,
    fit_sublists,
    split_batches,
)
from tallydock.runtime.scratch import materialize

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SHARD_REQUESTS_SCHEMA = (
    "query_id bigint, vector array<double>, shard int, lists array<int>"
)
_SCORES_PER_BATCH = 2**21
# Minimum number of lists probed per query, regardless of the distance to its nearest centroid.
_MIN_LISTS = 8
# Split lists once they exceed the target size by this factor. Below that, a query would probe all their sublists.
_LIST_SPLIT_THRESHOLD = 4


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. ``sample_size`` limits the vectors fitted at once, and thus the centroids per graph."""

    list_size: int = 128
    replicas: int = 4
    sublist_replicas: int = 2
    boundary_ratio: float = 1.25
    sample_size: int = 32_768
    shard_bytes: int = 16 * 2**20
    # The pruning ratio is calibrated to the lowest value at which `trial_queries` sampled vectors reach this recall.
    recall: float = 0.96
    trial_queries: int = 256
    trial_neighbours: int = 20


@dataclass(frozen=True)
class VectorIndex:
    """A materialized postings table and the broadcast arrays of its centroid graph (None if the index is empty).

    ``offsets`` and ``shard_size`` define the lists' `ShardLayout`. If ``sublists`` is set, a posting's ``list``
    column holds its sublist id.
    """

    postings: DataFrame
    graph: Broadcast | None = None
    dimensions: int = 0
    longest: float = 1.0
    offsets: np.ndarray | None = None
    shard_size: int = 1
    pruning_ratio: float = 1.0
    sublists: DataFrame | None = None

    @property
    def layout(self) -> ShardLayout:
        """The shard layout of the top-level lists."""
        return ShardLayout(self.offsets, self.shard_size)

    def search(
        self, queries: DataFrame, k: int = 20, *, skip_own_id: bool = True
    ) -> DataFrame:
        """Return the top ``k`` hits for each ``vec_id`` and ``embedding`` as ``query_id, rank, vec_id, score``.

        Ties are broken by the lower id. Queries dropped by `select_valid_vectors` produce no rows.
        """
        queries = select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        if self.graph is None:
            return _merge_top_k_hits(
                queries.sparkSession.createDataFrame([], _HITS_SCHEMA), k
            )
        queries = queries.select("query_id", _resize_vector(self.dimensions))
        graph = self.graph
        ratio = self.pruning_ratio
        layout = self.layout

        def find_lists(matrix: np.ndarray) -> Nearby:
            return CentroidGraph(*graph.value).search(
                _to_query_vectors(matrix), _MIN_LISTS, ratio
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_level = SplitList(
                CentroidGraph(*graph.value), layout, np.arange(layout.lists)
            )
            return (
                _route_queries_to_shards(ratio, top_level, batch)
                for batch in split_batches(batches)
            )

        if self.sublists is None:
            requests = queries.mapInArrow(route_queries, _SHARD_REQUESTS_SCHEMA)
        else:
            probes_df = queries.mapInArrow(
                partial(_assign_to_lists, find_lists),
                "query_id bigint, vector array<double>, list int",
            )
            requests = map_sublists(
                self.sublists,
                layout,
                probes_df,
                partial(_route_queries_to_shards, ratio),
                _SHARD_REQUESTS_SCHEMA,
            )
        scan = partial(_scan_shard, k, skip_own_id)
        return _merge_top_k_hits(
            serve_from_parquet(
                build_file_index(self.postings, "shard"),
                requests,
                layout.shards,
                scan,
                _HITS_SCHEMA,
            ),
            k,
        )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` in double precision, and its L2 norm as ``length``.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector"), norm.alias("length")
    )
    return vectors.where(
        F.col("vec_id").isNotNull() & (F.abs(F.log("length")) < math.inf)
    )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every valid ``embedding``. Shorter vectors are zero-padded; duplicate rows appear once in search results."""
    vectors = select_valid_vectors(embeddings)
    count, dimensions, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max("length")
    ).first()
    if not count:
        return VectorIndex(vectors)
    vectors = vectors.select("vec_id", _resize_vector(dimensions))
    sample = collect_bounded_sample(
        vectors,
        "vec_id",
        settings.sample_size / count,
        settings.sample_size,
        "vec_id",
        "vector",
    )
    points = np.unique(_to_index_vectors(to_matrix(sample["vector"]), max_norm), axis=0)
    num_lists = max(
        1, min(count // settings.list_size, len(points) // POINTS_PER_CENTROID)
    )
    graph = embeddings.sparkSession.sparkContext.broadcast(
        CentroidGraph.fit(points, num_lists).arrays
    )

    def find_lists(matrix: np.ndarray) -> Nearby:
        points = _to_index_vectors(matrix, max_norm)
        return CentroidGraph(*graph.value).closure(
            points, settings.replicas, settings.boundary_ratio
        )

    # Store postings in the same precision as the input vectors.
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    schema = f"vec_id bigint, vector {vector_type}, list int"
    postings = vectors.withColumn("vector", F.col("vector").cast(vector_type))
    postings = materialize(
        postings.mapInArrow(partial(_assign_to_lists, find_lists), schema), "postings"
    )
    list_sizes = postings.groupBy("list").count().toArrow()
    offsets = np.cumsum(
        [0, *np.bincount(list_sizes["list"], list_sizes["count"], num_lists)],
        dtype=np.int64,
    )
    layout = ShardLayout(offsets, math.ceil(settings.shard_bytes / 8 / dimensions))
    sublists = None
    if count > _LIST_SPLIT_THRESHOLD * settings.list_size * num_lists:
        layout = layout._replace(
            shard_size=math.ceil(layout.shard_size / settings.sublist_replicas)
        )
        to_points = partial(_to_index_vectors, longest=max_norm)
        sublists = fit_sublists(
            postings, layout, to_points, settings.list_size, settings.sample_size
        )
        postings = postings.withColumn("draw", F.xxhash64("vec_id", "vector"))
        postings = map_sublists(
            sublists,
            layout,
            postings,
            partial(_assign_to_sublists, max_norm, settings),
            f"{schema}, shard int",
        )
    else:
        postings = postings.withColumn("shard", layout.some_shard("vec_id", "vector"))
    postings = materialize(
        repartition_by_shard(postings, layout.shards).withColumn(
            "digest", F.xxhash64("vector")
        ),
        "shards",
    )
    index = VectorIndex(
        postings, graph, dimensions, max_norm, *layout, sublists=sublists
    )
    return replace(
        index,
        pruning_ratio=_calibrate_pruning_ratio(
            index, vectors, sample[: settings.trial_queries], settings
        ),
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search for a small query table. Both inputs need ``vec_id`` and a ``vector`` of the same size."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            all_pairs = [(np.arange(len(query_matrix)), slice(0, len(batch)))]
            yield _compute_top_k_hits(
                query_ids,
                query_matrix,
                vec_ids,
                to_matrix(batch["vector"]),
                all_pairs,
                k,
                skip_own_id=True,
            )

    return _merge_top_k_hits(vectors.mapInArrow(scan, _HITS_SCHEMA), k)


def _calibrate_pruning_ratio(
    index: VectorIndex,
    vectors: DataFrame,
    trial_queries: pa.Table,
    settings: IndexSettings,
) -> float:
    """Return the pruning ratio at which the trial queries reach the target recall."""
    ground_truth_df = find_exact_neighbours(
        vectors, trial_queries, settings.trial_neighbours
    ).select("query_id", "vec_id")
    assignments_df = index.postings.select("vec_id", "list").join(
        F.broadcast(ground_truth_df), "vec_id"
    )
    assignments_df = assignments_df.withColumnRenamed("list", "home").distinct()
    num_lists = index.layout.lists
    if index.sublists is None:
        assignments_df = assignments_df.withColumn("ratio", F.lit(1.0))
    else:
        queries_df = assignments_df.sparkSession.createDataFrame(
            trial_queries.select(["vec_id", "vector"])
        ).toDF("query_id", "vector")
        assignments_df = assignments_df.join(
            F.broadcast(queries_df), "query_id"
        ).withColumn("list", F.col("home") % num_lists)
        schema = "query_id bigint, vec_id bigint, home int, ratio double"
        assignments_df = map_sublists(
            index.sublists, index.layout, assignments_df, _with_sublist_ratio, schema
        )
    min_ratios = _compute_min_pruning_ratios(
        CentroidGraph(*index.graph.value), to_matrix(trial_queries["vector"])
    )
    min_ratios = dict(zip(trial_queries["vec_id"].to_pylist(), min_ratios))
    pair_ratios = {}
    for row in assignments_df.collect():
        pair = (row.query_id, row.vec_id)
        ratio = max(min_ratios[row.query_id][row.home % num_lists], row.ratio)
        pair_ratios[pair] = min(ratio, pair_ratios.get(pair, ratio))
    return float(
        np.quantile([*pair_ratios.values()] or [1], settings.recall, method="higher")
    )


def _compute_min_pruning_ratios(
    graph: CentroidGraph, queries: np.ndarray
) -> np.ndarray:
    """For each query and centroid, return the lowest pruning ratio at which the query probes the centroid's list."""
    nearby = graph.search(_to_query_vectors(queries), _MIN_LISTS, math.inf)
    min_ratios = np.ones((len(queries), len(graph.centroids)))
    min_ratios[nearby.point, nearby.centroid] = np.where(
        rank_within_runs(nearby.point) < _MIN_LISTS, 1, nearby.ratio
    )
    return min_ratios


def _with_sublist_ratio(split: SplitList, homes: pa.RecordBatch) -> pa.RecordBatch:
    queries, query_idx = np.unique(
        to_matrix(homes["vector"]), axis=0, return_inverse=True
    )
    ratios = _compute_min_pruning_ratios(split.graph, queries)[
        query_idx.ravel(), np.searchsorted(split.numbers, homes["home"])
    ]
    return homes.select(["query_id", "vec_id", "home"]).append_column(
        "ratio", pa.array(ratios)
    )


def _resize_vector(dimensions: int) -> Column:
    resized = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), dimensions)), 1, dimensions
    )
    return (
        F.when(F.size("vector") == dimensions, F.col("vector"))
        .otherwise(resized)
        .alias("vector")
    )


def _to_index_vectors(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors.astype(np.float64) / longest
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])


def _to_query_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.pad(vectors / norms, ((0, 0), (0, 1)))


def _assign_to_lists(
    lists_of: Callable[[np.ndarray], Nearby], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        assignments = lists_of(to_matrix(batch["vector"]))
        yield batch.take(assignments.point).append_column(
            "list", pa.array(assignments.centroid, pa.int32())
        )


def _assign_to_sublists(
    longest: float, settings: IndexSettings, split: SplitList, postings: pa.RecordBatch
) -> pa.RecordBatch:
    """Assign a list's postings to its sublists, adding the ``list`` and ``shard`` columns."""
    points = _to_index_vectors(to_matrix(postings["vector"]), longest)
    assignments = split.graph.closure(
        points, settings.sublist_replicas, settings.boundary_ratio
    )
    shards = pa.array(
        split.layout.draw_shards(
            assignments.centroid, postings["draw"].to_numpy()[assignments.point]
        ),
        pa.int32(),
    )
    sublist_ids = pa.array(split.numbers[assignments.centroid], pa.int32())
    return (
        postings.drop_columns("draw")
        .take(assignments.point)
        .append_column("list", sublist_ids)
        .append_column("shard", shards)
    )


def _route_queries_to_shards(
    ratio: float, split: SplitList, queries: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per query and shard, for every shard that holds lists the query probes."""
    probes = split.graph.search(
        _to_query_vectors(to_matrix(queries["vector"])), _MIN_LISTS, ratio
    )
    probe_idx, shard_ids = split.layout.spans(probes.centroid)
    request_keys = shard_ids * len(queries) + probes.point[probe_idx]
    list_ids = split.numbers[probes.centroid[probe_idx]]
    unique_keys, counts = np.unique(request_keys, return_counts=True)
    list_ids = pa.ListArray.from_arrays(
        np.cumsum([0, *counts]),
        pa.array(list_ids[np.argsort(request_keys)], pa.int32()),
    )
    shards = pa.array(unique_keys // len(queries), pa.int32())
    return (
        queries.take(unique_keys % len(queries))
        .append_column("shard", shards)
        .append_column("lists", list_ids)
    )


def _scan_shard(
    k: int, skip_own_id: bool, postings: pa.Table, requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.column_stack([postings[name] for name in ("list", "digest", "vec_id")])
    keys, row_idx = np.unique(keys, axis=0, return_index=True)
    # Identical vectors tie on score, so only those with the lowest ids can be in any query's top k.
    is_pruned = np.zeros(len(keys), bool)
    is_pruned[k + 1 :] = (keys[k + 1 :, :2] == keys[: -k - 1, :2]).all(1)
    (list_ids, _, vec_ids), vectors = (
        keys[~is_pruned].T,
        to_matrix(postings["vector"])[row_idx[~is_pruned]],
    )
    vectors = vectors.astype(np.float64)
    list_slices = {list_ids[run.start]: run for run in runs(list_ids)}
    for batch in split_batches(requests):
        probed_lists = batch["lists"].flatten().to_numpy()
        order = np.argsort(probed_lists)
        probed_lists, query_idx = (
            probed_lists[order],
            pc.list_parent_indices(batch["lists"]).to_numpy()[order],
        )
        query_idx = query_idx - query_idx.min()
        probes = [
            (query_idx[run], list_slices[probed_lists[run.start]])
            for run in runs(probed_lists)
            if probed_lists[run.start] in list_slices
        ]
        if probes:
            queries = to_matrix(batch["vector"])
            yield _compute_top_k_hits(
                batch["query_id"].to_numpy(),
                queries,
                vec_ids,
                vectors,
                probes,
                k,
                skip_own_id,
            )


def _compute_top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    probes: Iterable[tuple[np.ndarray, slice]],
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits among the slices of ``vectors`` that it probes.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product is therefore
    only used to select candidates, with a small tolerance, and these are rescored in a fixed summation order.
    """
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    thresholds = np.full(len(queries), -np.inf)
    candidates = []
    for probing_queries, vector_slice in probes:
        block = vectors[vector_slice]
        for chunk in np.array_split(
            probing_queries,
            math.ceil(len(probing_queries) * len(block) / _SCORES_PER_BATCH),
        ):
            scores = queries[chunk] @ block.T
            if len(block) > k:
                thresholds[chunk] = np.maximum(
                    thresholds[chunk],
                    np.partition(scores, -k - 1)[:, -k - 1] - tolerance[chunk],
                )
            query_idx, row_idx = np.nonzero(scores >= thresholds[chunk, None])
            candidates.append(
                (
                    chunk[query_idx],
                    row_idx + vector_slice.start,
                    scores[query_idx, row_idx],
                )
            )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    keep_mask = (approx_scores >= thresholds[query_idx]) & (
        (query_ids[query_idx] != vec_ids[row_idx]) | (not skip_own_id)
    )
    query_idx, row_idx = query_idx[keep_mask], row_idx[keep_mask]
    scores = sum(
        query_dim[query_idx] * vector_dim[row_idx]
        for query_dim, vector_dim in zip(queries.T.copy(), vectors.T.copy())
    )
    order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
    query_idx, hit_ids, scores = (
        query_idx[order],
        vec_ids[row_idx[order]],
        scores[order],
    )
    top_idx = np.flatnonzero(
        (np.diff(query_idx, prepend=-1) != 0) | (hit_ids != np.roll(hit_ids, 1))
    )
    top_idx = top_idx[rank_within_runs(query_idx[top_idx]) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": hit_ids[top_idx],
            "score": scores[top_idx],
        }
    )


def _merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-shard hits into each query's top ``k``, deduplicating vectors found in multiple shards."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )
