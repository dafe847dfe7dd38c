"""Connected components for grouping rows that are transitively linked by shared keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import skew_join
from tallydock.runtime.scratch import materialize


def with_component_id(
    df: DataFrame, id_column: str, keys: Sequence[Column]
) -> DataFrame:
    """Add ``group_id``, the minimum id among all rows reachable through equal, non-null keys.

    A key is only compared with the same key of other rows. No row pairs are generated: each key
    value is represented by its minimum id (its anchor), and only anchors enter the graph, so even
    a heavily skewed key value adds just one node.
    """
    key_names = [f"_key_{index}" for index in range(len(keys))]
    anchor_names = [f"_anchor_{index}" for index in range(len(keys))]
    with_anchors = with_keys = df.withColumns(dict(zip(key_names, keys)))
    for key, anchor in zip(key_names, anchor_names):
        with_anchors = skew_join(
            with_anchors,
            with_keys.groupBy(key).agg(F.min(id_column).alias(anchor)),
            key,
            "left",
        )
    node = F.least(id_column, *anchor_names).alias("node")
    with_anchors = materialize(
        with_anchors.select(*df.columns, *anchor_names, node), "anchors"
    )

    edges = with_anchors.select(
        F.explode(F.array(anchor_names)).alias("high"), F.col("node").alias("low")
    )
    roots = find_connected_components(edges.where(F.col("high") > F.col("low")))
    group_id = F.coalesce("root", "node").alias("group_id")
    return skew_join(with_anchors, roots, "node", "left").select(*df.columns, group_id)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given edges ``(high, low)`` with high > low.

    A root is the minimum node of its component. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of
    n nodes converges in about log n iterations and the number of edges never grows.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
