"""Aggregation on high-cardinality keys, where most groups contain a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.sizing import repartition_by_cost

_ROWS_PER_TASK = 500_000
# Rows sampled per `_ROWS_PER_TASK` rows. A group is large if it has at least a quarter of this many sampled rows.
_SAMPLE_SIZE = 100


def aggregate_small_groups(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(key).agg(*aggregates)`` on a materialized table, bounding the number of groups per task.

    Spark's partial aggregation saves nothing here and holds a whole input split in a hash table, so the rows are
    repartitioned first, into a partition count based on the row count. Only the large groups, at most a few per task,
    are still aggregated map-side. They are detected by sampling; the result does not depend on the sample.
    """
    key_hash = F.xxhash64(*key)
    sample_counts = (
        df.sample(fraction=_SAMPLE_SIZE / _ROWS_PER_TASK, seed=0)
        .groupBy(key_hash)
        .count()
    )
    is_large = key_hash.isin(
        [
            row[0]
            for row in sample_counts.where(
                F.col("count") >= _SAMPLE_SIZE // 4
            ).collect()
        ]
    )
    subsets = repartition_by_cost(
        df.where(~is_large), F.lit(1 / _ROWS_PER_TASK), *key
    ), df.where(is_large)
    small_groups, large_groups = (
        subset.groupBy(*key).agg(*aggregates) for subset in subsets
    )
    return small_groups.union(large_groups)
