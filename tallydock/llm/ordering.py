"""Cumulative sums over a global sort order."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize


def with_cumulative_offset(
    df: DataFrame, output_col: str, order_by: Sequence[str], size_col: str | None = None
) -> DataFrame:
    """Add the sum of ``size_col`` over all preceding rows in sort order, or their count if it is not given.

    Rows are range-partitioned on all sort columns, so a skewed leading column is still distributed evenly. Each
    partition computes a local prefix sum, which is then offset by the totals of the preceding partitions.
    Range partitioning reads its input twice, so pass a DataFrame that is materialized or cheap to recompute.
    """

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = batch["_size"].to_numpy()
            yield batch.drop_columns(output_col).append_column(
                output_col, pa.array(total + np.cumsum(sizes) - sizes)
            )
            total += sizes.sum()

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_size": (F.col(size_col) if size_col else F.lit(1)).cast("bigint"),
            }
        )
        .withColumn(output_col, F.lit(None).cast("bigint"))
    )
    local_offsets = materialize(
        sorted_df.mapInArrow(add_local_offsets, sorted_df.schema), "ranges"
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = local_offsets.groupBy("_range").agg(
        F.coalesce(F.sum(F.sum("_size")).over(preceding_window), F.lit(0)).alias(
            "_start"
        )
    )
    return local_offsets.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, (F.col(output_col) + F.col("_start")).alias(output_col)
    )
