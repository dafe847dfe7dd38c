"""Surrogate key generation for new rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.runtime.scratch import materialize
from tallydock.runtime.sizing import get_shuffle_partitions

_BUCKETS_PER_TASK = 8
# `monotonically_increasing_id` stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_surrogate_ids(
    df: DataFrame, id_column: str, key: Sequence[str], above: Sequence[DataFrame] = ()
) -> DataFrame:
    """Assign each row an id greater than any in the ``above`` tables. ``key`` must be unique per row.

    Rows are hashed into n buckets that are numbered independently, each using every n-th id. This
    needs no global sort or second pass, and a retried task produces the same ids. Gaps occur only
    where a bucket has fewer rows than the others.
    """
    num_buckets = get_shuffle_partitions(df) * _BUCKETS_PER_TASK
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    numbered_df = df.withColumn(id_column, row_index * num_buckets + bucket + 1)
    return numbered_df.withColumn(
        id_column, F.col(id_column) + _max_id(id_column, above)
    )


def with_sequential_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], above: Sequence[DataFrame]
) -> DataFrame:
    """Assign consecutive ids to a materialized table, sorted by ``order_by``, greater than any in the ``above`` tables.

    Each range partition numbers its own rows, then adds the row count of the preceding partitions as an offset.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn(id_column, F.monotonically_increasing_id()), "ranges"
    )
    partitioned_df = partitioned_df.withColumn(
        "_range", F.shiftright(id_column, _ROW_BITS)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned_df.groupBy("_range").agg(
        F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0)).alias("_start")
    )
    sequential_id = (
        F.col(id_column) % 2**_ROW_BITS
        + F.col("_start")
        + _max_id(id_column, above)
        + 1
    )
    return partitioned_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, sequential_id.alias(id_column)
    )


def _max_id(id_column: str, tables: Sequence[DataFrame]) -> Column:
    if not tables:
        return F.lit(0)
    existing_ids = reduce(
        lambda acc, df: acc.union(df), (table.select(id_column) for table in tables)
    )
    return existing_ids.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()
