"""Size-based join hints and repartitioning.

Sizes come from Spark's plan statistics, which for a stored table are its file sizes. Pass only tables that were
just read or materialized, optionally filtered and projected: estimates are unreliable after a join or an explode.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_TASK_BYTES = 128 * 1024


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return stored_bytes(table) <= _get_sql_conf(table).autoBroadcastJoinThreshold()


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough, otherwise a sort-merge join hint.

    Use this when the other side of the join must never be broadcast even though its files look small,
    because it holds compressed payloads or exploded rows.
    """
    return F.broadcast(table) if fits_broadcast(table) else table.hint("merge")


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a table that has too few input splits to use all cores, so it can be decoded in parallel.

    A large table already has enough input splits, so its payloads are not shuffled.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    size_bytes = stored_bytes(table)
    num_partitions = min(num_cores, math.ceil(size_bytes / _MIN_TASK_BYTES))
    if (
        num_partitions <= 1
        or size_bytes >= num_cores * _get_sql_conf(table).filesMaxPartitionBytes()
    ):
        return table
    return table.repartition(num_partitions, key)


def repartition_by_cost(
    df: DataFrame, row_cost: Column, *key_columns: str
) -> DataFrame:
    """Repartition by estimated cost, for an expensive step that Spark would under-partition based on input size.

    ``row_cost`` is the fraction of one task that a row requires. It is summed eagerly to get the partition
    count, with a minimum of one partition per core.
    """
    num_partitions = math.ceil(df.agg(F.sum(row_cost)).first()[0] or 0)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        *key_columns
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def stored_bytes(table: DataFrame) -> int:
    """Return the size of a stored table's files, or the estimated share of the selected columns."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
