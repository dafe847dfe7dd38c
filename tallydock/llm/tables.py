"""Read corpus tables, stored as Parquet files or directories named ``<table>.parquet``, and assign holdout folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold out of ``num_folds`` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 1).alias("held_out")
