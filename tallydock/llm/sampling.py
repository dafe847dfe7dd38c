"""Deterministic, size-bounded sampling for fitting small models."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 2**52


def hash_to_uniform(key: Column | str, salt: str) -> Column:
    """Hash the key to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(_RESOLUTION)) / _RESOLUTION


def collect_bounded_sample(
    df: DataFrame,
    key: str,
    fraction: Column | float,
    limit: int,
    *columns: Column | str
) -> pa.Table:
    """Collect ``columns`` for roughly ``fraction`` of the rows, up to ``limit`` rows, in a deterministic order.

    The columns are computed only for sampled rows.
    """
    sample_score = hash_to_uniform(key, "sample") / fraction
    sampled_df = df.where(sample_score < 1).select(
        sample_score.alias("_draw"), F.struct(*columns).alias("_row")
    )
    return sampled_df.orderBy("_draw", "_row").limit(limit).select("_row.*").toArrow()


def sample_rows(
    df: DataFrame, key: str, fraction: Column | float, limit: int
) -> DataFrame:
    """Sample like `collect_bounded_sample`, but return a DataFrame, for rows too large to collect.

    Rows with the same key are kept or dropped together.
    """
    sample_score = hash_to_uniform(key, "sample") / fraction
    lowest_scores_df = (
        df.where(sample_score < 1)
        .select(sample_score.alias("draw"))
        .orderBy("draw")
        .limit(limit)
    )
    return df.where(sample_score <= lowest_scores_df.agg(F.max("draw")).scalar())
