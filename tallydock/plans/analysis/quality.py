"""Data quality checks on the facts for missing files, duplicate loads and incorrect amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.numbers import TOTAL, ratio
from tallydock.operators.calendar import index_weeks
from tallydock.operators.grouping import aggregate_small_groups
from tallydock.operators.video_star import with_week_id
from tallydock.settings import CHANNELS
from tallydock.sources.tables import InputTables

_PRICE_QUANTILES = {"price_p05": 0.05, "price_p50": 0.5, "price_p95": 0.95}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def store_week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ranges of weeks in which a store has no facts for a country, which suggest files were never loaded."""
    tables = InputTables(spark, tables_dir)
    calendar = tables["calendar_days"]
    weeks = index_weeks(calendar)
    active_weeks = (
        with_week_id(
            tables["video_facts"].where(F.col("country_id").isNotNull()), calendar
        )
        .select("source_id", "country_id", "week_id")
        .distinct()
        .join(weeks, "week_id")
    )
    previous_index = F.lag("week_index").over(
        Window.partitionBy("source_id", "country_id").orderBy("week_index")
    )
    gaps = active_weeks.select(
        "source_id",
        "country_id",
        (previous_index + 1).alias("first"),
        (F.col("week_index") - 1).alias("last"),
    ).withColumn("week_count", F.col("last") - F.col("first") + 1)
    return (
        gaps.where(F.col("week_count") > 0)
        .join(weeks.toDF("first", "first_week_id"), "first")
        .join(weeks.toDF("last", "last_week_id"), "last")
        .join(tables["video_sources"], "source_id")
        .select(
            "source_id",
            "country_id",
            "first_week_id",
            "last_week_id",
            "week_count",
            "source_name",
        )
    )


def repeated_video_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate facts, which differ only in ``fact_id``, and the excess revenue that they add."""
    facts = InputTables(spark, tables_dir)["video_facts"]
    key_columns = [column for column in facts.columns if column != "fact_id"]
    id_bounds = F.min("fact_id").alias("first_fact_id"), F.max("fact_id").alias(
        "last_fact_id"
    )
    groups = aggregate_small_groups(
        facts, key_columns, *id_bounds, F.count("*").alias("copies")
    )
    excess = (
        ((F.col("copies") - 1) * F.col("sales_value")).cast(TOTAL).alias("excess_value")
    )
    return groups.where(F.col("copies") > 1).select(
        "first_fact_id", "last_fact_id", *key_columns, "copies", excess
    )


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate unit price quantiles per store and channel, to help detect incorrect amounts."""
    tables = InputTables(spark, tables_dir)
    volume = F.col("sales_volume")
    value = F.col("sales_value")
    valid_sales = tables["video_facts"].where(
        F.col("source_id").isNotNull() & (volume > 0) & (value > 0)
    )
    products = tables["video_products"].where(F.col("channel").isin(*CHANNELS))
    quantiles = F.percentile_approx(
        "price", list(_PRICE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        valid_sales.select(
            "product_id", "source_id", ratio(value, volume).alias("price")
        )
        .join(products, "product_id")
        .groupBy("source_id", "channel")
        .agg(
            F.count("*").alias("fact_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_PRICE_QUANTILES)
            ),
        )
    )
