"""Running totals over the video facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import TOTAL, percentage_of, sum_or_zero
from tallydock.operators.video_star import (
    CHANNEL_MEASURES,
    channel_amounts,
    sales_by_product,
    with_week_id,
)
from tallydock.settings import CHANNELS, HOME_COUNTRY
from tallydock.sinks.store import Commit, TableStore
from tallydock.sources.tables import InputTables
from tallydock.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_stream

_KEY_COLUMNS = ["source_id", "week_id"]
_TOTALS_SCHEMA = f"""
    source_id bigint, week_id int, fact_count bigint, {", ".join(f"{name} {TOTAL}" for name in CHANNEL_MEASURES)},
    est_value_share double"""


def stream_weekly_store_sales(
    spark: SparkSession,
    tables_dir: str,
    *,
    output_root: str | None = None,
    country_id: int = HOME_COUNTRY,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update and return ``weekly_store_sales``, the purchase and rental totals per store and week.

    Facts can arrive months late, so there is no watermark. The stored totals are the only state. Each micro-batch
    is pre-aggregated by product before joining a large product catalogue, to avoid skew from best-selling titles.
    """
    tables = InputTables(spark, tables_dir)
    store = TableStore(spark, output_root)
    products_df = (
        tables["video_products"]
        .where(F.col("channel").isin(*CHANNELS))
        .select("product_id", "channel")
    )

    def update_totals(facts_df: DataFrame, commit: Commit) -> None:
        sales_df = sales_by_product(
            with_week_id(facts_df, tables["calendar_days"]), products_df, _KEY_COLUMNS
        ).withColumns(channel_amounts())
        batch_totals_df = _aggregate_totals(sales_df).join(
            tables["video_sources"], "source_id", "semi"
        )
        commit.replace(
            "weekly_store_sales",
            _aggregate_totals(
                batch_totals_df.union(store.read("weekly_store_sales", _TOTALS_SCHEMA))
            ),
        )

    country_facts_df = tables.stream("video_facts", pace.max_batch_bytes).where(
        F.col("country_id") == country_id
    )
    run_stream(country_facts_df, store, "video_facts", update_totals, pace)
    return store.read("weekly_store_sales", _TOTALS_SCHEMA)


def _aggregate_totals(amounts_df: DataFrame) -> DataFrame:
    sums = (sum_or_zero(name).alias(name) for name in CHANNEL_MEASURES)
    totals_df = amounts_df.groupBy(_KEY_COLUMNS).agg(
        F.sum("fact_count").alias("fact_count"), *sums
    )
    return totals_df.withColumn(
        "est_value_share",
        percentage_of(F.col("est_value"), F.col("est_value") + F.col("vod_value")),
    )
