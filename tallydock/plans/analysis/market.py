"""Market analysis: top title rankings, market shares and distinct title counts per store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.numbers import TOTAL, percentage_of, sum_or_zero
from tallydock.operators.calendar import index_weeks
from tallydock.operators.joins import skew_join
from tallydock.operators.video_star import MEASURES, sales_by_product, with_week_id
from tallydock.plans.report.weekly import weekly_title_sales
from tallydock.runtime.scratch import materialize
from tallydock.settings import CHANNELS, REPORT_SCOPE, ReportScope
from tallydock.sources.tables import InputTables

# 2^13 registers per HyperLogLog sketch: a standard error of about 1.1%.
_SKETCH_BITS = 13


def weekly_top_titles(
    spark: SparkSession,
    tables_dir: str,
    *,
    scope: ReportScope = REPORT_SCOPE,
    chart_size: int = 10
) -> DataFrame:
    """Return the top ``chart_size`` films by revenue per week and channel, with the previous week's rank."""
    tables = InputTables(spark, tables_dir)
    calendar = tables["calendar_days"]
    facts = with_week_id(
        tables["video_facts"].where(F.col("country_id") == scope.country_id), calendar
    )
    films = tables["video_products"].where(
        F.col("title").isNotNull()
        & (F.col("display_category") == scope.category)
        & F.col("channel").isin(*CHANNELS)
    )
    sales = materialize(
        sales_by_product(
            facts, films.select("product_id", "title", "channel"), ["week_id"]
        )
        .groupBy("week_id", "channel", "title")
        .agg(*(sum_or_zero(measure).alias(measure) for measure in MEASURES))
        .join(index_weeks(calendar), "week_id"),
        "title-weeks",
    )
    # Spark applies the top-N limit within each task before the shuffle for this window.
    rank = F.row_number().over(
        Window.partitionBy("week_id", "channel").orderBy(F.desc("sales_value"), "title")
    )
    top_titles = sales.withColumn("chart_position", rank).where(
        F.col("chart_position") <= chart_size
    )
    top_titles = materialize(top_titles, "chart")
    return top_titles.join(
        _compute_previous_ranks(top_titles, sales),
        ["week_index", "channel", "title"],
        "left",
    ).select(
        "week_id", "channel", "chart_position", "title", *MEASURES, "previous_position"
    )


def _compute_previous_ranks(top_titles: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each top title's previous-week rank by counting the titles at or above it, avoiding a full ranking."""
    previous_sales = sales.withColumn("week_index", F.col("week_index") + 1)
    previous_top_title_sales = previous_sales.join(
        top_titles, ["week_index", "channel", "title"], "semi"
    )
    competitors = previous_sales.select(
        "week_index",
        "channel",
        F.col("title").alias("rival"),
        F.col("sales_value").alias("rival_value"),
    )
    value = F.col("sales_value")
    competitor_value = F.col("rival_value")
    ranks_at_or_above = (competitor_value > value) | (
        (competitor_value == value) & (F.col("rival") <= F.col("title"))
    )
    return (
        skew_join(
            competitors,
            materialize(previous_top_title_sales, "charted"),
            ["week_index", "channel"],
        )
        .groupBy("week_index", "channel", "title")
        .agg(F.count_if(ranks_at_or_above).cast("int").alias("previous_position"))
    )


def distributor_market_share(
    spark: SparkSession, tables_dir: str, *, scope: ReportScope = REPORT_SCOPE
) -> DataFrame:
    """Return each distributor's weekly share of in-scope film revenue, and the share of its revenue from purchases."""
    value = F.col("sales_value")
    revenue = (
        weekly_title_sales(spark, tables_dir, scope=scope)
        .groupBy("week_id", "distributor")
        .agg(
            F.count_distinct("title").alias("title_count"),
            sum_or_zero("est_value").alias("est_value"),
            (sum_or_zero("est_value") + sum_or_zero("vod_value"))
            .cast(TOTAL)
            .alias("sales_value"),
        )
    )
    return revenue.select(
        "week_id",
        "distributor",
        "title_count",
        "sales_value",
        percentage_of(value, F.sum(value).over(Window.partitionBy("week_id"))).alias(
            "market_share"
        ),
        percentage_of(F.col("est_value"), value).alias("est_share"),
    )


def approx_titles_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct titles each store sells, per week and all-time (null ``week_id``).

    The all-time estimate merges the weekly sketches, so the facts are scanned only once.
    """
    tables = InputTables(spark, tables_dir)
    facts = tables["video_facts"].where(
        F.col("source_id").isNotNull() & (F.col("sales_volume") > 0)
    )
    titles = tables["video_products"].where(F.col("title").isNotNull())
    titles = titles.select("product_id", F.xxhash64("title").alias("title_hash"))
    weekly_sketches = (
        sales_by_product(
            with_week_id(facts, tables["calendar_days"]),
            titles,
            ["source_id", "week_id"],
        )
        .groupBy("source_id", "week_id")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            F.hll_sketch_agg("title_hash", _SKETCH_BITS).alias("titles"),
        )
    )
    return weekly_sketches.groupingSets(
        [["source_id", "week_id"], ["source_id"]], "source_id", "week_id"
    ).agg(
        F.sum("fact_count").alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("title_estimate"),
    )
