"""Transformations that build the weekly film report."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.functions.numbers import TOTAL, percentage_of, total, sum_or_zero
from tallydock.functions.periods import extract_period_year, weeks_since_release
from tallydock.functions.text import real_code
from tallydock.operators.joins import skew_join
from tallydock.operators.video_star import (
    CHANNEL_MEASURES,
    MEASURES,
    channel_amounts,
    sales_by_product,
    with_week_id,
)
from tallydock.settings import CHANNELS, ReportScope

WEEKLY_KEY = (
    "title",
    "distributor",
    "store",
    "nationality",
    "release_year",
    "week_id",
    "release_week",
)


def build_scope_filters(scope: ReportScope) -> dict[str, Column]:
    """Return the filters a sale must pass to be reported, keyed by name, in the order they are applied."""
    return {
        "channel": F.col("channel").isin(*CHANNELS),
        "category": F.col("display_category") == scope.category,
        "country": F.col("country_id") == scope.country_id,
        "period": (F.col("day_id") >= scope.start_day_id)
        & (F.col("week_id") > scope.start_day_id),
        "release": extract_period_year(F.col("release_week"))
        >= scope.first_release_year,
        "coverage": _is_covered(scope),
    }


def aggregate_weekly_sales(
    facts: DataFrame,
    products: DataFrame,
    sources: DataFrame,
    calendar: DataFrame,
    scope: ReportScope,
) -> DataFrame:
    """Aggregate purchases, rentals and their shares by `WEEKLY_KEY`.

    The market rows cover only the non-focus distributors; they are not a total of the per-store rows.
    """
    filters = build_scope_filters(scope)
    covered_source_ids = sorted(
        set(scope.other_coverage).union(*scope.coverage.values())
    )
    scoped_facts = with_week_id(facts, calendar).where(
        filters["country"]
        & filters["period"]
        & F.col("source_id").isin(covered_source_ids)
    )
    films = products.where(
        filters["channel"] & filters["category"] & filters["release"]
    ).select(
        "product_id",
        "title",
        "distributor",
        "nationality",
        "release_week",
        "channel",
        extract_period_year(F.col("release_week")).alias("release_year"),
    )
    stores = sources.select("source_id", _normalize_store_name(scope).alias("store"))
    is_focus_distributor = F.col("distributor") == scope.focus_distributor
    weekly_totals = (
        sales_by_product(scoped_facts, films, ["source_id", "week_id"])
        .where(filters["coverage"])
        .join(stores, "source_id")
        .withColumn(
            "store",
            F.when(is_focus_distributor, F.col("store")).otherwise(scope.market_store),
        )
        .groupBy(*WEEKLY_KEY)
        .agg(*(total(amount).alias(name) for name, amount in channel_amounts().items()))
    )
    return weekly_totals.withColumns(_channel_shares())


def build_title_lookups(
    facts: DataFrame, products: DataFrame, calendar: DataFrame, scope: ReportScope
) -> DataFrame:
    """Return one row per title and genre sold by the benchmark store, with the title's maximum external code."""
    codes = (
        products.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(real_code(F.max("external_code")).alias("external_code"))
    )
    benchmark_sales = facts.where(
        (F.col("source_id") == scope.genre_source_id)
        & (F.col("country_id") == scope.country_id)
        & (F.col("day_id") > scope.start_day_id)
    )
    sold_product_ids = (
        with_week_id(benchmark_sales, calendar).select("product_id").distinct()
    )
    genres = (
        products.where(F.col("license_type") != "")
        .join(sold_product_ids, "product_id", "semi")
        .select(F.coalesce("title", F.lit("")).alias("title"), "genre")
        .distinct()
    )
    return codes.join(genres, "title", "left").select("title", "genre", "external_code")


def compute_horizon_totals(
    weekly_sales: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Sum each measure per title from the release week through each horizon, both inclusive."""
    sales_with_age = weekly_sales.withColumn(
        "age", weeks_since_release(F.col("week_id"), F.col("release_week"))
    )
    in_horizon = {weeks: F.col("age").between(0, weeks) for weeks in horizons}
    return sales_with_age.groupBy("title").agg(
        *(
            total(F.when(in_horizon[weeks], F.col(measure)).otherwise(0)).alias(
                f"{measure}_{weeks}w"
            )
            for weeks in horizons
            for measure in CHANNEL_MEASURES
        )
    )


def build_title_details(
    weekly_sales: DataFrame,
    lookups: DataFrame,
    horizons: Sequence[int],
    count_genre_copies: bool = True,
) -> DataFrame:
    """Join the lookups of the reported titles to their horizon totals.

    The report repeats a title's rows once per genre. The totals include these duplicates
    unless ``count_genre_copies`` is false.
    """
    totals = compute_horizon_totals(weekly_sales, horizons).withColumnRenamed(
        "title", "totalled_title"
    )
    copy_count = (
        F.count("*").over(Window.partitionBy("title"))
        if count_genre_copies
        else F.lit(1)
    )
    # A null-safe join adds no not-null filter to the totals side, so it can reuse the weekly sales' fact scan.
    join_condition = F.col("title").eqNullSafe(F.col("totalled_title"))
    return (
        lookups.withColumn("copies", copy_count)
        .join(totals, join_condition)
        .select(
            *lookups.columns,
            *(
                (F.col(name) * F.col("copies")).cast(TOTAL).alias(name)
                for name in totals.columns[1:]
            ),
        )
    )


def assemble_report(weekly_sales: DataFrame, details: DataFrame) -> DataFrame:
    """Left join the title details onto the weekly sales. Rows with a null title get no details."""
    leading_columns = ["genre", "title", "external_code"]
    report = skew_join(weekly_sales, details, "title", "left")
    return report.select(
        *leading_columns,
        *(column for column in report.columns if column not in leading_columns),
    )


def get_first_report_rows(
    weekly_sales: DataFrame, details: DataFrame, row_count: int
) -> DataFrame:
    """Return the first ``row_count`` report rows in a deterministic order, numbered by ``line_no``."""
    weekly_key = (
        "title",
        "week_id",
        "distributor",
        "store",
        "nationality",
        "release_week",
    )
    weekly_order = [F.asc_nulls_last(column) for column in weekly_key]
    order = [*weekly_order, F.asc_nulls_last("genre")]
    # Each weekly row yields at least one report row, so the limit can also be applied before the join.
    first_rows = (
        assemble_report(weekly_sales.orderBy(weekly_order).limit(row_count), details)
        .orderBy(order)
        .limit(row_count)
    )
    return first_rows.select(
        F.row_number().over(Window.orderBy(order)).alias("line_no"), "*"
    )


def build_coverage_funnel(
    facts: DataFrame,
    products: DataFrame,
    sources: DataFrame,
    calendar: DataFrame,
    scope: ReportScope,
) -> DataFrame:
    """Count and sum all facts by source and by the first reason that excludes them from the report."""
    filters = build_scope_filters(scope)
    fact_checks = {
        "unknown_source": F.col("is_source"),
        "unknown_day": F.col("week_id").isNotNull(),
        "country": filters["country"],
        "period": filters["period"],
    }
    flagged_facts = (
        facts.join(
            sources.select("source_id", F.lit(True).alias("is_source")),
            "source_id",
            "left",
        )
        .join(calendar, "day_id", "left")
        .withColumns(fact_checks)
    )
    product_attributes = products.select(
        "product_id",
        "channel",
        "display_category",
        "release_week",
        "distributor",
        F.lit(True).alias("is_product"),
    )
    checks = {
        "unknown_product": F.col("is_product"),
        **filters,
        **{name: F.col(name) for name in fact_checks},
    }
    reasons = ("unknown_product", "unknown_source", "unknown_day", *filters)
    failures = [F.when(~checks[reason].eqNullSafe(True), reason) for reason in reasons]
    return (
        sales_by_product(
            flagged_facts, product_attributes, ["source_id", *fact_checks], "left"
        )
        .groupBy("source_id", F.coalesce(*failures, F.lit("reported")).alias("outcome"))
        .agg(
            F.sum("fact_count").alias("fact_count"),
            *(sum_or_zero(name).alias(name) for name in MEASURES),
        )
    )


def _is_covered(scope: ReportScope) -> Column:
    distributor = F.col("distributor")
    source_id = F.col("source_id")
    distributors_by_sources = defaultdict(list)
    for name, source_ids in scope.coverage.items():
        distributors_by_sources[tuple(source_ids)].append(name)
    is_covered = distributor.isNotNull() & source_id.isin(*scope.other_coverage)
    for source_ids, names in distributors_by_sources.items():
        is_covered = F.when(
            distributor.isin(names), source_id.isin(list(source_ids))
        ).otherwise(is_covered)
    return is_covered


def _normalize_store_name(scope: ReportScope) -> Column:
    name = F.col("source_name")
    return F.when(
        name.rlike(rf"(?iu)\Q{scope.merged_store_keyword}\E"), scope.merged_store
    ).otherwise(name)


def _channel_shares() -> dict[str, Column]:
    return {
        f"{channel}_{measure}_share": percentage_of(
            F.col(f"{channel}_{measure}"),
            F.col(f"est_{measure}") + F.col(f"vod_{measure}"),
        )
        for measure in ("volume", "value")
        for channel in ("est", "vod")
    }
