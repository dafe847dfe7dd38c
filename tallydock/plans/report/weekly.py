"""Jobs that build the weekly film report and its components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators import film_report
from tallydock.settings import REPORT_SCOPE, ReportScope
from tallydock.sources.tables import InputTables


def weekly_title_sales(
    spark: SparkSession, tables_dir: str, *, scope: ReportScope = REPORT_SCOPE
) -> DataFrame:
    """Aggregate weekly purchases, rentals and channel shares per film.

    The focus distributor is broken down by store; all others are aggregated across their covered stores.
    """
    return film_report.aggregate_weekly_sales(
        *_get_star_schema_tables(InputTables(spark, tables_dir)), scope
    )


def title_codes_and_genres(
    spark: SparkSession, tables_dir: str, *, scope: ReportScope = REPORT_SCOPE
) -> DataFrame:
    """Return each title's external code and the genres under which the benchmark store sold it."""
    facts, products, _, calendar = _get_star_schema_tables(
        InputTables(spark, tables_dir)
    )
    return film_report.build_title_lookups(facts, products, calendar, scope)


def title_horizon_totals(
    spark: SparkSession, tables_dir: str, *, scope: ReportScope = REPORT_SCOPE
) -> DataFrame:
    """Sum each film's purchases and rentals over its first 8, 26 and 52 weeks, regardless of genre."""
    weekly_sales = weekly_title_sales(spark, tables_dir, scope=scope)
    return film_report.compute_horizon_totals(
        weekly_sales.where(F.col("title").isNotNull()), scope.horizons
    )


def title_week_report(
    spark: SparkSession,
    tables_dir: str,
    *,
    scope: ReportScope = REPORT_SCOPE,
    count_genre_copies: bool = True,
) -> DataFrame:
    """Build the weekly film report: sales by title and store, channel shares and totals since release.

    ``scope`` sets the country, the start date, the focus distributor and the coverage rules.
    """
    return film_report.assemble_report(
        *build_report_parts(InputTables(spark, tables_dir), scope, count_genre_copies)
    )


def title_report_first_rows(
    spark: SparkSession,
    tables_dir: str,
    *,
    scope: ReportScope = REPORT_SCOPE,
    row_count: int = 1000,
) -> DataFrame:
    """Return the first ``row_count`` report rows for the email extract. Totals still cover the full report."""
    return film_report.get_first_report_rows(
        *build_report_parts(InputTables(spark, tables_dir), scope), row_count
    )


def report_coverage_funnel(
    spark: SparkSession, tables_dir: str, *, scope: ReportScope = REPORT_SCOPE
) -> DataFrame:
    """Break down all video facts into reported and excluded, by exclusion reason."""
    return film_report.build_coverage_funnel(
        *_get_star_schema_tables(InputTables(spark, tables_dir)), scope
    )


def build_report_parts(
    tables: InputTables, scope: ReportScope, count_genre_copies: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the weekly sales and title details, which are joined on title to form the report."""
    facts, products, sources, calendar = _get_star_schema_tables(tables)
    weekly_sales = film_report.aggregate_weekly_sales(
        facts, products, sources, calendar, scope
    )
    title_lookups = film_report.build_title_lookups(facts, products, calendar, scope)
    return weekly_sales, film_report.build_title_details(
        weekly_sales, title_lookups, scope.horizons, count_genre_copies
    )


def _get_star_schema_tables(
    tables: InputTables,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        tables["video_facts"],
        tables["video_products"],
        tables["video_sources"],
        tables["calendar_days"],
    )
