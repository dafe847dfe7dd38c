"""Post-release sales analysis: release curves, decay rates and first-year forecasts."""

import sys

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.numbers import TOTAL, ratio, sum_or_zero
from tallydock.functions.periods import (
    is_full_week_id,
    extract_period_year,
    week_ordinal,
)
from tallydock.operators.video_star import sales_by_product
from tallydock.runtime.scratch import materialize
from tallydock.settings import CHANNELS, HOME_COUNTRY
from tallydock.sources.tables import InputTables

FIRST_YEAR_WEEKS = 52
DECAY_WEEKS = 26
MIN_DECAY_POINTS = 3

# Forecast features use the volume at ages 0 to 8 weeks, bucketed into these inclusive ranges.
_EARLY_AGE_RANGES = {"opening": (0, 2), "middle": (3, 5), "latest": (6, 8)}


def title_release_curves(
    spark: SparkSession, tables_dir: str, *, country_id: int = HOME_COUNTRY
) -> DataFrame:
    """Return each title's weekly and cumulative volume over its first year, by weeks since release.

    Missing weeks are zero-filled up to the last week with sales.
    """
    volume, age = F.col("sales_volume"), F.col("age")
    title_window = Window.partitionBy("title", "channel")
    running_window = title_window.orderBy("age")
    points = _title_volume_by_age(
        InputTables(spark, tables_dir), country_id, FIRST_YEAR_WEEKS
    ).withColumns(
        {
            "previous_age": F.lag(age, default=-1).over(running_window),
            "reached": F.sum(volume).over(running_window),
            "final": F.sum(volume).over(title_window),
        }
    )
    weeks = points.withColumn(
        "age_weeks", F.explode(F.sequence(F.col("previous_age") + 1, age))
    )
    week_volume = F.when(F.col("age_weeks") == age, volume).otherwise(0)
    cumulative = F.col("reached") - volume + week_volume
    return weeks.select(
        "title",
        "channel",
        "age_weeks",
        week_volume.cast(TOTAL).alias("sales_volume"),
        cumulative.cast(TOTAL).alias("cumulative_volume"),
        (ratio(cumulative, F.col("final")) * 100).alias("cumulative_share"),
    )


def fit_sales_decay(
    spark: SparkSession, tables_dir: str, *, country_id: int = HOME_COUNTRY
) -> DataFrame:
    """Fit ``volume = opening_volume * weekly_retention ^ age`` to each title's first 26 weeks."""
    points = _title_volume_by_age(
        InputTables(spark, tables_dir), country_id, DECAY_WEEKS
    )
    log_volume = F.log("sales_volume")
    fits = (
        points.where(F.col("sales_volume") > 0)
        .groupBy("title", "channel")
        .agg(
            F.count("*").cast("int").alias("point_count"),
            F.exp(F.regr_intercept(log_volume, "age")).alias("opening_volume"),
            F.exp(F.regr_slope(log_volume, "age")).alias("weekly_retention"),
        )
    )
    return fits.where(F.col("point_count") >= MIN_DECAY_POINTS)


def forecast_first_year_volume(
    spark: SparkSession,
    tables_dir: str,
    *,
    training_years: tuple[int, int] = (2021, 2022)
) -> DataFrame:
    """Predict the 52-week volume of each release after ``training_years`` from its first 8 weeks.

    A ridge regression trained on the releases of ``training_years`` predicts the log growth from
    early to first-year volume. Its features are the log early volume and each age range's share of that volume.
    """
    products = materialize(
        _early_and_first_year_volumes(InputTables(spark, tables_dir)), "launches"
    )
    early_volume = F.col("early_volume").cast("double")
    # Refunds can push a range's share outside [0, 1]; adding 1 to the denominator smooths very low volumes.
    shares = {
        name: _clamp(F.col(name) / (early_volume + 1), 0.0, 1.0)
        for name in _EARLY_AGE_RANGES
    }
    features = {"size": F.log1p(early_volume), **shares}
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(products.withColumns(features))

    release_year = extract_period_year(F.col("release_week"))
    log_growth = F.log1p(F.greatest("first_year_volume", F.lit(0))) - F.log1p(
        early_volume
    )
    training_data = assembled.where(release_year.between(*training_years)).select(
        "features", log_growth.alias("label")
    )
    scoring_data = assembled.where(release_year > training_years[1])
    if training_data.isEmpty():
        predictions = scoring_data.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training_data)
            .transform(scoring_data)
        )

    predicted_volume = _clamp(
        F.expm1(F.log1p(early_volume) + F.col("prediction")), 0.0, sys.float_info.max
    )
    return predictions.select(
        "product_id",
        "release_week",
        "early_volume",
        predicted_volume.alias("predicted_volume"),
    )


def _early_and_first_year_volumes(tables: InputTables) -> DataFrame:
    def sum_volume_between(min_age: int, max_age: int) -> Column:
        return sum_or_zero(
            F.when(F.col("age").between(min_age, max_age), F.col("sales_volume"))
        )

    products = tables["video_products"].select("product_id", "release_week")
    return (
        _sales_with_age(
            tables["video_facts"], products, tables["calendar_days"], FIRST_YEAR_WEEKS
        )
        .groupBy("product_id", "release_week")
        .agg(
            sum_volume_between(0, _EARLY_AGE_RANGES["latest"][1]).alias("early_volume"),
            sum_volume_between(0, FIRST_YEAR_WEEKS).alias("first_year_volume"),
            *(
                sum_volume_between(*age_range).alias(name)
                for name, age_range in _EARLY_AGE_RANGES.items()
            ),
        )
        .where(F.col("early_volume") > 0)
    )


def _title_volume_by_age(
    tables: InputTables, country_id: int, max_age: int
) -> DataFrame:
    facts = tables["video_facts"].where(F.col("country_id") == country_id)
    products = tables["video_products"].where(
        F.col("title").isNotNull() & F.col("channel").isin(*CHANNELS)
    )
    products = products.select("product_id", "title", "channel", "release_week")
    sales = _sales_with_age(facts, products, tables["calendar_days"], max_age)
    return sales.groupBy("title", "channel", "age").agg(
        sum_or_zero("sales_volume").alias("sales_volume")
    )


def _sales_with_age(
    facts: DataFrame, products: DataFrame, calendar: DataFrame, max_age: int
) -> DataFrame:
    """Return sales with an ``age`` of 0 to ``max_age`` weeks, for products with a valid release week."""
    release_week = F.col("release_week")
    days = calendar.select("day_id", week_ordinal(F.col("week_id")).alias("sold"))
    valid_products = products.where(is_full_week_id(release_week)).withColumn(
        "released", week_ordinal(release_week)
    )
    sales = sales_by_product(facts.join(days, "day_id"), valid_products, ["sold"])
    return sales.withColumn("age", F.col("sold") - F.col("released")).where(
        F.col("age").between(0, max_age)
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
