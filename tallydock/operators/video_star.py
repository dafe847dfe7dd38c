"""Star schema joins from the video facts to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.runtime.sizing import fits_broadcast
from tallydock.settings import PURCHASE, RENTAL

MEASURES = ("sales_volume", "sales_value")

# Maps each report measure to its channel and the fact column that it sums.
CHANNEL_MEASURES = {
    "est_volume": (PURCHASE, "sales_volume"),
    "vod_volume": (RENTAL, "sales_volume"),
    "est_value": (PURCHASE, "sales_value"),
    "vod_value": (RENTAL, "sales_value"),
}


def with_week_id(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``week_id`` from the calendar, dropping facts whose day is not in it."""
    return facts.join(calendar.select("day_id", "week_id"), "day_id")


def sales_by_product(
    facts: DataFrame, products: DataFrame, grain: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to their products, ready for aggregation at ``grain`` or coarser.

    The result has the ``grain`` columns, the product columns, the measures and ``fact_count``.
    A small product dimension is broadcast. A large one requires a shuffle by product, so the facts
    are pre-aggregated per product and grain to avoid skew from best-selling products.
    """
    if fits_broadcast(products):
        sales = facts.select(
            "product_id", *grain, *MEASURES, F.lit(1).cast("bigint").alias("fact_count")
        )
        return sales.join(F.broadcast(products), "product_id", how)
    sums = [F.sum(measure).alias(measure) for measure in MEASURES]
    sales = facts.groupBy("product_id", *grain).agg(
        *sums, F.count("*").alias("fact_count")
    )
    return sales.join(products, "product_id", how)


def channel_amounts() -> dict[str, Column]:
    """Return an expression for each of `CHANNEL_MEASURES`: the row's measure if its channel matches, else 0."""
    return {
        name: F.when(F.col("channel") == channel, F.col(measure)).otherwise(0)
        for name, (channel, measure) in CHANNEL_MEASURES.items()
    }
