"""Merge staged operator data into the video facts, replacing the weeks that it restates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import skew_join
from tallydock.operators.keys import with_surrogate_ids
from tallydock.operators.video_star import MEASURES

BOOKING_KEY = ["source_id", "day_id"]
# Join key from staged records to products: an exact match on title and channel.
_OFFER_KEY = ["title", "channel"]


def get_replaced_facts(
    facts: DataFrame, products: DataFrame, staged_weeks: DataFrame
) -> DataFrame:
    """Return the facts to replace: those of a known product on the first day of a source's staged week."""
    return facts.join(staged_weeks, BOOKING_KEY, "semi").join(
        products, "product_id", "semi"
    )


def get_retained_facts(
    facts: DataFrame, products: DataFrame, staged_weeks: DataFrame
) -> DataFrame:
    """Return all facts except those from `get_replaced_facts`, in one pass."""
    staged_keys = (
        staged_weeks.select(BOOKING_KEY)
        .distinct()
        .withColumn("is_claimed", F.lit(True))
    )
    known_products = products.select("product_id", F.lit(True).alias("is_known"))
    flagged_facts = skew_join(facts, staged_keys, BOOKING_KEY, "left").join(
        known_products, "product_id", "left"
    )
    return flagged_facts.where(
        F.col("is_claimed").isNull() | F.col("is_known").isNull()
    ).select(facts.columns)


def build_new_products(
    records: DataFrame, products: DataFrame, used_ids: DataFrame
) -> DataFrame:
    """Build a product row for each unmatched title and channel, using the attributes of its first record.

    New ids also exceed the ``used_ids`` referenced by facts, so an orphaned fact cannot match a new product.
    """
    first_record = F.min(F.struct("file_id", "row_no", "studio", "genre")).alias(
        "first"
    )
    unmatched = (
        records.groupBy(_OFFER_KEY)
        .agg(first_record)
        .join(products.select(_OFFER_KEY).distinct(), _OFFER_KEY, "anti")
    )
    new_products = with_surrogate_ids(
        unmatched, "product_id", _OFFER_KEY, above=[products, used_ids]
    ).select(
        "product_id",
        *_OFFER_KEY,
        F.nullif(F.col("first.studio"), F.lit("")).alias("distributor"),
        F.nullif(F.col("first.genre"), F.lit("")).alias("genre"),
    )
    return products.limit(0).unionByName(new_products, allowMissingColumns=True)


def build_new_facts(
    records: DataFrame, products: DataFrame, used_ids: DataFrame, country_id: int
) -> DataFrame:
    """Build one fact per staged record, with the lowest matching ``product_id`` and a fact id above ``used_ids``."""
    product_lookup = products.groupBy(_OFFER_KEY).agg(
        F.min("product_id").alias("product_id")
    )
    sales = skew_join(records, product_lookup, _OFFER_KEY).withColumn(
        "country_id", F.lit(country_id)
    )
    new_facts = with_surrogate_ids(
        sales, "fact_id", ["file_id", "row_no"], above=[used_ids]
    )
    return new_facts.select(
        "fact_id", "product_id", *BOOKING_KEY, "country_id", *MEASURES, "file_id"
    )
