"""Entity resolution for products that appear under different names or codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import sum_or_zero
from tallydock.functions.text import real_code, trimmed, trim_to_null
from tallydock.operators.components import with_component_id
from tallydock.operators.joins import skew_join
from tallydock.sources.tables import InputTables


def title_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group video products into connected components linked by shared titles or external codes.

    Multiple spellings in a group indicate a film that the report splits, or different films sharing a code.
    """
    products = InputTables(spark, tables_dir)["video_products"].select(
        "product_id", "title", "external_code"
    )
    match_keys = [F.lower(trim_to_null("title")), real_code(trimmed("external_code"))]
    members = with_component_id(products, "product_id", match_keys)
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("title").alias("spelling_count"),
    )
    return skew_join(members, group_stats, "group_id").select(
        "product_id", "group_id", "group_size", "spelling_count"
    )


def retail_article_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match products across retailers by barcode or material code, and sum the sales of each article."""
    tables = InputTables(spark, tables_dir)
    products = tables["retail_products"].select(
        "product_id", "source_name", "ean", "material_code"
    )
    match_keys = [
        real_code(trimmed("ean")),
        F.upper(real_code(trimmed("material_code"))),
    ]
    sales = (
        tables["retail_facts"]
        .groupBy("product_id")
        .agg(F.sum("sales_volume").alias("sales_volume"))
    )
    return (
        with_component_id(products, "product_id", match_keys)
        .join(sales, "product_id", "left")
        .groupBy(F.col("group_id").alias("article_id"))
        .agg(
            F.count("*").alias("product_count"),
            F.count_distinct("source_name").alias("source_count"),
            sum_or_zero("sales_volume").alias("sales_volume"),
        )
    )
