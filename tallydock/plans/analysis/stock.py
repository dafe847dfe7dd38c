"""Retail stock cover analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import ratio, total
from tallydock.settings import STOCK_SUFFIX
from tallydock.sources.tables import InputTables


def retail_stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute months of cover per product from each outlet's monthly sales and the matching stock outlet's stock."""
    tables = InputTables(spark, tables_dir)
    sales_source = F.regexp_replace("source_name", rf"{STOCK_SUFFIX}\z", "").alias(
        "source_name"
    )
    outlets = tables["retail_outlets"].select("outlet_id", sales_source, "outlet_code")
    sales_volume = F.col("sales_volume")
    stock_volume = F.col("stock_volume")
    return (
        tables["retail_facts"]
        .dropna(subset=["day_id", "product_id"])
        .join(outlets, "outlet_id")
        .groupBy("source_name", "outlet_code", "product_id", "day_id")
        .agg(
            total(sales_volume).alias("sales_volume"),
            total(stock_volume).alias("stock_volume"),
        )
        .withColumn(
            "months_of_cover",
            F.when(sales_volume > 0, ratio(stock_volume, sales_volume)),
        )
    )
