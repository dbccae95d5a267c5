"""Product and purchase distributions by catalogue column, used to choose the scoring level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.sources.raw import RawTables


def profile_by(lines_df: DataFrame, products_df: DataFrame, column: str) -> DataFrame:
    """Count sold products and purchase lines by ``column``, ordered by descending product count.

    Lines are pre-aggregated by product, so the join is no larger than the catalogue.
    ``products_df`` must be unique on ``product_id``.
    """
    line_counts_df = lines_df.groupBy("product_id").agg(F.count("*").alias("lines"))
    return (
        line_counts_df.join(products_df, "product_id")
        .groupBy(column)
        .agg(F.count("*").alias("products"), F.sum("lines").alias("purchases"))
        .orderBy(F.desc("products"), column)
    )


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products and purchase lines per department."""
    raw = RawTables(spark, data_dir)
    return profile_by(raw.read("transaction_data"), raw.products, "department")


def commodity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sold products and purchase lines per commodity."""
    raw = RawTables(spark, data_dir)
    return profile_by(raw.read("transaction_data"), raw.products, "commodity_desc")
