"""Purchase lines by household-commodity pair, the grain used for labelling and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUSEHOLD_KEYS = ["household_key"]
PAIR_KEYS = ["household_key", "commodity_desc"]


def with_commodity(
    lines: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each line's ``commodity_desc``. The inner join drops lines with unknown products.

    No join hint is set: Spark broadcasts the catalogue if it is below the session's broadcast
    threshold, and otherwise shuffles both sides and splits the skewed partitions of best sellers.
    """
    return lines.join(
        products.select("product_id", "commodity_desc"), "product_id", how
    )


def filter_household_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``household_key``, meaning the loyalty card was read."""
    return lines.filter(F.col("household_key").isNotNull())


def pair_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines that have both a household and a commodity."""
    products_with_commodity = products.filter(F.col("commodity_desc").isNotNull())
    return with_commodity(filter_household_lines(lines), products_with_commodity)


def get_distinct_commodities(products: DataFrame) -> DataFrame:
    """Return the distinct commodities in the catalogue, including those with no sales."""
    return products.select("commodity_desc").dropna().distinct()


def purchase_days(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's distinct purchase dates into a sorted ``days`` array.

    Dates are deduplicated map-side, so array size is bounded by the number of days, not lines.
    """
    dated_lines = lines.filter(F.col("day").isNotNull())
    return dated_lines.groupBy(*keys).agg(
        F.sort_array(F.collect_set("day")).alias("days")
    )
