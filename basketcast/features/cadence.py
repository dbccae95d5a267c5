"""How regularly a household buys from a commodity, and how overdue its next purchase is."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import date_sql, filter_date_range
from basketcast.operators.pairs import PAIR_KEYS, purchase_days
from basketcast.sources.raw import RawTables

_PURCHASE_GAPS_SQL = (
    "transform(slice(days, 2, size(days)), (day, place) -> datediff(day, days[place]))"
)


def compute_purchase_cadence(pair_lines: DataFrame, as_of: date) -> DataFrame:
    """Compute recency and purchase gap statistics per household-commodity pair up to ``as_of``.

    Gap statistics are null for pairs with only one purchase day.
    """
    return (
        purchase_days(filter_date_range(pair_lines, last=as_of), PAIR_KEYS)
        .selectExpr(
            "*", f"sort_array({_PURCHASE_GAPS_SQL}) AS gaps", "size(days) - 1 AS n"
        )
        .selectExpr(
            *PAIR_KEYS,
            "BIGINT(n + 1) AS purchase_days",
            f"datediff({date_sql(as_of)}, days[0]) AS days_since_first",
            f"datediff({date_sql(as_of)}, days[n]) AS days_since_last",
            "try_divide(datediff(days[n], days[0]), n) AS mean_gap",
            "(get(gaps, INT((n - 1) DIV 2)) + get(gaps, INT(n DIV 2))) / 2 AS median_gap",
            "array_max(gaps) AS max_gap",
        )
        .withColumn("overdue_ratio", F.col("days_since_last") / F.col("median_gap"))
    )


def purchase_cadence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase cadence per household and commodity over the full history."""
    raw = RawTables(spark, data_dir)
    return compute_purchase_cadence(raw.pair_lines, raw.latest_day)
