"""Target audience selection for commodity promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators.ranking import with_rank
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse
from basketcast.targeting.baseline import compute_recent_scores

AUDIENCE_TABLE = "commodity_audiences"

_KEYS = ("commodity_desc", "household_key")


def select_audiences(scores: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Select each commodity's top quantile of households, ranked by score and then by spend.

    Defaults to the top decile. The audience size is rounded up.
    """
    candidates = scores.select(*_KEYS, "score", "amount_paid_360d")
    order_by = [F.desc("score"), F.desc("amount_paid_360d"), "household_key"]
    return (
        with_rank(candidates, ["commodity_desc"], order_by)
        .withColumnRenamed("group_size", "candidates")
        .filter(f"(rank - 1) * {num_quantiles} < candidates")
        .select(*_KEYS, "rank", "score", "amount_paid_360d", "candidates")
    )


def _audience_id(commodity: Column) -> Column:
    """Hash a commodity name into a path-safe partition value.

    Raw names may be blank, be too long, or differ only in case.
    """
    return F.md5(commodity)


def read_audience(warehouse: Warehouse, commodity: str) -> DataFrame:
    """Read one commodity's stored audience, scanning only its partition."""
    audiences = warehouse.read(AUDIENCE_TABLE)
    return audiences.filter(
        F.col("audience_id") == _audience_id(F.lit(commodity))
    ).drop("audience_id")


def commodity_audiences(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Select and store each commodity's top decile of buyers by repurchase likelihood."""
    raw = RawTables(spark, data_dir)
    audiences = select_audiences(compute_recent_scores(raw.pair_lines, raw.latest_day))
    audiences_with_id = audiences.withColumn(
        "audience_id", _audience_id(F.col("commodity_desc"))
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.replace(AUDIENCE_TABLE, audiences_with_id, "audience_id").drop(
        "audience_id"
    )
