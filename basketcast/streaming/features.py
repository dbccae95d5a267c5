"""Incrementally updated features over a stream of purchase lines that may arrive out of order."""

from __future__ import annotations

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.days_since import days_since_sql
from basketcast.features.metrics import DISCOUNT_CONDITIONS, DISCOUNTS
from basketcast.functions.day_bits import distinct_days_sql
from basketcast.functions.days import date_sql, filter_date_range
from basketcast.functions.literals import named
from basketcast.functions.money import cents_sql
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    filter_household_lines,
    pair_lines,
)
from basketcast.operators.windows import WINDOWS
from basketcast.sources.raw import RawTables
from basketcast.sources.tables import BatchTable, KeyedTable
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import (
    HighWaterMark,
    foreach_update_batch,
    foreach_append_batch,
)

_ROLLING_WINDOWS = [WINDOWS[name] for name in ("30d", "60d", "90d")]


def compute_rolling_features(daily_totals: DataFrame, as_of: date) -> DataFrame:
    """Compute rolling window features from daily ``lines`` and ``cents`` totals per pair.

    The input may contain multiple rows for the same pair and day.
    """
    features = {}
    for window in _ROLLING_WINDOWS:
        in_window = f"day >= {date_sql(window.first_day(as_of))}"
        distinct_days = distinct_days_sql(*window.bounds(as_of))
        features[f"days_cmd_{window.name}"] = f"DOUBLE(nullif({distinct_days}, 0))"
        features[f"line_items_cmd_{window.name}"] = (
            f"DOUBLE(sum(IF({in_window}, lines, NULL)))"
        )
        features[f"amount_paid_cmd_{window.name}"] = (
            f"sum(IF({in_window}, cents, NULL)) / 100D"
        )
    return daily_totals.groupBy(*PAIR_KEYS).agg(
        *named(as_of=date_sql(as_of), **features)
    )


class RollingFeatures:
    """Maintains rolling features from each micro-batch's stored totals per pair and day."""

    def __init__(self, warehouse: Warehouse, products: DataFrame) -> None:
        self.products = products
        self.pair_days = BatchTable(warehouse, "recent_pair_days")
        self.progress = HighWaterMark(warehouse, self.pair_days.name)
        self.features = KeyedTable(warehouse, "current_pair_features", PAIR_KEYS)

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert features for the batch's pairs, or recompute all if the as-of date advances."""
        previous_as_of, as_of = self.progress.advance(lines, batch_id)
        window_start = _ROLLING_WINDOWS[-1].first_day(as_of)
        daily_totals = (
            pair_lines(filter_date_range(lines, window_start), self.products)
            .groupBy(*PAIR_KEYS, "day")
            .agg(*named(lines="count(*)", cents=f"sum({cents_sql('amount_paid')})"))
        )
        self.pair_days.append(daily_totals, batch_id)

        # Skip batches whose high-water mark is before the start of the longest window.
        batch_ids_desc = range(batch_id, -1, -1)
        active_ids = takewhile(
            lambda i: self.progress.latest_day(i) >= window_start, batch_ids_desc
        )
        recent_totals = filter_date_range(
            self.pair_days.rows(list(active_ids)), window_start
        )
        if as_of > previous_as_of:
            self.features.replace(
                compute_rolling_features(recent_totals, as_of), batch_id
            )
        else:
            affected_totals = recent_totals.join(
                self.pair_days.rows([batch_id]), PAIR_KEYS, "left_semi"
            )
            self.features.upsert(
                compute_rolling_features(affected_totals, as_of), batch_id
            )


def stream_window_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each pair's 30, 60 and 90 day features as lines arrive and old days expire."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    rolling = RollingFeatures(warehouse, raw.products)
    foreach_append_batch(
        raw.arriving_lines, warehouse, rolling.features.name, rolling.store
    )
    return rolling.features.read()


def aggregate_discount_days(lines: DataFrame) -> DataFrame:
    """Aggregate each household's last purchase date and discount usage dates.

    For each discount type, return the last purchase date with it and the first without it.
    Lines with a null household key are kept as a group because they also advance the latest day.
    """
    agg_exprs = {"last_purchase": "max(day)"}
    for discount, condition in DISCOUNT_CONDITIONS.items():
        agg_exprs[f"last_{discount}"] = f"max(IF({condition}, day, NULL))"
        agg_exprs[f"first_without_{discount}"] = f"min(IF({condition}, NULL, day))"
    return filter_date_range(lines).groupBy(*HOUSEHOLD_KEYS).agg(*named(**agg_exprs))


def compute_days_since_discounts(discount_days: DataFrame) -> DataFrame:
    """Compute discount recency as of the latest day in :func:`aggregate_discount_days` output.

    Recency is derived at read time, so a new day does not require rewriting stored rows.
    """
    window = WINDOWS["30d"]
    features = {
        f"days_since_{d}_{window.name}": days_since_sql(
            f"last_{d}", f"first_without_{d}", window
        )
        for d in DISCOUNTS
    }
    with_as_of = filter_household_lines(discount_days).withColumn(
        "as_of", discount_days.agg(F.max("last_purchase")).scalar()
    )
    return with_as_of.select(*HOUSEHOLD_KEYS, "last_purchase", *named(**features))


def stream_days_since_discount(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track days since each discount type was last used, with nine dates of state per household."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = KeyedTable(warehouse, "household_discount_days", HOUSEHOLD_KEYS)
    discount_days = aggregate_discount_days(RawTables(spark, data_dir).arriving_lines)
    foreach_update_batch(discount_days, warehouse, table.name, table.upsert)
    return compute_days_since_discounts(table.read())
