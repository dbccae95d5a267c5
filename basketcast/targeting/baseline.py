"""Baseline purchase score: the fraction of a pair's last twelve 30-day periods with a purchase.

It requires no training and serves as the benchmark for trained models.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.days import (
    date_sql,
    days_before,
    filter_date_range,
    period_end,
    add_days,
)
from basketcast.functions.money import total
from basketcast.labels.purchases import LABEL
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS
from basketcast.operators.windows import HORIZON_DAYS, SnapshotDays, last_days

PERIODS = 12

_LOOKBACK_WINDOW = last_days(PERIODS * HORIZON_DAYS)


def _count_active_periods(as_of: date) -> Column:
    """Return an aggregate expression that counts periods with a purchase using a bitmask."""
    age_days = f"datediff({date_sql(as_of)}, day)"
    period_bit = f"IF({age_days} BETWEEN 0 AND {_LOOKBACK_WINDOW.length - 1}, shiftleft(1, {age_days} DIV {HORIZON_DAYS}), 0)"
    return F.expr(f"bit_count(bit_or({period_bit})) AS periods")


def _with_score(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("score", F.col("periods") / PERIODS)


def compute_recent_scores(pair_lines: DataFrame, as_of: date) -> DataFrame:
    """Return the score, days since last purchase and spend for pairs with a positive ``score``."""
    pairs = filter_date_range(pair_lines, *_LOOKBACK_WINDOW.bounds(as_of)).groupBy(
        *PAIR_KEYS
    )
    return _with_score(
        pairs.agg(
            _count_active_periods(as_of),
            days_before(as_of, F.max("day")).alias("days_since_last"),
            total("amount_paid").alias(f"amount_paid_{_LOOKBACK_WINDOW.name}"),
        )
    )


def compute_scores_with_outcome(pair_lines: DataFrame, as_of: date) -> DataFrame:
    """Return every pair seen by ``as_of`` with its ``score`` on that date and next-period label."""
    pairs = filter_date_range(pair_lines, last=add_days(as_of, HORIZON_DAYS)).groupBy(
        *PAIR_KEYS
    )
    outcomes = pairs.agg(
        _count_active_periods(as_of),
        (F.min("day") <= as_of).alias("seen_before"),
        (F.max("day") > as_of).cast("int").alias(LABEL),
    )
    return _with_score(outcomes.filter("seen_before").drop("seen_before"))


def compute_period_scores(pair_lines: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    """Return the positive scores for each 30-day period end (``as_of``) in ``snapshots``.

    Pairs are repartitioned by household before being exploded by date, so ranking them downstream
    needs no further shuffle.
    """
    active_periods = (
        filter_date_range(pair_lines, last=snapshots.last)
        .groupBy(*PAIR_KEYS)
        .agg(F.collect_set(period_end(HORIZON_DAYS)).alias("ends"))
        .repartition(*HOUSEHOLD_KEYS)
    )
    count_sql = f"size(filter(ends, e -> datediff(as_of, e) BETWEEN 0 AND {_LOOKBACK_WINDOW.length - 1}))"
    date_literals = ", ".join(map(date_sql, snapshots.dates))
    exploded = active_periods.selectExpr(
        "*", f"explode(array({date_literals})) AS as_of"
    )
    counts = exploded.selectExpr("as_of", *PAIR_KEYS, f"{count_sql} AS periods").filter(
        "periods > 0"
    )
    return _with_score(counts).drop("periods")
