"""Enrich each incoming basket with the household's top offer from precomputed scores."""

from __future__ import annotations

import hashlib
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.days import (
    EPOCH,
    last_period_end,
    filter_date_range,
    period_end,
    add_days,
)
from basketcast.operators.lookup import skew_safe_left_join
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS
from basketcast.operators.windows import HORIZON_DAYS, SnapshotDays
from basketcast.sources.day_tables import DayLog, Days
from basketcast.sources.raw import RawTables
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import append_unseen, foreach_append_batch
from basketcast.targeting.baseline import PERIODS, compute_period_scores

BASELINE_TABLE = "baseline_scores"

_CHECKOUT_KEYS = [*HOUSEHOLD_KEYS, "basket_id", "day"]
_OFFER_JOIN_KEYS = ["as_of", *HOUSEHOLD_KEYS]


def rank_baseline_scores(pair_lines_df: DataFrame, periods: SnapshotDays) -> DataFrame:
    """Compute baseline scores at each period end and add their ``rank`` within the household."""
    rank_window = Window.partitionBy("as_of", *HOUSEHOLD_KEYS).orderBy(
        F.desc("score"), "commodity_desc"
    )
    return compute_period_scores(pair_lines_df, periods).withColumn(
        "rank", F.row_number().over(rank_window)
    )


def refresh_scores(
    table: SnapshotTable, pair_lines_df: DataFrame, days: SnapshotDays
) -> list[date]:
    """Write scores for the ``days`` that are missing or whose input changed; return those days.

    Each partition's marker stores a hash of its lookback periods' checksums, which are computed in
    a single scan of the lines.
    """
    checksum = F.sum(F.xxhash64(*PAIR_KEYS).cast("decimal(20,0)"))
    period_checksums = dict(
        pair_lines_df.groupBy(period_end(HORIZON_DAYS)).agg(checksum).collect()
    )
    fingerprints = {}
    for day in days.dates:
        lookback_checksums = [
            period_checksums.get(end)
            for end in SnapshotDays(day, PERIODS, HORIZON_DAYS).dates
        ]
        fingerprints[day] = hashlib.sha256(
            repr(lookback_checksums).encode()
        ).hexdigest()
    if stale_days := [
        day
        for day, fingerprint in fingerprints.items()
        if table.note(day) != fingerprint
    ]:
        scores = rank_baseline_scores(
            filter_date_range(
                pair_lines_df, add_days(stale_days[0], -PERIODS * HORIZON_DAYS)
            ),
            days,
        )
        table.overwrite(
            scores.filter(F.col("as_of").isin(stale_days)), stale_days, fingerprints
        )
    return stale_days


def join_checkout_offers(checkouts: DataFrame, offers_df: DataFrame) -> DataFrame:
    """Join each checkout to the household's offer for the last ``as_of`` before the checkout day.

    The join is skew-safe, so a high-volume card's checkouts are not shuffled into a single task.
    """
    dated_df = checkouts.withColumn(
        "as_of", F.date_sub(period_end(HORIZON_DAYS), HORIZON_DAYS)
    )
    lookup_df = (
        dated_df.groupBy(*_OFFER_JOIN_KEYS)
        .count()
        .join(offers_df, _OFFER_JOIN_KEYS, "left")
    )
    return (
        skew_safe_left_join(
            dated_df, lookup_df, _OFFER_JOIN_KEYS, weight="count", spread="basket_id"
        )
        .withColumn("as_of", F.when(F.col("as_of") >= EPOCH, F.col("as_of")))
        .select(*_CHECKOUT_KEYS, "as_of", "commodity_desc", "score")
    )


def _join_stored_offers(
    scores: SnapshotTable, checkouts: DataFrame, days: Days
) -> DataFrame:
    periods = {last_period_end(HORIZON_DAYS, add_days(day, -1)) for day in days}
    return join_checkout_offers(
        checkouts, scores.read(scores.finished(periods)).filter("rank = 1")
    )


def stream_checkout_offers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh scores for each 30-day period, then look up an offer once per incoming basket."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    periods = SnapshotDays.period_ends(HORIZON_DAYS, raw.earliest_day, raw.latest_day)
    scores = SnapshotTable(warehouse, BASELINE_TABLE)
    refresh_scores(scores, raw.pair_lines, periods)
    offers_table = DayLog(warehouse, "checkout_offers")
    process_batch = partial(
        append_unseen, offers_table, complete=partial(_join_stored_offers, scores)
    )
    checkout_stream = raw.stream("transaction_data").select(*_CHECKOUT_KEYS).dropna()
    foreach_append_batch(checkout_stream, warehouse, offers_table.name, process_batch)
    return offers_table.read()
