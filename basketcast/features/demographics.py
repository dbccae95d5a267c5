"""Cleaned demographic attributes, and household spending compared with the peer group average."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.functions.days import date_sql
from basketcast.functions.literals import named
from basketcast.functions.money import total
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.operators.windows import WINDOWS
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import HOUSEHOLD_ATTRIBUTES
from basketcast.sources.scratch import materialize

UNKNOWN = "unknown"

_PEER_GROUP_COLUMNS = ["age_desc", "income_desc"]


def with_demographics(households: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add ``has_demographics`` and the attributes, trimmed, lower-cased and "unknown" if missing."""
    cleaned = demographics.selectExpr(
        *HOUSEHOLD_KEYS,
        "true AS has_demographics",
        *(
            f"nullif(lower(trim({name})), '') AS {name}"
            for name in HOUSEHOLD_ATTRIBUTES
        ),
    )
    defaults = {
        "has_demographics": False,
        **dict.fromkeys(HOUSEHOLD_ATTRIBUTES, UNKNOWN),
    }
    return households.join(cleaned, HOUSEHOLD_KEYS, "left").fillna(defaults)


def compute_peer_spending(
    lines: DataFrame, demographics: DataFrame, as_of: date
) -> DataFrame:
    """Compute each purchasing household's 90-day spending and the mean for its age and income band."""
    start_sql, end_sql = map(date_sql, WINDOWS["90d"].bounds(as_of))
    amount_paid = total(
        f"IF(day BETWEEN {start_sql} AND {end_sql}, amount_paid, NULL)"
    ).alias("amount_paid_90d")
    spending = filter_household_lines(lines).groupBy(*HOUSEHOLD_KEYS).agg(amount_paid)
    households = materialize(with_demographics(spending, demographics))
    # A window function would put all "unknown" households in one partition. Aggregate and join back
    # instead, materializing first so that Spark has the size statistics to decide on a broadcast.
    peer_stats = households.groupBy(*_PEER_GROUP_COLUMNS).agg(
        *named(
            peers="count(*)",
            peer_amount_paid_90d="DOUBLE(sum(amount_paid_90d)) / count(*)",
        )
    )
    return households.join(materialize(peer_stats), _PEER_GROUP_COLUMNS).select(
        *HOUSEHOLD_KEYS,
        "has_demographics",
        *HOUSEHOLD_ATTRIBUTES,
        "amount_paid_90d",
        "peers",
        "peer_amount_paid_90d",
    )


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demographic, recent spending and peer features for each household with purchases."""
    raw = RawTables(spark, data_dir)
    return compute_peer_spending(raw.lines, raw.read("hh_demographic"), raw.latest_day)
