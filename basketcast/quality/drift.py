"""Feature drift since training, measured by the population stability index (PSI)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.metrics import get_total_measures
from basketcast.functions.days import add_days
from basketcast.functions.literals import named, create_literal_df
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.ranking import with_running_total
from basketcast.operators.window_totals import compute_window_totals
from basketcast.operators.windows import HORIZON_DAYS, DateWindow, SnapshotDays
from basketcast.sources.raw import RawTables

_FEATURES = ("days", "baskets", "line_items", "amount_paid")

# Added to every bin's count, so that an empty bin has a finite logarithm.
_SMOOTHING = 0.5

# Bins 0 to 8 end at the nine deciles. Bins left empty by tied deciles are not counted.
_OVERFLOW_BIN = 9
_NULL_BIN = 10


def compute_psi(
    pair_lines: DataFrame, base_date: date, current_date: date
) -> DataFrame:
    """Compute each 30-day feature's ``psi`` between the pairs known on two snapshot days.

    Bin upper bounds are the exact deciles of the base values. Larger values go to an overflow bin,
    and pairs with no lines in the window go to a null bin.
    """
    first_days = pair_lines.groupBy(*PAIR_KEYS).agg(F.min("day").alias("first_day"))
    pair_count_exprs = (
        F.count_if(F.col("first_day") <= day) for day in (base_date, current_date)
    )
    base_pairs, current_pairs = first_days.agg(*pair_count_exprs).first()

    # Count every pair in the null bin initially, then move pairs with a value to their own bin.
    initial_counts = {_OVERFLOW_BIN: (0, 0), _NULL_BIN: (base_pairs, current_pairs)}
    initial_rows = [
        (feature, bin_id, *initial_counts[bin_id])
        for feature in _FEATURES
        for bin_id in initial_counts
    ]
    deltas = _assign_bins(
        _count_feature_values(pair_lines, base_date, current_date)
    ).selectExpr(
        "feature",
        f"stack(2, bin, base, current, {_NULL_BIN}, -base, -current) AS (bin, base, current)",
    )
    base_share = f"(base + {_SMOOTHING}D) / (base_pairs + {_SMOOTHING}D * bins)"
    current_share = (
        f"(current + {_SMOOTHING}D) / (current_pairs + {_SMOOTHING}D * bins)"
    )
    return (
        deltas.unionByName(
            create_literal_df(deltas.sparkSession, initial_rows, **dict(deltas.dtypes))
        )
        .groupBy("feature", "bin")
        .agg(*named(base="sum(base)", current="sum(current)"))
        .select(
            "*", *named(base_pairs=f"{base_pairs}L", current_pairs=f"{current_pairs}L")
        )
        .withColumn("bins", F.expr("INT(count(*) OVER (PARTITION BY feature))"))
        .groupBy("feature", "base_pairs", "current_pairs", "bins")
        .agg(
            *named(
                psi=f"sum(({current_share} - {base_share}) * ln(({current_share}) / ({base_share})))"
            )
        )
    )


def _count_feature_values(
    pair_lines: DataFrame, base_date: date, current_date: date
) -> DataFrame:
    """Count pairs per ``feature`` and ``value`` on each of the two dates. Amounts are in cents."""
    windows = [
        DateWindow("base", 30, lag=(current_date - base_date).days),
        DateWindow("current", 30),
    ]
    return (
        compute_window_totals(
            pair_lines,
            PAIR_KEYS,
            get_total_measures(*_FEATURES),
            windows,
            SnapshotDays(current_date),
        )
        .unpivot("window_name", list(_FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(*named(**{w.name: f"count_if(window_name = '{w.name}')" for w in windows}))
    )


def _assign_bins(value_counts: DataFrame) -> DataFrame:
    """Assign each value a decile ``bin`` based on the fraction of base values below it."""
    bin_expr = f"least(10 * (running_total - base) DIV group_total, {_OVERFLOW_BIN})"
    cumulative_counts = with_running_total(
        value_counts, ["feature"], ["value"], F.col("base")
    )
    return cumulative_counts.withColumn(
        "bin", F.expr(f"INT(IF(group_total > 0, {bin_expr}, {_OVERFLOW_BIN}))")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of four key features between the training and scoring snapshots."""
    raw = RawTables(spark, data_dir)
    return compute_psi(
        raw.pair_lines, add_days(raw.latest_day, -HORIZON_DAYS), raw.latest_day
    )
