"""Working out features from their state, as columns or as rows.

Expressions are SQL text, since building hundreds of them through the Column API takes seconds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from basketcast.features import metrics
from basketcast.features.metrics import (
    COMMODITY_LEVEL,
    HOUSEHOLD_LEVEL,
    Feature,
    AggregationLevel,
)
from basketcast.features.state import build_feature_state, get_totals_column_name
from basketcast.functions.days import latest_day
from basketcast.operators.windows import DateWindow, SnapshotDays, resolve_window

# What a metric is divided by when it is no ratio.
_ONE = "one"

# The numbers that every metric is a quotient of.
_OPERANDS = (*metrics.TOTALS, *metrics.DAYS_SINCE, metrics.WINDOW_LENGTH, _ONE)


def get_features(
    lines: DataFrame,
    include_commodity: bool = False,
    window: str | DateWindow | None = None,
    *,
    anchor: DataFrame | None = None,
    as_of: date | None = None,
    legacy_names: bool = False,
) -> DataFrame:
    """The 94 features of one window, as doubles, in one row per key.

    Args:
        lines: Adjusted purchase lines.
        include_commodity: Group by household and ``commodity_desc``, which ``lines`` must then
            have, instead of by household alone.
        window: ``"30d"``, ``"60d"``, ``"90d"``, ``"1yr"``, or a window of your own.
        anchor: The result has one row for each distinct key in this frame; by default ``lines``.
            Features are null for keys without lines in the window and for keys that hold a null.
        as_of: The day that windows are counted back from, whether or not anything sold on it.
            By default a small job looks up the greatest day in ``lines``.
        legacy_names: Put the window's name into ``products_per_day`` a second time, as in
            ``products_per_day_30d_cmd_30d``, for models that were trained on such names.
    """
    resolved = resolve_window(window)
    level = COMMODITY_LEVEL if include_commodity else HOUSEHOLD_LEVEL
    features = metrics.build_feature_set(level, [resolved])
    state = build_feature_state(
        lines, features, SnapshotDays(as_of or latest_day(lines))
    )
    if anchor is not None:
        state = (
            anchor.select(*level.keys).distinct().join(state, list(level.keys), "left")
        )
    result = select_wide_features(state, features, level.keys)
    if legacy_names:
        name = Feature("products_per_day", level, resolved).name
        ending = name.removeprefix("products_per_day")
        result = result.withColumnRenamed(
            name, f"products_per_day_{resolved.name}{ending}"
        )
    return result


def select_wide_features(
    state: DataFrame, features: Sequence[Feature], keep: Sequence[str]
) -> DataFrame:
    """The columns ``keep`` and one column for each feature."""
    return state.selectExpr(
        *keep, *(f"{_feature_sql(f)} AS {f.name}" for f in features)
    )


def select_long_features(
    state: DataFrame,
    level: AggregationLevel,
    windows: Sequence[DateWindow],
    keep: Sequence[str],
    nulls: bool = True,
) -> DataFrame:
    """The columns ``keep`` with one row for each metric and window; no wide row is ever built.

    ``value`` is the feature's value and ``place`` its position in ``feature_set(level, windows)``.
    Without ``nulls``, features that have no value are left out.
    """
    per_window = ", ".join(
        _window_struct_sql(level, window, n) for n, window in enumerate(windows)
    )
    parts = ", ".join(
        f"totals.{part}" if part in metrics.TOTALS else part for part in _OPERANDS
    )
    wanted = f"sequence(0, {len(metrics.METRICS) - 1})"
    if not nulls:
        wanted = f"IF(is_empty, {_positions_sql(metrics.DAYS_SINCE, metrics.METRICS)}, {wanted})"
    quotients = (metrics.RATIOS.get(name, (name, _ONE)) for name in metrics.METRICS)
    dividend, divisor = (
        f"get(parts, get({_positions_sql(side, _OPERANDS)}, metric))"
        for side in zip(*quotients)
    )
    rows = (
        state.selectExpr(*keep, f"inline(array({per_window}))")
        .selectExpr(
            *keep,
            "first_place",
            "totals IS NULL AS is_empty",
            f"array({parts}) AS parts",
        )
        .selectExpr("*", f"explode({wanted}) AS metric")
        .selectExpr(
            *keep,
            "first_place + metric AS place",
            f"try_divide({dividend}, {divisor}) AS value",
        )
    )
    return rows if nulls else rows.filter("value IS NOT NULL")


def _feature_sql(feature: Feature) -> str:
    if feature.metric in metrics.DAYS_SINCE:
        return feature.name
    totals = get_totals_column_name(feature.level, feature.window)
    if feature.metric in metrics.TOTALS:
        return f"{totals}.{feature.metric}"
    dividend, divisor = metrics.RATIOS[feature.metric]
    if divisor == metrics.WINDOW_LENGTH:
        return f"{totals}.{dividend} / {feature.window.length}D"
    return f"try_divide({totals}.{dividend}, {totals}.{divisor})"


def _window_struct_sql(level: AggregationLevel, window: DateWindow, number: int) -> str:
    """A struct of one window's state, under names that are the same for every window."""
    fields = [
        f"{number * len(metrics.METRICS)} AS first_place",
        f"{get_totals_column_name(level, window)} AS totals",
        *(
            f"{Feature(metric, level, window).name} AS {metric}"
            for metric in metrics.DAYS_SINCE
        ),
        f"{window.length}D AS {metrics.WINDOW_LENGTH}",
        f"1D AS {_ONE}",
    ]
    return f"struct({', '.join(fields)})"


def _positions_sql(names: Iterable[str], among: Sequence[str]) -> str:
    """A constant array with the position of each name."""
    return f"array({', '.join(str(among.index(name)) for name in names)})"
