"""The compact rows, one per key and snapshot day, that all features are worked out from.

A state row has the key's ``first_day``, its days-since features, and one struct of totals per
window, which is null where the window is empty. Only such rows are shuffled, joined and sorted;
the hundreds of feature columns are laid out last, in the task that writes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from basketcast.features import metrics
from basketcast.features.days_since import RecencyHistory
from basketcast.features.metrics import (
    COMMODITY_FEATURES,
    HOUSEHOLD_FEATURES,
    Feature,
    AggregationLevel,
)
from basketcast.operators.pairs import (
    HOUSEHOLD_KEYS,
    PAIR_KEYS,
    filter_household_lines,
    with_commodity,
)
from basketcast.operators.window_totals import (
    LINE_ITEMS,
    explode_spans,
    pivot_window_totals,
    compute_window_total_spans,
)
from basketcast.operators.windows import DateWindow, SnapshotDays


def get_totals_column_name(level: AggregationLevel, window: DateWindow) -> str:
    return f"totals{level.suffix}_{window.name}"


def build_feature_state(
    lines: DataFrame, features: Sequence[Feature], snapshots: SnapshotDays
) -> DataFrame:
    """The state that features of one level need, for every key in ``lines`` and every ``as_of``.

    A key that holds a null has a row with nothing in it. ``first_day`` may be after ``as_of``.
    """
    if len({feature.level for feature in features}) != 1:
        raise ValueError("give at least one feature, and features of one level only")
    chunks = (
        (
            _build_single_snapshot_state
            if chunk.count == 1
            else _build_multi_snapshot_state
        )(lines, features, chunk)
        for chunk in snapshots.chunks()
    )
    return reduce(DataFrame.unionByName, chunks)


def build_matrix_state(lines: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """One day's state of all 752 features, for each household and commodity that share a line.

    The whole history is read once. Lines of unknown products count under the null commodity, so
    a household's dates follow from those of its commodities, for which it has one row each.
    """
    of_pair = RecencyHistory(PAIR_KEYS, COMMODITY_FEATURES)
    of_household = RecencyHistory(HOUSEHOLD_KEYS, HOUSEHOLD_FEATURES)
    catalogue = products.selectExpr("product_id", "commodity_desc", "true AS known")
    all_lines = lines.join(catalogue, "product_id", "left")
    pair_totals = _aggregate_window_totals(
        with_commodity(lines, products), COMMODITY_FEATURES, as_of
    )
    dates = of_household.running_sql()
    return (
        of_household.on(all_lines, as_of, "commodity_desc", known="bool_or(known)")
        .join(pair_totals, PAIR_KEYS, "left")
        .selectExpr(
            "as_of",
            "known",
            *pair_totals.columns,
            *of_pair.features_sql(where="commodity_desc IS NOT NULL"),
            *(
                f"{sql} OVER (PARTITION BY household_key) AS {name}"
                for name, sql in dates.items()
            ),
        )
        .filter("known")
        .selectExpr("*", *of_household.features_sql())
        .drop("known", *dates)
        .join(
            _aggregate_window_totals(lines, HOUSEHOLD_FEATURES, as_of),
            HOUSEHOLD_KEYS,
            "left",
        )
    )


def with_household_state(pairs: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Add to one day's state of each household and commodity that of the whole household.

    A household has at most one row per commodity, so the join cannot be skewed by how much it buys.
    """
    households = _build_household_state(lines, SnapshotDays(as_of))
    return pairs.join(households.drop("as_of"), HOUSEHOLD_KEYS, "left")


def build_combined_state(
    pair_lines: DataFrame, lines: DataFrame, snapshots: SnapshotDays
) -> DataFrame:
    """The state of all 752 features, for every pair and ``as_of``.

    Both levels are partitioned by household while a row still stands for a span of days. Joining
    a pair's spans to its household's days then repeats them in place, with no further shuffle.
    """
    chunks = []
    for days in snapshots.chunks():
        # The size estimate misses that rows are repeated per day, so it must not pick a broadcast.
        households = _build_household_state(lines, days).hint("merge")
        during = (
            f"as_of >= {days.date_sql('since')} AND as_of < {days.date_sql('until')}"
        )
        joined = build_feature_spans(pair_lines, COMMODITY_FEATURES, days).join(
            households, HOUSEHOLD_KEYS
        )
        columns = (
            _state_sql(COMMODITY_FEATURES)
            + households.drop("as_of", *HOUSEHOLD_KEYS).columns
        )
        chunks.append(joined.filter(during).selectExpr(*columns))
    return reduce(DataFrame.unionByName, chunks)


def build_feature_spans(
    lines: DataFrame, features: Sequence[Feature], days: SnapshotDays
) -> DataFrame:
    """Each key's totals and dates, from the snapshot numbered ``since`` to before ``until``."""
    return _nullify_empty_windows(
        _changes_to_spans(_build_state_changes(lines, features, days), features, days),
        features,
    )


def build_combined_spans(
    pair_lines: DataFrame, lines: DataFrame, days: SnapshotDays
) -> DataFrame:
    """The :func:`feature_spans` of each household, followed in its task by those of its pairs.

    A household's spans have the same columns as a pair's, and a null commodity.
    """
    changes = _build_state_changes(pair_lines, COMMODITY_FEATURES, days).unionByName(
        _build_state_changes(filter_household_lines(lines), HOUSEHOLD_FEATURES, days),
        allowMissingColumns=True,
    )
    spans = _nullify_empty_windows(
        _changes_to_spans(changes, COMMODITY_FEATURES, days), COMMODITY_FEATURES
    )
    return spans.sortWithinPartitions(*PAIR_KEYS)


def _build_household_state(lines: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    return build_feature_state(
        filter_household_lines(lines), HOUSEHOLD_FEATURES, snapshots
    ).drop("first_day")


def _build_single_snapshot_state(
    lines: DataFrame, features: Sequence[Feature], snapshot: SnapshotDays
) -> DataFrame:
    keys = list(features[0].level.keys)
    history = RecencyHistory(keys, features)
    return (
        history.on(lines, snapshot.last)
        .selectExpr(*keys, "as_of", "first_day", *history.features_sql())
        .join(_aggregate_window_totals(lines, features, snapshot.last), keys, "left")
    )


def _aggregate_window_totals(
    lines: DataFrame, features: Sequence[Feature], as_of: date
) -> DataFrame:
    """One row per key with a line in some window, and a struct of totals for each window."""
    level = features[0].level
    windows = _get_distinct_windows(features)
    names = _get_required_total_names(features)
    totals = pivot_window_totals(
        lines, level.keys, metrics.get_total_measures(*names), windows, as_of
    )
    structs = (
        f"IF(line_items_{window.name} > 0, {_totals_struct_sql(names, f'_{window.name}')}, NULL)"
        f" AS {get_totals_column_name(level, window)}"
        for window in windows
    )
    # These rows grow with the data and are already partitioned for their join: no broadcast.
    return totals.selectExpr(*level.keys, *structs).hint("merge")


def _build_multi_snapshot_state(
    lines: DataFrame, features: Sequence[Feature], days: SnapshotDays
) -> DataFrame:
    spans = build_feature_spans(lines, features, days)
    return explode_spans(spans, days).selectExpr(*_state_sql(features))


def _build_state_changes(
    lines: DataFrame, features: Sequence[Feature], days: SnapshotDays
) -> DataFrame:
    dates = RecencyHistory(features[0].level.keys, features).changes(lines, days)
    return _aggregate_snapshot_totals(lines, features, days).unionByName(
        dates, allowMissingColumns=True
    )


def _changes_to_spans(
    changes: DataFrame, features: Sequence[Feature], days: SnapshotDays
) -> DataFrame:
    """Run through each key's changes, a few per snapshot at most; each holds ``until`` the next."""
    keys = features[0].level.keys
    history = RecencyHistory(keys, features)
    in_order = f"PARTITION BY {', '.join(keys)} ORDER BY since"
    spans = changes.repartition(*HOUSEHOLD_KEYS).selectExpr(
        *keys,
        "since",
        f"lead(since, 1, {days.count}) OVER ({in_order}) AS until",
        *(
            f"{aggregate} OVER ({in_order} ROWS UNBOUNDED PRECEDING) AS {column}"
            for column, aggregate in (
                history.running_sql() | _latest_totals_by_window_sql(features)
            ).items()
        ),
    )
    return spans.filter("since < until")


def _nullify_empty_windows(spans: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """A window that has lost its last line has no totals."""
    names = _latest_totals_by_window_sql(features)
    totals = (f"IF({name}.line_items > 0, {name}, NULL) AS {name}" for name in names)
    return spans.selectExpr(
        *(name for name in spans.columns if name not in names), *totals
    )


def _state_sql(features: Sequence[Feature]) -> list[str]:
    """A state row, from a span and one of its days ``as_of``."""
    keys = features[0].level.keys
    return [
        *keys,
        "as_of",
        "first_day",
        *RecencyHistory(keys, features).features_sql(),
        *_latest_totals_by_window_sql(features),
    ]


def _aggregate_snapshot_totals(
    lines: DataFrame, features: Sequence[Feature], snapshots: SnapshotDays
) -> DataFrame:
    """Per key and window, a struct of the ``totals`` that the features need, ``since`` when."""
    keys = features[0].level.keys
    names = _get_required_total_names(features)
    spans = compute_window_total_spans(
        lines,
        keys,
        metrics.get_total_measures(*names),
        _get_distinct_windows(features),
        snapshots,
    )
    return spans.selectExpr(
        *keys, "window_name", "since", f"{_totals_struct_sql(names)} AS totals"
    )


def _get_distinct_windows(features: Sequence[Feature]) -> list[DateWindow]:
    return list(dict.fromkeys(feature.window for feature in features))


def _get_required_total_names(features: Sequence[Feature]) -> list[str]:
    needed = {LINE_ITEMS.name}.union(*(feature.totals for feature in features))
    return [name for name in metrics.TOTALS if name in needed]


def _totals_struct_sql(names: Sequence[str], ending: str = "") -> str:
    """A struct of totals, from the columns that have their names and this ``ending``."""
    fields = (f"{metrics.total_sql(name, ending)} AS {name}" for name in names)
    return f"struct({', '.join(fields)})"


def _latest_totals_by_window_sql(features: Sequence[Feature]) -> dict[str, str]:
    """SQL aggregates that pick each window's latest totals from rows of all windows, by column."""
    names = {get_totals_column_name(f.level, f.window): f.window.name for f in features}
    return {
        c: f"last(IF(window_name = '{name}', totals, NULL), true)"
        for c, name in names.items()
    }
