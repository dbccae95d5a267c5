"""Recency features: days since each key's last discounted purchase.

Unlike the totals, these depend on the key's full history, but need only two dates per
discount: the last day with the discount and the first day without it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.features.metrics import DAYS_SINCE, DISCOUNT_CONDITIONS, Feature
from basketcast.functions.days import date_sql
from basketcast.functions.literals import named
from basketcast.operators.windows import DateWindow, SnapshotDays


def days_since_sql(
    last_with_col: str, first_without_col: str, window: DateWindow
) -> str:
    """Return SQL for the days from a key's last discount to the window's end for ``as_of``.

    Any line without the discount caps the value at ``window.length - 1``. It can only be
    greater when every line so far had the discount, and is null before the first line.
    """
    window_end = f"date_sub(as_of, {window.lag})"
    cap = f"IF({first_without_col} <= {window_end}, {window.length - 1}, NULL)"
    return f"DOUBLE(least(datediff({window_end}, {last_with_col}), {cap}))"


class RecencyHistory:
    """Aggregates each key's ``first_day`` and the dates needed by the given days-since features."""

    def __init__(self, keys: Sequence[str], features: Sequence[Feature]) -> None:
        self._keys = keys
        self._features = [
            feature for feature in features if feature.metric in DAYS_SINCE
        ]
        self._discounts = list(
            dict.fromkeys(DAYS_SINCE[f.metric] for f in self._features)
        )
        # Windows with the same lag end on the same day, so they share date columns, indexed by lag.
        self._lags = list(
            dict.fromkeys(feature.window.lag for feature in self._features)
        )
        self._first_days = {
            "first_day": "min(day)",
            **{
                f"first_without_{d}": f"min(IF({d}, NULL, day))"
                for d in self._discounts
            },
        }
        self._last_days = {
            f"last_{discount}_{lag_index}": (discount, lag_index)
            for lag_index in range(len(self._lags))
            for discount in self._discounts
        }

    def dates_of(self, feature: Feature) -> tuple[str, str]:
        """Return the column names for the last day with the discount and the first day without."""
        discount = DAYS_SINCE[feature.metric]
        last_with_col = f"last_{discount}_{self._lags.index(feature.window.lag)}"
        return last_with_col, f"first_without_{discount}"

    def features_sql(self, where: str = "true") -> list[str]:
        """Return SQL that derives each feature from ``as_of`` and the point-in-time date columns.

        Features are null for rows that do not satisfy ``where``.
        """
        exprs = []
        for feature in self._features:
            value_sql = days_since_sql(*self.dates_of(feature), feature.window)
            exprs.append(f"IF({where}, {value_sql}, NULL) AS {feature.name}")
        return exprs

    def on(
        self, lines: DataFrame, as_of: date, *extra_keys: str, **aggregates: str
    ) -> DataFrame:
        """Aggregate each key's date columns for ``as_of``, plus any extra SQL ``aggregates``.

        Grouping by ``extra_keys`` yields multiple rows per key, which :meth:`running_sql` merges.
        """
        window_ends = [f"date_sub({date_sql(as_of)}, {lag})" for lag in self._lags]
        last_day_aggs = {
            column: f"max(IF({discount} AND day <= {window_ends[lag_index]}, day, NULL))"
            for column, (discount, lag_index) in self._last_days.items()
        }
        columns = named(
            as_of=date_sql(as_of), **self._first_days, **last_day_aggs, **aggregates
        )
        return self._flagged(lines).groupBy(*self._keys, *extra_keys).agg(*columns)

    def changes(self, lines: DataFrame, snapshots: SnapshotDays) -> DataFrame:
        """Return updates to the date columns, each effective from the snapshot index ``since``.

        Every key has a row for the first snapshot. Apply :meth:`running_sql` to a key's rows up to
        a snapshot to get its dates as of that snapshot.
        """
        # For each lag, the index of the first snapshot whose window ends on or after the line's day.
        snapshot_index_exprs = {
            f"reached_{lag_index}": snapshots.number_sql("day", lag)
            for lag_index, lag in enumerate(self._lags)
        }
        last_day_aggs = {
            discount: f"max(IF({discount}, day, NULL))" for discount in self._discounts
        }
        return (
            self._flagged(lines)
            .groupBy(*self._keys, *named(**snapshot_index_exprs))
            .agg(*named(**self._first_days, **last_day_aggs))
            .withColumn(
                "since",
                F.explode(F.array_distinct(F.array(F.lit(0), *snapshot_index_exprs))),
            )
            .filter(f"since < {snapshots.count}")
            .selectExpr(
                *self._keys,
                "since",
                *self._first_days,
                *(
                    f"IF(reached_{lag_index} <= since, {discount}, NULL) AS {column}"
                    for column, (discount, lag_index) in self._last_days.items()
                ),
            )
        )

    def running_sql(self) -> dict[str, str]:
        first_day_aggs = {column: f"min({column})" for column in self._first_days}
        return first_day_aggs | {column: f"max({column})" for column in self._last_days}

    def _flagged(self, lines: DataFrame) -> DataFrame:
        """Convert discounts to boolean flags, and null out ``day`` where any key column is null."""
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in self._keys)
        flags = {
            discount: F.expr(DISCOUNT_CONDITIONS[discount])
            for discount in self._discounts
        }
        return lines.withColumns(
            {"day": F.expr(f"IF({keys_not_null}, day, NULL)"), **flags}
        )
