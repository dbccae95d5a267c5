"""Exact sums and distinct counts per key, over many windows and snapshot days in one pass.

Spark's native distinct aggregation expands every line once per count, window and snapshot day.
This module expands a line once per counted *column* instead, and encodes the snapshots it belongs
to as a bitmask:

1. Group lines by key and counted value (a day, a basket, a product) and OR their masks. The value
   is part of the shuffle key, which spreads large households across tasks and avoids skew.
2. For each value, emit +1 on the snapshot where its bit turns on and -1 where it turns off. Sum
   these deltas per key, window and snapshot.
3. Take a running sum over each key's few deltas to get its totals on every snapshot day.

Lines are repartitioned before the aggregation in step 1. That step has about as many groups as
lines, and in a table laid out by day a few scan tasks read all recent lines, so those tasks would
otherwise have to hold all the groups. Step 2 uses map-side partial aggregation. Step 3 is skipped
for a single snapshot day.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame

from basketcast.functions.days import day_between, utc_date_sql
from basketcast.functions.literals import named
from basketcast.operators.windows import DateWindow, SnapshotDays

DAY = "unix_date(day)"
_PACKED_DAY_AND_ARRIVAL_SQL = (
    f"shiftleft(BIGINT({DAY}), 32) + unix_date({utc_date_sql('received_at')})"
)


@dataclass(frozen=True)
class Sum:
    """The sum of an integer SQL expression over the lines."""

    name: str
    value: str


@dataclass(frozen=True)
class CountDistinct:
    """The distinct non-null count of an integer SQL expression over lines matching ``where``."""

    name: str
    value: str
    where: str = "true"


Measure = Sum | CountDistinct

LINE_ITEMS = Sum("line_items", "1")


def compute_window_totals(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    windows: Sequence[DateWindow],
    snapshots: SnapshotDays,
) -> DataFrame:
    """Aggregate per key, ``window_name`` and ``as_of``, omitting empty windows and null keys.

    The result has one bigint column per measure and always includes ``line_items``.
    """
    chunk_dfs = []
    for chunk in snapshots.chunks():
        spans = compute_window_total_spans(lines, keys, measures, windows, chunk)
        chunk_dfs.append(explode_spans(spans.filter("line_items > 0"), chunk))
    return reduce(DataFrame.unionByName, chunk_dfs)


def pivot_window_totals(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    windows: Sequence[DateWindow],
    as_of: date,
) -> DataFrame:
    """Return one day's :func:`compute_window_totals` pivoted to ``<measure>_<window>`` columns.

    Empty windows yield 0. The result has one row per key and stays partitioned by the keys for
    downstream joins.
    """
    spec = _DistinctCountSpec(measures, windows)
    sum_exprs = {
        f"{measure.name}_{window.name}": f"sum({spec.change_sql(measure, window)})"
        for window in windows
        for measure in spec.measures
    }
    distinct_values = _group_by_value(lines, keys, spec, SnapshotDays(as_of))
    return distinct_values.groupBy(*keys).agg(*named(**sum_exprs))


def compute_window_total_spans(
    lines: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    windows: Sequence[DateWindow],
    snapshots: SnapshotDays,
) -> DataFrame:
    """Like :func:`compute_window_totals`, but return one row per span of unchanged totals.

    A row is valid from snapshot index ``since`` (inclusive) to ``until`` (exclusive). A row of
    zeros is emitted when a window becomes empty.
    """
    spec = _DistinctCountSpec(measures, windows)
    window_values = _explode_windows(
        _group_by_value(lines, keys, spec, snapshots), spec
    )
    # With a single window, keep the result partitioned by the keys alone for downstream joins.
    group_cols = [*keys, "window_name"] if len(windows) > 1 else list(keys)
    key_exprs = (
        group_cols
        if len(windows) > 1
        else [*keys, f"'{windows[0].name}' AS window_name"]
    )
    delta_exprs = {m.name: f"sum({spec.change_sql(m)})" for m in spec.measures}
    if snapshots.count == 1:
        totals = window_values.groupBy(*group_cols).agg(*named(**delta_exprs))
        return totals.selectExpr(*key_exprs, *delta_exprs, "0 AS since", "1 AS until")

    over_clause = f"PARTITION BY {', '.join(group_cols)} ORDER BY since"
    return (
        _compute_mask_deltas(window_values, spec.masks, snapshots)
        .groupBy(*group_cols, "since")
        .agg(*named(**delta_exprs))
        .selectExpr(
            *key_exprs,
            *(
                f"sum({c}) OVER ({over_clause} ROWS UNBOUNDED PRECEDING) AS {c}"
                for c in delta_exprs
            ),
            "since",
            f"lead(since, 1, {snapshots.count}) OVER ({over_clause}) AS until",
        )
    )


def explode_spans(spans: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    """Explode each span into one row per snapshot in ``[since, until)``, dated by ``as_of``."""
    index_expr = "explode(sequence(since, until - 1))" if snapshots.count > 1 else "0"
    exploded = spans.filter("since < until").selectExpr(
        "*", f"{index_expr} AS snapshot"
    )
    with_as_of = exploded.selectExpr(f"{snapshots.date_sql('snapshot')} AS as_of", "*")
    return with_as_of.drop("since", "until", "snapshot")


def filter_to_windows(
    lines: DataFrame, windows: Sequence[DateWindow], snapshots: SnapshotDays
) -> DataFrame:
    """Filter lines to the windows' date ranges across all snapshots, with predicate pushdown."""
    date_ranges = {
        (w.first_day(snapshots.first), w.last_day(snapshots.last)) for w in windows
    }
    return lines.filter(
        reduce(or_, (day_between(lines, *bounds) for bounds in sorted(date_ranges)))
    )


class _DistinctCountSpec:
    """The deduplicated value expressions and filter conditions required by a set of measures."""

    def __init__(
        self, measures: Sequence[Measure], windows: Sequence[DateWindow]
    ) -> None:
        self.measures = list(dict.fromkeys([*measures, LINE_ITEMS]))
        self.windows = windows
        self.sums = [measure for measure in self.measures if isinstance(measure, Sum)]
        # Pre-aggregate sums over groups of lines that enter and exit all windows together.
        has_grace_period = any(window.grace is not None for window in windows)
        sum_grouping = CountDistinct(
            "sums", _PACKED_DAY_AND_ARRIVAL_SQL if has_grace_period else DAY
        )
        self._counted = [
            sum_grouping,
            *(m for m in measures if isinstance(m, CountDistinct)),
        ]
        self.values = list(dict.fromkeys(measure.value for measure in self._counted))
        self.conditions = list(
            dict.fromkeys(measure.where for measure in self._counted)
        )
        self.masks = [f"mask_{index}" for index in range(len(self.conditions))]

    def value_sql(self, value: str) -> str:
        """Return SQL that yields ``value`` on lines where any measure counts it, otherwise null."""
        predicates = dict.fromkeys(
            f"({m.where})" for m in self._counted if m.value == value
        )
        return f"IF({' OR '.join(predicates)}, BIGINT({value}), NULL)"

    def change_sql(self, measure: Measure, window: DateWindow | None = None) -> str:
        """Return SQL for a row's contribution to a measure, once its masks are +1, -1 or 0.

        Pass ``window`` if the row still has separate mask columns for each window.
        """
        masks = (
            [f"{mask}_{window.name}" for mask in self.masks] if window else self.masks
        )
        if isinstance(measure, Sum):
            return f"{measure.name} * {masks[0]}"
        delta_col = masks[self.conditions.index(measure.where)]
        return f"IF(kind = {self.values.index(measure.value)}, {delta_col}, 0L)"


def _group_by_value(
    lines: DataFrame,
    keys: Sequence[str],
    spec: _DistinctCountSpec,
    snapshots: SnapshotDays,
) -> DataFrame:
    """Return one row per key and counted value, with sums and a mask per condition and window."""
    filtered_lines = filter_to_windows(lines, spec.windows, snapshots).dropna(
        subset=list(keys)
    )
    lines_with_masks = filtered_lines.selectExpr(
        *keys,
        f"array({', '.join(map(spec.value_sql, spec.values))}) AS counted",
        *(
            f"{condition} AS sets_{mask}"
            for mask, condition in zip(spec.masks, spec.conditions)
        ),
        *(
            f"{snapshots.mask_sql(window)} AS in_{window.name}"
            for window in spec.windows
        ),
        *(f"{measure.value} AS {measure.name}" for measure in spec.sums),
    )
    mask_exprs = {
        f"{mask}_{window.name}": f"IF(sets_{mask}, in_{window.name}, 0L)"
        for mask in spec.masks
        for window in spec.windows
    }
    pack_exprs, unpack_exprs = _pack_masks_sql(mask_exprs, snapshots.count)
    sum_exprs = {
        measure.name: f"IF(kind = 0, {measure.name}, 0L)" for measure in spec.sums
    }
    return (
        lines_with_masks.selectExpr("*", "posexplode_outer(counted) AS (kind, value)")
        .filter("value IS NOT NULL")
        .select(*keys, "kind", "value", *named(**pack_exprs, **sum_exprs))
        .repartition(*keys, "kind", "value")
        .groupBy(*keys, "kind", "value")
        .agg(
            *named(
                **{c: f"bit_or({c})" for c in pack_exprs},
                **{c: f"sum({c})" for c in sum_exprs},
            )
        )
        .selectExpr(*keys, "kind", "value", *unpack_exprs, *sum_exprs)
    )


def _pack_masks_sql(
    mask_exprs: dict[str, str], bit_width: int
) -> tuple[dict[str, str], list[str]]:
    """Return SQL expressions to bit-pack the masks into a few bigints, and to unpack them.

    There are more groups than lines, so one bigint per mask would use most of a task's memory.
    """
    masks_per_word = 63 // bit_width
    word_parts = defaultdict(list)
    unpack_exprs = []
    for index, (name, mask) in enumerate(mask_exprs.items()):
        word, offset = (
            f"masks_{index // masks_per_word}",
            index % masks_per_word * bit_width,
        )
        word_parts[word].append(f"shiftleft({mask}, {offset})")
        unpack_exprs.append(
            f"shiftright({word}, {offset}) & {2**bit_width - 1}L AS {name}"
        )
    return {word: " | ".join(parts) for word, parts in word_parts.items()}, unpack_exprs


def _explode_windows(df: DataFrame, spec: _DistinctCountSpec) -> DataFrame:
    """Explode each value into one row per window containing it, with ``window_name`` and masks."""
    window_exprs = [
        [
            f"'{w.name}' AS window_name",
            *(f"{mask}_{w.name} AS {mask}" for mask in spec.masks),
        ]
        for w in spec.windows
    ]
    if len(window_exprs) == 1:
        return df.selectExpr("*", *window_exprs[0])
    structs = ", ".join(f"struct({', '.join(fields)})" for fields in window_exprs)
    return df.selectExpr("*", f"inline(array({structs}))").filter(
        f"{spec.masks[0]} != 0"
    )


def _compute_mask_deltas(
    df: DataFrame, masks: Sequence[str], snapshots: SnapshotDays
) -> DataFrame:
    """Convert masks to deltas (+1, -1 or 0), one row per snapshot ``since`` where a bit flips."""
    flips_expr = " | ".join(f"({mask} ^ shiftleft({mask}, 1))" for mask in masks)
    return (
        df.selectExpr("*", f"{flips_expr} AS flips")
        .selectExpr("*", f"explode(sequence(0, {snapshots.count - 1})) AS since")
        .filter("bit_get(flips, since) = 1")
        .selectExpr(
            *(column for column in df.columns if column not in masks),
            "since",
            *(
                f"bit_get({m}, since) - bit_get(shiftleft({m}, 1), since) AS {m}"
                for m in masks
            ),
        )
    )
