"""Definitions of the 94 metrics: 26 totals, 64 derived ratios and 4 days-since metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from basketcast.functions.money import cents_sql
from basketcast.operators.pairs import HOUSEHOLD_KEYS, PAIR_KEYS
from basketcast.operators.window_totals import (
    DAY,
    LINE_ITEMS,
    CountDistinct,
    Measure,
    Sum,
)
from basketcast.operators.windows import WINDOWS, DateWindow, resolve_window

# Columns of the adjusted lines. Metric names are built from these.
COUPON_DISCOUNTS = (
    "campaign_coupon_discount",
    "manuf_coupon_discount",
    "total_coupon_discount",
)
DISCOUNTS = ("instore_discount", *COUPON_DISCOUNTS)
AMOUNTS = ("amount_list", *DISCOUNTS, "amount_paid")

# SQL predicates that test whether a line has each discount.
DISCOUNT_CONDITIONS = {discount: f"{discount} > 0" for discount in DISCOUNTS}

# Placeholder for the window length in days, used as a ratio denominator.
WINDOW_LENGTH = "days_in_set"


def get_discount_metric_names(base_metric: str) -> list[str]:
    return [f"{base_metric}_with_{discount}" for discount in DISCOUNTS]


def _build_total_measures() -> dict[str, Measure]:
    measures: list[Measure] = [
        CountDistinct("days", DAY),
        CountDistinct("baskets", "basket_id"),
        # Counts non-null product IDs. Only the products_with_* metrics count distinct products.
        Sum("products", "IF(product_id IS NULL, 0, 1)"),
        LINE_ITEMS,
        *(Sum(amount, cents_sql(amount)) for amount in AMOUNTS),
    ]
    for base_metric, expr in (
        ("days", DAY),
        ("baskets", "basket_id"),
        ("products", "product_id"),
    ):
        for name, condition in zip(
            get_discount_metric_names(base_metric), DISCOUNT_CONDITIONS.values()
        ):
            measures.append(CountDistinct(name, expr, condition))
    for name, condition in zip(
        get_discount_metric_names("line_items"), DISCOUNT_CONDITIONS.values()
    ):
        measures.append(Sum(name, f"IF({condition}, 1, 0)"))
    return {measure.name: measure for measure in measures}


TOTALS = _build_total_measures()


def get_total_measures(*names: str) -> list[Measure]:
    return [TOTALS[name] for name in names]


def total_sql(name: str, suffix: str = "") -> str:
    """Return SQL that converts the integer total in column ``name + suffix`` to its metric value.

    Cents are converted to currency units, and a discounted line count of 0 becomes null.
    """
    column = name + suffix
    if name in AMOUNTS:
        return f"DOUBLE({column}) / 100"
    if name in get_discount_metric_names("line_items"):
        return f"IF({column} > 0, DOUBLE({column}), NULL)"
    return f"DOUBLE({column})"


# Ratio definitions, as (denominator, name suffix, numerators).
_RATIO_GROUPS = (
    ("days", "per_day", ("baskets", "products", "line_items", *AMOUNTS)),
    ("days", "per_days", get_discount_metric_names("days")),
    (WINDOW_LENGTH, "to_days_in_set", ("days", "products")),
    (WINDOW_LENGTH, "per_days_in_set", ("baskets", "line_items", *AMOUNTS)),
    (WINDOW_LENGTH, "per_days_in_set", get_discount_metric_names("days")),
    ("baskets", "per_basket", ("products", "line_items", *AMOUNTS)),
    ("baskets", "per_baskets", get_discount_metric_names("baskets")),
    (
        "products",
        "per_product",
        ("line_items", *AMOUNTS, *get_discount_metric_names("products")),
    ),
    ("line_items", "per_line_item", (*AMOUNTS, *get_discount_metric_names("products"))),
    ("amount_list", "to_amount_list", (*COUPON_DISCOUNTS, "amount_paid")),
)

RATIOS = {
    f"{numerator}_{suffix}": (numerator, denominator)
    for denominator, suffix, numerators in _RATIO_GROUPS
    for numerator in numerators
}

DAYS_SINCE = {f"days_since_{discount}": discount for discount in DISCOUNTS}

METRICS = (*TOTALS, *RATIOS, *DAYS_SINCE)


@dataclass(frozen=True)
class AggregationLevel:
    """Grouping keys and the suffix that identifies them in feature names."""

    keys: tuple[str, ...]
    suffix: str


HOUSEHOLD_LEVEL = AggregationLevel(tuple(HOUSEHOLD_KEYS), "")
COMMODITY_LEVEL = AggregationLevel(tuple(PAIR_KEYS), "_cmd")


@dataclass(frozen=True)
class Feature:
    """One metric at one aggregation level over one window, such as ``amount_paid_cmd_30d``."""

    metric: str
    level: AggregationLevel
    window: DateWindow

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"unknown metric {self.metric!r}")

    @property
    def name(self) -> str:
        return f"{self.metric}{self.level.suffix}_{self.window.name}"

    @property
    def totals(self) -> list[str]:
        """The names of the totals that the metric is derived from."""
        operands = RATIOS.get(self.metric, (self.metric,))
        return [operand for operand in operands if operand in TOTALS]


def build_feature_set(
    level: AggregationLevel,
    windows: Iterable[str | DateWindow] = tuple(WINDOWS),
    metrics: Sequence[str] = METRICS,
) -> list[Feature]:
    resolved_windows = [resolve_window(window) for window in windows]
    return [
        Feature(metric, level, window)
        for window in resolved_windows
        for metric in metrics
    ]


HOUSEHOLD_FEATURES = build_feature_set(HOUSEHOLD_LEVEL)
COMMODITY_FEATURES = build_feature_set(COMMODITY_LEVEL)
ALL_FEATURES = HOUSEHOLD_FEATURES + COMMODITY_FEATURES


def get_feature_names(features: Iterable[Feature]) -> list[str]:
    return [feature.name for feature in features]
