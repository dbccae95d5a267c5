"""Tests for feature semantics, using hand-written transaction lines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketcast.features import metrics
from basketcast.features.coverage import coverage
from basketcast.features.derive import get_features
from basketcast.features.metrics import COMMODITY_LEVEL, build_feature_set
from basketcast.features.single_window import build_long_features
from basketcast.operators.adjust import adjust_lines
from basketcast.operators.pairs import PAIR_KEYS, with_commodity
from basketcast.operators.windows import WINDOWS, DateWindow
from tests.compare import assert_same_rows
from tests.samples import line, on, create_raw_tables

MAX_DAY = 711

# Transaction lines by test case. Each case is assigned its own household.
CASES = {
    "window edge": [line(MAX_DAY), line(MAX_DAY - 29), line(MAX_DAY - 30)],
    "same product twice": [
        line(MAX_DAY, retail_disc=-1),
        line(MAX_DAY, retail_disc=-2),
    ],
    "null product": [line(MAX_DAY, product_id=None)],
    "old discount only": [line(366, retail_disc=-1)],
    "old discount and plain line": [line(366, retail_disc=-1), line(300)],
    "one null discount": [line(MAX_DAY, coupon_disc=-2, coupon_match_disc=None)],
    "two kinds of coupon": [
        line(MAX_DAY, coupon_disc=-2),
        line(MAX_DAY, coupon_disc=-3, coupon_match_disc=-1),
    ],
    "null day": [line(None)],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    lines = [
        row | {"household_key": n}
        for n, rows in enumerate(CASES.values())
        for row in rows
    ]
    return create_raw_tables(
        spark, tmp_path_factory.mktemp("cases"), [*lines, line(MAX_DAY, None)]
    )


@pytest.fixture(scope="module")
def last_30_days(raw):
    rows = {
        row.household_key: row
        for row in get_features(raw.lines, window="30d").collect()
    }
    return {
        "null household": rows[None],
        **{case: rows[n] for n, case in enumerate(CASES)},
    }


@pytest.mark.parametrize(
    ("case", "expected"),
    [
        ("window edge", {"days": 2, "amount_paid": 20, "days_to_days_in_set": 2 / 30}),
        (
            "window edge",
            {"days_with_instore_discount": 0, "days_since_instore_discount": 29},
        ),
        ("window edge", {"line_items_with_instore_discount": None}),
        ("same product twice", {"products": 2, "products_with_instore_discount": 1}),
        (
            "same product twice",
            {"amount_list": 23, "amount_paid_to_amount_list": 20 / 23},
        ),
        (
            "null product",
            {"products": 0, "line_items": 1, "amount_paid_per_product": None},
        ),
        ("old discount only", {"days": None, "days_since_instore_discount": 345}),
        (
            "old discount and plain line",
            {"days": None, "days_since_instore_discount": 29},
        ),
        (
            "one null discount",
            {"amount_list": 0, "amount_paid": 10, "total_coupon_discount": 0},
        ),
        (
            "one null discount",
            {"campaign_coupon_discount": 2, "amount_paid_to_amount_list": None},
        ),
        (
            "two kinds of coupon",
            {"campaign_coupon_discount": 2, "manuf_coupon_discount": 3},
        ),
        ("two kinds of coupon", {"total_coupon_discount": 4, "amount_list": 26}),
        ("null day", {"line_items": None, "days_since_instore_discount": None}),
        ("null household", dict.fromkeys(metrics.METRICS)),
    ],
)
def test_metric_values(last_30_days, case, expected):
    assert {
        metric: last_30_days[case][f"{metric}_30d"] for metric in expected
    } == expected


def test_defines_94_metrics_and_752_distinct_features():
    assert (len(metrics.TOTALS), len(metrics.RATIOS), len(metrics.DAYS_SINCE)) == (
        26,
        64,
        4,
    )
    assert len(set(metrics.get_feature_names(metrics.ALL_FEATURES))) == 752


def test_window_bounds():
    assert {name: window.bounds(on(MAX_DAY)) for name, window in WINDOWS.items()} == {
        "30d": (date(2019, 11, 13), date(2019, 12, 12)),
        "60d": (date(2019, 10, 14), date(2019, 12, 12)),
        "90d": (date(2019, 9, 14), date(2019, 12, 12)),
        "1yr": (date(2018, 12, 13), date(2019, 1, 11)),
    }


@pytest.mark.parametrize("window", ["7d", "", None])
def test_unknown_window_raises_before_reading_input(window):
    with pytest.raises(ValueError, match="unknown window"):
        get_features(None, window=window)
    with pytest.raises(ValueError, match="unknown window"):
        coverage(None, [window])


def test_features_are_doubles_named_by_level_and_window(raw):
    lines_df = with_commodity(raw.lines, raw.products)
    default_df = get_features(lines_df, True, "60d", as_of=on(MAX_DAY))
    assert default_df.dtypes[2:] == [
        (f"{metric}_cmd_60d", "double") for metric in metrics.METRICS
    ]
    legacy_df = get_features(
        lines_df, True, "60d", as_of=on(MAX_DAY), legacy_names=True
    )
    assert set(legacy_df.columns) - set(default_df.columns) == {
        "products_per_day_60d_cmd_60d"
    }


def test_anchor_determines_output_rows_for_empty_input(raw):
    rows = get_features(
        raw.lines.filter("false"), window="1yr", anchor=raw.lines
    ).collect()
    assert len(rows) == len(CASES) + 1
    assert {value for row in rows for value in row[1:]} == {None}


def test_custom_window(raw):
    window = DateWindow("week", 7, lag=25)
    features = (
        get_features(raw.lines, window=window).filter("household_key = 0").first()
    )
    assert (features.days_week, features.amount_paid_per_days_in_set_week) == (
        2,
        20 / 7,
    )


def test_wide_and_long_formats_match(odd):
    lines_df = with_commodity(odd.lines, odd.products)
    wide_df = get_features(lines_df, True, "90d", as_of=odd.latest_day)
    long_df = build_long_features(lines_df, COMMODITY_LEVEL, "90d", odd.latest_day)
    assert_same_rows(wide_df.unpivot(PAIR_KEYS, None, "feature", "value"), long_df)


def test_list_price_equals_amount_paid_plus_discounts(odd):
    adjusted_df = adjust_lines(odd.dated("transaction_data").dropna())
    total_discount_sql = (
        "instore_discount + campaign_coupon_discount + manuf_coupon_discount"
        " + manuf_coupon_match_discount"
    )
    assert adjusted_df.filter(
        f"amount_list - amount_paid != {total_discount_sql}"
    ).isEmpty()
    assert adjusted_df.filter(
        "campaign_coupon_discount != 0 AND manuf_coupon_discount != 0"
    ).isEmpty()


def test_double_amounts_with_uppercase_column_names_stay_exact(spark, tmp_path):
    raw = create_raw_tables(
        spark, tmp_path, [line(1, sales_value=0.1, retail_disc=-0.2)]
    )
    transactions_df = raw.dated("transaction_data")
    uppercase_columns = [
        F.col(name).cast("double" if "decimal" in dtype else dtype).alias(name.upper())
        for name, dtype in transactions_df.dtypes
    ]
    adjusted_row = adjust_lines(transactions_df.select(uppercase_columns)).first()
    assert (adjusted_row.household_key, adjusted_row.amount_list) == (
        1,
        Decimal("0.30"),
    )
