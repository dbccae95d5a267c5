"""Check job outputs against hand-calculated results for a synthetic eight-line-item dataset."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from math import log, sqrt

import pytest

from basketcast.features.derive import get_features
from basketcast.jobs import discover_jobs
from tests.samples import at, line, on, product, create_raw_tables, write_tables

TABLES = {
    "transaction_data": [
        line(100),
        line(120),
        line(160),
        line(
            190, sales_value=6, retail_disc=-1, coupon_disc=-2, coupon_match_disc=-0.5
        ),
        line(150, 2, product_id=3, sales_value=20),
        line(200, 2, product_id=2, sales_value=4, received_at=at(203)),
        line(200, 2, product_id=2, sales_value=4, received_at=at(204)),
        line(50, None, product_id=9, retail_disc=None),
    ],
    "product": [
        product(1, "SOUP", department="FOOD"),
        product(2, "ALE", department="DRINK"),
        product(3, "SOUP", department="FOOD"),
    ],
    "hh_demographic": [{"household_key": 1, "age_desc": " 28-37 "}],
    "campaign_desc": [{"campaign": 1, "start_day": 181, "end_day": 210}],
    "campaign_table": [{"household_key": key, "campaign": 1} for key in (1, 1, 2)],
    "coupon": [{"coupon_upc": 7, "product_id": 1, "campaign": 1}],
    "coupon_redempt": [
        {"household_key": key, "day": day, "coupon_upc": 7, "campaign": 1}
        for key, day in [(1, 190), (1, 190), (2, 170)]
    ],
    "causal_data": [
        {"product_id": 1, "store_id": 1, "week_no": 28, "display": "3", "mailer": "0"}
    ],
}

_BRIER = ((1 - 3 / 12) ** 2 + (1 / 12) ** 2) / 2
_PSI = (1 / 3 - 5 / 7) * log(7 / 15) + 2 * (1 / 3 - 1 / 7) * log(7 / 3)

# Job name -> (filter condition, expected leading column values of the matching rows).
EXPECTED = {
    "department_profile": ("true", [("FOOD", 2, 5), ("DRINK", 1, 2)]),
    "commodity_profile": ("true", [("SOUP", 2, 5), ("ALE", 1, 2)]),
    "campaign_features": ("true", [(1, 1, 1, 1, 20, 1, 19), (2, 1, 1, 1, 20, 1, 19)]),
    "coupon_features": ("true", [(1, "SOUP", 1, 1, 10), (2, "SOUP", 1, 1, 30)]),
    "promotion_features": (
        "commodity_desc = 'SOUP'",
        [(1, "SOUP", 3, 1, 0, 1, 6, 1 / 3), (2, "SOUP", 1, 0, 0, 0, 0, 0)],
    ),
    "purchase_cadence_features": (
        "commodity_desc = 'SOUP'",
        [
            (1, "SOUP", 4, 100, 10, 30, 30, 40, 1 / 3),
            (2, "SOUP", 1, 50, 50, *[None] * 4),
        ],
    ),
    "demographic_features": (
        "true",
        [
            (1, True, "28-37", *["unknown"] * 6, 26, 1, 26),
            (2, False, *["unknown"] * 7, 28, 1, 28),
        ],
    ),
    "features_by_product_level": (
        "household_key = 2",
        [
            (2, "commodity_desc", "ALE", 1, 1, 2, 8, 8 / 28),
            (2, "commodity_desc", "SOUP", 1, 1, 1, 20, 20 / 28),
            (2, "department", "DRINK", 1, 1, 2, 8, 8 / 28),
            (2, "department", "FOOD", 1, 1, 1, 20, 20 / 28),
        ],
    ),
    "long_history_features": (
        f"household_key = 1 AND as_of IN (DATE'{on(171)}', DATE'{on(200)}')",
        [
            (on(171), 1, on(50), 3, 3, 0, 3, 30, 30 / 122),
            (on(200), 1, on(79), 4, 4, 1, 4, 36, 36 / 122),
        ],
    ),
    "label_rates": (
        "true",
        [("ALE", 2, 0, 1, 0, 0.5, None, 0.5), ("SOUP", 2, 2, 1, 1, 0.5, 0.5, None)],
    ),
    "labels_by_horizon": ("true", [(1, "SOUP", on(110), 0, 1, 1, 1, 1, 10)]),
    "late_line_restatement": ("true", [(on(200), 2, 0, 2, 0, 1, 0, 8)]),
    "campaign_response": ("true", [(1, 2, 1, 0.5, 14, 10, 6, 10)]),
    "score_ranking_quality": (
        "true",
        [("SOUP", 2, 1, 1, _BRIER), (None, 2, 1, 1, _BRIER)],
    ),
    "score_lift_deciles": (
        "true",
        [(1, 1, 1, 3 / 12, 1, 2, 1), (6, 1, 0, 1 / 12, 0, 0, 1)],
    ),
    "transaction_quality_report": (
        "failed_rows > 0 AND total_rows = 8",
        [
            ("content_repeat", 1),
            ("late", 2),
            ("null_household_key", 1),
            ("null_money", 1),
        ],
    ),
    "orphan_keys": (
        "orphan_rows > 0",
        [("transaction_data", "product_id", "product", 8, 0, 1, 1)],
    ),
    "discount_reconciliation": (
        "list_mismatch_lines + coupon_mismatch_lines > 0",
        [(1, 8, 1, 0, 10, 0, 0, 1, 0), (1, 28, 1, 9.5, 9.5, 1.5, 2.5, 0, 1)],
    ),
    "feature_statistics": (
        "feature = 'amount_paid_cmd_30d'",
        [("amount_paid_cmd_30d", 2, 1, 0, 6, 8, 7, sqrt(2))],
    ),
    "feature_label_correlation": (
        "feature = 'amount_paid_cmd_30d'",
        [("amount_paid_cmd_30d", 2, 10, 20, -1)],
    ),
    "feature_drift": ("feature = 'line_items'", [("line_items", 2, 3, 3, _PSI)]),
    "stream_adjust_transactions": (
        "basket_id = 190",
        [(1, 190, 28, on(190), 1200, 1, 1, 9.5, 0, 2, 0.5, 1.5, 1, 6, 1, "SOUP")],
    ),
    "stream_drop_redeliveries": (
        "household_key = 2",
        [(2, 150, on(150), 3), (2, 200, on(200), 2)],
    ),
    "stream_daily_totals": (
        f"day >= DATE'{on(190)}'",
        [(1, on(190), 1, 1, 9.5, 1, 6, 0), (2, on(200), 2, 1, 8, 0, 8, 2)],
    ),
    "stream_window_features": (
        "true",
        [
            (1, "SOUP", on(200), 1, 1, 6, 2, 2, 16, 3, 3, 26),
            (2, "SOUP", on(200), None, None, None, 1, 1, 20, 1, 1, 20),
            (2, "ALE", on(200), 1, 2, 8, 1, 2, 8, 1, 2, 8),
        ],
    ),
    "stream_days_since_discount": (
        "true",
        [(1, on(190), 10, 29, 10, 10), (2, on(200), 29, 29, 29, 29)],
    ),
    "stream_commodity_profile": ("true", [("SOUP", 2, 2, 5), ("ALE", 1, 1, 2)]),
    "stream_redemption_match": (
        "true",
        [(1, on(190), 7, 1, 1, 2), (2, on(170), 7, 1, 0, 0)],
    ),
    "stream_checkout_offers": (
        "basket_id IN (120, 190, 200)",
        [
            (1, 120, on(120), on(90), None, None),
            (1, 190, on(190), on(180), "SOUP", 2 / 12),
            (2, 200, on(200), on(180), "SOUP", 1 / 12),
        ],
    ),
}

_ORDERED_JOBS = ("department_profile", "commodity_profile")


def round_row(row) -> tuple:
    return tuple(
        round(float(v), 9) if isinstance(v, (int, float, Decimal)) else v for v in row
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job, run concurrently as one small job leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), **TABLES)
    jobs = discover_jobs()
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_gives_the_rows_worked_out_by_hand
    ]

    def run_job(name: str) -> list:
        return (
            jobs[name](spark.newSession(), data_dir).filter(EXPECTED[name][0]).collect()
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_gives_the_rows_worked_out_by_hand(results, name):
    expected = [round_row(row) for row in EXPECTED[name][1]]
    actual = [round_row(row[: len(expected[0])]) for row in results[name].result()]
    if name not in _ORDERED_JOBS:
        actual, expected = sorted(actual, key=repr), sorted(expected, key=repr)
    assert actual == expected


def test_all_64_ratios(spark, tmp_path):
    lines = [
        line(200, basket_id=1, retail_disc=-1),
        line(
            200,
            basket_id=2,
            product_id=2,
            sales_value=20,
            retail_disc=-2,
            coupon_disc=-3,
        ),
        line(199, sales_value=30, retail_disc=-4, coupon_disc=-5, coupon_match_disc=-2),
        line(198, product_id=None, sales_value=40),
        line(198, product_id=3, sales_value=50),
        line(198, product_id=3, sales_value=60),
    ]
    # The input has 3 days, 4 baskets and 6 line items, 5 of them with a non-null product_id.
    expected = {
        "baskets_per_day": 4 / 3,
        "products_per_day": 5 / 3,
        "line_items_per_day": 6 / 3,
        "days_to_days_in_set": 3 / 30,
        "baskets_per_days_in_set": 4 / 30,
        "products_to_days_in_set": 5 / 30,
        "line_items_per_days_in_set": 6 / 30,
        "products_per_basket": 5 / 4,
        "line_items_per_basket": 6 / 4,
        "line_items_per_product": 6 / 5,
        "campaign_coupon_discount_to_amount_list": 3 / 227,
        "manuf_coupon_discount_to_amount_list": 5 / 227,
        "total_coupon_discount_to_amount_list": 6 / 227,
        "amount_paid_to_amount_list": 210 / 227,
    }
    amounts = {"amount_list": 227, "amount_paid": 210}
    for discount, amount, days, baskets, products in [
        ("instore_discount", 7, 2, 3, 2),
        ("campaign_coupon_discount", 3, 1, 1, 1),
        ("manuf_coupon_discount", 5, 1, 1, 1),
        ("total_coupon_discount", 6, 2, 2, 2),
    ]:
        amounts[discount] = amount
        expected[f"days_with_{discount}_per_days"] = days / 3
        expected[f"days_with_{discount}_per_days_in_set"] = days / 30
        expected[f"baskets_with_{discount}_per_baskets"] = baskets / 4
        expected[f"products_with_{discount}_per_product"] = products / 5
        expected[f"products_with_{discount}_per_line_item"] = products / 6
    for unit, count in dict(
        day=3, days_in_set=30, basket=4, product=5, line_item=6
    ).items():
        expected |= {
            f"{name}_per_{unit}": amount / count for name, amount in amounts.items()
        }

    features = get_features(
        create_raw_tables(spark, tmp_path, lines).lines, window="30d"
    ).first()
    assert len(expected) == 64
    assert {name: features[f"{name}_30d"] for name in expected} == pytest.approx(
        expected
    )
