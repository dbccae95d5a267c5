"""Adjust purchase lines by reconstructing list prices and splitting discounts by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from basketcast.functions.money import LINE_AMOUNT_TYPE

# Pass-through columns, cast to fixed types regardless of CSV schema inference.
_CONTEXT_SCHEMA = {
    "household_key": "bigint",
    "basket_id": "bigint",
    "week_no": "int",
    "day": "date",
    "trans_time": "int",
    "store_id": "bigint",
    "product_id": "bigint",
}

# Amounts loaded as doubles are cast to decimal first. A sum of four still fits in 64 bits.
_POS_AMOUNT_TYPE = "decimal(15,2)"


def adjust_lines(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one adjusted row per purchase line, including the columns named in ``keep``.

    Point-of-sale systems report discounts as negative amounts; the output makes them positive.
    Store-matched coupons are manufacturer coupons, and all others are campaign coupons. An amount
    defaults to 0 if its formula evaluates to null, so a missing discount zeroes ``amount_list``
    but not ``amount_paid``.
    """
    decimal_cols = {
        name.lower()
        for name, dtype in transactions.dtypes
        if dtype.startswith("decimal")
    }
    paid, instore, coupon, match = (
        name if name in decimal_cols else f"CAST({name} AS {_POS_AMOUNT_TYPE})"
        for name in ("sales_value", "retail_disc", "coupon_disc", "coupon_match_disc")
    )
    amount_exprs = {
        "amount_list": f"{paid} - ({instore} + {coupon} + {match})",
        "campaign_coupon_discount": f"IF({match} != 0, NULL, -{coupon})",
        "manuf_coupon_discount": f"IF({match} != 0, -{coupon}, NULL)",
        "manuf_coupon_match_discount": f"-{match}",
        # The coupon discount net of the store's match, not their sum; it can be negative.
        "total_coupon_discount": f"{match} - {coupon}",
        "instore_discount": f"-{instore}",
        "amount_paid": paid,
    }
    zero = f"CAST(0 AS {LINE_AMOUNT_TYPE})"
    return transactions.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in _CONTEXT_SCHEMA.items()
        ),
        *(
            f"coalesce(CAST({sql} AS {LINE_AMOUNT_TYPE}), {zero}) AS {name}"
            for name, sql in amount_exprs.items()
        ),
        "INT(quantity) AS units",
        *keep,
    )
