"""Schema definitions for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

_MONEY_TYPE = "decimal(10,2)"

PURCHASE_LINE_SCHEMA = {
    "household_key": "bigint",
    "basket_id": "bigint",
    "day": "int",
    "product_id": "bigint",
    "quantity": "int",
    "sales_value": _MONEY_TYPE,
    "store_id": "bigint",
    "retail_disc": _MONEY_TYPE,
    "trans_time": "int",
    "week_no": "int",
    "coupon_disc": _MONEY_TYPE,
    "coupon_match_disc": _MONEY_TYPE,
}

HOUSEHOLD_ATTRIBUTES = (
    "age_desc",
    "marital_status_code",
    "income_desc",
    "homeowner_desc",
    "hh_comp_desc",
    "household_size_desc",
    "kid_category_desc",
)

RAW_TABLE_SCHEMAS = {
    "transaction_data": {**PURCHASE_LINE_SCHEMA, "received_at": "timestamp"},
    "product": {
        "product_id": "bigint",
        "manufacturer": "bigint",
        "department": "string",
        "brand": "string",
        "commodity_desc": "string",
        "sub_commodity_desc": "string",
        "curr_size_of_product": "string",
    },
    "hh_demographic": {
        "household_key": "bigint",
        **dict.fromkeys(HOUSEHOLD_ATTRIBUTES, "string"),
    },
    "coupon": {"coupon_upc": "bigint", "product_id": "bigint", "campaign": "bigint"},
    "campaign_desc": {
        "campaign": "bigint",
        "description": "string",
        "start_day": "int",
        "end_day": "int",
    },
    "coupon_redempt": {
        "household_key": "bigint",
        "day": "int",
        "coupon_upc": "bigint",
        "campaign": "bigint",
    },
    "campaign_table": {
        "household_key": "bigint",
        "campaign": "bigint",
        "description": "string",
    },
    "causal_data": {
        "product_id": "bigint",
        "store_id": "bigint",
        "week_no": "int",
        "display": "string",
        "mailer": "string",
    },
    "csv_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "received_at": "timestamp",
        "file_text": "string",
    },
}

# Maps each source file to its target database table.
FILE_TO_TABLE = {
    "transaction_data": "transactions",
    "product": "products",
    "hh_demographic": "households",
    "coupon": "coupons",
    "campaign_desc": "campaigns",
    "coupon_redempt": "coupon_redemptions",
    "campaign_table": "campaigns_households",
    "causal_data": "causal_data",
}

# Expected schema of the files delivered by each feed.
FEED_SCHEMAS = {
    "transaction_data": PURCHASE_LINE_SCHEMA,
    "hh_demographic": RAW_TABLE_SCHEMAS["hh_demographic"],
    "coupon_redempt": RAW_TABLE_SCHEMAS["coupon_redempt"],
}


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    source_exprs = {
        name: f"`{name}`" if name in df.columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(f"CAST({source_exprs[c]} AS {schema[c]}) AS `{c}`" for c in schema)
    )
