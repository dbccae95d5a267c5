"""Tests for loading CSV files into tables and applying updates from delivered files."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from basketcast.definitions import render_definition
from basketcast.functions.days import convert_days
from basketcast.ingest.deliveries import load_delivered_transactions
from basketcast.ingest.households import apply_updates, get_or_create_households_table
from basketcast.ingest.tables import load_products, load_table, load_transactions
from basketcast.sources.csv_files import write_csv
from basketcast.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, run_sql
from tests.samples import on, product, create_raw_tables

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    'end\\"',
    " pad ",
    " ",
    "#1",
    "007",
    "null",
    "\t",
]
UNICODE_AND_LONG_STRINGS = ["é", "é", "\U0001f34e", "x" * 30_000]
MULTILINE_STRINGS = ["a\nb", "a\r\nb", "a\rb", "\n", 'a,"\n",b']


def test_transactions_round_trip_through_multiple_csv_files(odd, warehouse, tmp_path):
    lines_df = odd.read("transaction_data").drop("received_at")
    write_csv(lines_df.repartition(3), str(tmp_path / "lines"))
    for _ in range(2):
        loaded_df = load_transactions(warehouse, str(tmp_path / "lines"))
    assert_same_rows(loaded_df, convert_days(lines_df))


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_STRINGS + UNICODE_AND_LONG_STRINGS,
        EDGE_CASE_STRINGS + MULTILINE_STRINGS,
    ],
)
def test_product_strings_round_trip_through_csv(spark, warehouse, tmp_path, texts):
    rows = [
        product(n, t, curr_size_of_product=t) for n, t in enumerate([*texts, None, ""])
    ]
    products_df = create_raw_tables(spark, tmp_path, [], product=rows).products
    write_csv(products_df, str(tmp_path / "products"))
    loaded_df = load_products(warehouse, str(tmp_path / "products"))
    assert_same_rows(loaded_df, products_df.replace("", None))


def test_schema_columns_are_resolved_by_name(warehouse, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_bytes(b"Sales_Value,EXTRA,day\r\n1.50,x,2\r\n")
    row = load_transactions(warehouse, str(path)).first()
    assert (str(row.sales_value), row.day, row.basket_id) == ("1.50", on(2), None)


@pytest.mark.parametrize(
    "bad", ["abc,2,x", "1.505,2,x", '"1,50",2,x', "1,two,x", "1,2", "1,2,x,y"]
)
def test_malformed_row_fails_load_and_preserves_existing_table(
    warehouse, tmp_path, bad
):
    # The `bad` rows are deliberately malformed.
    for name, text in [("good", " -1.500,2,x"), ("bad", bad)]:
        (tmp_path / f"{name}.csv").write_text(f"SALES_VALUE,DAY,EXTRA\n{text}\n")
    load_transactions(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="sales_value is not a decimal|MALFORMED"):
        load_transactions(warehouse, str(tmp_path / "bad.csv"))
    assert warehouse.read("transactions").first().sales_value == -1.5


def test_load_table_infers_schema_and_uses_configured_epoch(spark, warehouse, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text("Posting_DAY,day_no,price,code\n2,2,1.5,51000000000\n,3,2,1\n")
    custom_epoch_warehouse = Warehouse(
        spark, replace(warehouse.settings, epoch=date(1995, 1, 1))
    )
    loaded_df = load_table(custom_epoch_warehouse, "other", str(path))
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "date",
        "int",
        "double",
        "bigint",
    ]
    assert [row.posting_day for row in loaded_df.collect()] == [date(1995, 1, 2), None]


def test_invalid_rows_are_quarantined_once_with_raw_text(spark, odd_dir, warehouse):
    for _ in range(2):
        load_delivered_transactions(spark, odd_dir, warehouse)
    quarantined = (
        warehouse.read("quarantined_transactions").filter("file_id = 1").collect()
    )
    by_line_no = {row.line_no: (row.line, row.status) for row in quarantined}
    assert len(quarantined) == len(by_line_no) == 10
    assert by_line_no[5] == ("3,0,1,1,1,1", "bad_value")
    assert by_line_no[12] == ("7,5", "field_count")
    assert warehouse.read("delivered_transactions").filter("file_id = 1").count() == 4


def test_household_upserts_are_order_independent_and_idempotent(odd, warehouse):
    table = get_or_create_households_table(warehouse, odd.read("hh_demographic"))
    files_df = odd.read("csv_files")
    for predicate in ("file_id IN (8, 10)", "file_id = 9", "true"):
        apply_updates(table, files_df.filter(predicate))
    expected = run_sql(odd.folder, render_definition("upsert_household_updates"))
    assert_same_rows(table.read().select(*expected.column_names), expected)
