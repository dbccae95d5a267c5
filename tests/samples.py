"""Synthetic raw tables for the tests, including deliberately malformed rows and files."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import HOUSEHOLD_ATTRIBUTES, RAW_TABLE_SCHEMAS
from basketcast.sources.warehouse import Warehouse

LAST_DAY = 500

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Names that differ only in case, whitespace or Unicode normalization, names that are unsafe as
# directory names, and two that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_COMMODITIES = [
    "SOUP",
    "soup",
    "SOUP ",
    "",
    " ",
    "PURÉE",
    "PURÉE",
    'NUTS, "RAW"/a=b\\',
    "Ａ",
    "\U0001f34e",
    "LONG" * 100,
    None,
]


def on(day: int) -> date:
    """Convert a day number to a date."""
    return date(2017, 12, 31) + timedelta(day)


def at(day: int, hours: float = 12) -> datetime:
    return datetime(2017, 12, 31, tzinfo=UTC) + timedelta(day, hours=hours)


def line(day: int | None, household_key: int | None = 1, **overrides) -> dict:
    """Build a transaction line, by default for product 1, undiscounted and received that day."""
    defaults = {
        "household_key": household_key,
        "basket_id": day,
        "day": day,
        "product_id": 1,
        "quantity": 1,
        "sales_value": 10,
        "store_id": 1,
        "retail_disc": 0,
        "trans_time": 1200,
        "week_no": day and (day + 6) // 7,
        "coupon_disc": 0,
        "coupon_match_disc": 0,
        "received_at": at(day or 1),
    }
    return defaults | overrides


def product(product_id: int, commodity_desc: str | None, **overrides) -> dict:
    return {"product_id": product_id, "commodity_desc": commodity_desc, **overrides}


def add_file(folder: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a raw table. Columns missing from a row are written as null."""
    columns = {}
    for column, dtype in RAW_TABLE_SCHEMAS[table_name].items():
        values = [row.get(column) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    table_folder = Path(folder) / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_folder.iterdir()))
    pq.write_table(pa.table(columns), table_folder / f"part-{part_number}.parquet")


def write_tables(folder: str | Path, **tables: list[dict]) -> str:
    """Write all raw tables and return their folder. Omitted tables are written empty."""
    for table_name in RAW_TABLE_SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def create_raw_tables(
    spark: SparkSession, folder: Path, lines: list[dict], **tables
) -> RawTables:
    """Create raw tables from the given lines. Products default to SOUP, TEA and a null commodity."""
    tables.setdefault(
        "product", [product(1, "SOUP"), product(2, "TEA"), product(3, None)]
    )
    return RawTables(spark, write_tables(folder, transaction_data=lines, **tables))


def reopen_in_new_session(warehouse: Warehouse) -> Warehouse:
    """Simulate reopening the warehouse without a metastore: keep files, drop catalog entries."""
    warehouse.spark.sql(f"DROP DATABASE {warehouse.settings.database} CASCADE")
    return Warehouse(warehouse.spark, warehouse.settings)


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast or partition coalescing, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all raw tables. Household 1 has over a third of the lines; all columns have nulls."""
    rng = random.Random(seed)

    def add_nulls_and_duplicates(
        rows: list[dict], required: tuple[str, ...] = ()
    ) -> list[dict]:
        rows_with_nulls = [
            {
                name: v
                for name, v in row.items()
                if name in required or rng.random() > 0.04
            }
            for row in rows
        ]
        null_row = {name: rows[0][name] for name in required}
        return [
            *rows_with_nulls,
            *rng.sample(rows_with_nulls, len(rows_with_nulls) // 10),
            null_row,
        ]

    lines = add_nulls_and_duplicates(_make_lines(rng), required=("received_at",))
    lines += [row | {"received_at": at(LAST_DAY + 3)} for row in rng.sample(lines, 40)]
    lines += [
        # The only line on the latest day has a null household and a null product.
        line(LAST_DAY, None, product_id=None),
        line(None, 30),
        line(3, 31, retail_disc=-1, coupon_disc=-1),
        line(LAST_DAY - 5, 32, sales_value=4),
        line(LAST_DAY - 4, 32, sales_value=-4),
    ]
    coupons = [
        {
            "coupon_upc": upc,
            "product_id": rng.randint(1, 32),
            "campaign": rng.randint(1, 9),
        }
        for upc in range(100, 106)
        for _ in range(40)
    ]
    redemptions = [
        {**row, "coupon_upc": rng.randint(100, 106), "campaign": rng.randint(1, 9)}
        for row in rng.sample(lines, 300)
    ]
    enrolments = [
        {
            "household_key": rng.randint(1, 16),
            "campaign": rng.randint(1, 9),
            "description": "A",
        }
        for _ in range(70)
    ]
    promotions = [
        {
            **row,
            "display": rng.choice(["0", "0", "7", " 0"]),
            "mailer": rng.choice("00A"),
        }
        for row in rng.choices(lines, k=500)
    ]
    return {
        "transaction_data": lines,
        "product": _make_products(rng),
        "hh_demographic": _make_households(rng),
        "campaign_desc": _make_campaigns(),
        "campaign_table": add_nulls_and_duplicates(enrolments),
        "coupon": add_nulls_and_duplicates(coupons, required=("coupon_upc",)),
        "coupon_redempt": add_nulls_and_duplicates(redemptions),
        "causal_data": add_nulls_and_duplicates(promotions),
        "csv_files": _make_deliveries(),
    }


def _make_lines(rng: random.Random) -> list[dict]:
    # Concentrate most days around the window boundaries.
    days_ago_ranges = [
        range(1, LAST_DAY),
        range(1, 35),
        range(25, 125),
        range(330, 400),
    ]
    lines = []
    for basket in range(450):
        day = LAST_DAY - rng.choice(rng.choice(days_ago_ranges))
        household = 1 if rng.random() < 0.35 else rng.randint(2, 14)
        for _ in range(rng.randint(1, 5)):
            use_random_basket = rng.random() < 0.06
            delay_days = rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 40, -1])
            overrides = {
                "basket_id": 2**40
                + (rng.randrange(450) if use_random_basket else basket),
                "product_id": rng.choice([1, rng.randint(1, 32), rng.randint(1, 32)]),
                "quantity": rng.choice([1, 2, 0, -1, 9000]),
                "sales_value": rng.choice(
                    [0, -2.5, 0.07, 1.1, rng.randint(1, 9999) / 100]
                ),
                "store_id": rng.randint(1, 2),
                "retail_disc": rng.choice([0, 0, -0.29, -1.15, 0.1]),
                "coupon_disc": rng.choice([0, 0, 0, -0.5, -2, 0.3]),
                "coupon_match_disc": rng.choice([0, 0, 0, -0.5, -0.75]),
                "received_at": at(day + delay_days, rng.choice([0, 11.5, 23.999])),
            }
            lines.append(line(day, household, **overrides))
    return lines


def _make_products(rng: random.Random) -> list[dict]:
    sold_products = [
        product(
            product_id,
            EDGE_CASE_COMMODITIES[(product_id - 1) % len(EDGE_CASE_COMMODITIES)],
            manufacturer=rng.choice([7, 2**40, None]),
            department=rng.choice(["FOOD", "food ", "SOUP", None]),
            brand=rng.choice(["Own", "Branded"]),
            sub_commodity_desc=rng.choice(["7", "tins", "x" * 3000, None]),
        )
        for product_id in range(1, 31)
    ]
    return [*sold_products, product(99, "NEVER SOLD")]


def _make_households(rng: random.Random) -> list[dict]:
    values = ["28-37", " 28-37 ", "Unknown", "40,000-64,999", "É", " ", "", None]
    return [
        {
            "household_key": key,
            **{name: rng.choice(values) for name in HOUSEHOLD_ATTRIBUTES},
        }
        for key in [*range(2, 11), 77]
    ]


def _make_campaigns() -> list[dict]:
    periods = [
        (100, 160),
        (400, 411),
        (405, 470),
        (480, 501),
        (530, 560),
        (450, None),
        (470, 460),
    ]
    return [
        {
            "campaign": campaign,
            "description": "Mailing",
            "start_day": start,
            "end_day": end,
        }
        for campaign, (start, end) in [
            *enumerate(periods, 1),
            (8, (499, 540)),
            (50, (1, 9)),
        ]
    ]


def _make_deliveries() -> list[dict]:
    transactions_csv = (
        "HOUSEHOLD_KEY,Day,sales_value,QUANTITY,Weekday,day_no\r\n"
        "1,5,1.50,2,Monday,3\r\n"
        "\r\n"
        '" 2 ", 007 ,"-0.5",,"a,""b""",4\n'
        "3,0,1,1,1,1\n"
        "3,100000,1,1,1,1\n"
        "4,5,1.505,1,1,1\n"
        "4,5,123456789,1,1,1\n"
        "5,5,1,2147483648,1,1\n"
        "9223372036854775808,5,1,1,1,1\n"
        "+6,5,1e3,٣,-1,1\n"
        "7,5\n"
        "8,5,1,1,1,1,1\n"
        ",,,,,\n"
        " \n"
        "1,5,1.50,2,Monday,3"
    )
    header = "Household_Key,income_desc,AGE_DESC\n"
    files = [
        ("transaction_data", "a.csv", 3, transactions_csv),
        ("transaction_data", "a.csv", 1, transactions_csv),
        ("transaction_data", "a.csv", 2, "basket_id\n12\n"),
        ("transaction_data", "empty.csv", 2, ""),
        ("transaction_data", "header.csv", 2, "day,only_here\n"),
        (
            "coupon_redempt",
            "a.csv",
            2,
            "day,posting_day,coupon_upc\n9,2018-01-01,51000000000\n",
        ),
        ("Other feed", "a.csv", 2, "x\n1.5\n1,2\n"),
        (
            "hh_demographic",
            "h.csv",
            5,
            header + '2,"1,000", late \n3,a,first\n003,,last\n90,n,n\n',
        ),
        (
            "hh_demographic",
            "h.csv",
            4,
            header + "2,x,early\n 4,x,x\n5,x\n-6,x,x\n7,y,y\n90,o,o\n",
        ),
        ("hh_demographic", "i.csv", 4, "household_key\n7\n" + "9" * 19),
    ]
    return [
        {
            "file_id": n,
            "feed": feed,
            "file_name": name,
            "received_at": at(day),
            "file_text": text,
        }
        for n, (feed, name, day, text) in enumerate(files, 1)
    ]
