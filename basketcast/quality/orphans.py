"""Referential integrity checks that report the rows that inner joins would silently drop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.literals import named
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import FILE_TO_TABLE


class ForeignKey(NamedTuple):
    """A bigint column in a child table that references the parent's column of the same name."""

    child_table: str
    key_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("transaction_data", "product_id", "product"),
    ForeignKey("coupon", "product_id", "product"),
    ForeignKey("causal_data", "product_id", "product"),
    ForeignKey("campaign_table", "campaign", "campaign_desc"),
    ForeignKey("coupon", "campaign", "campaign_desc"),
    ForeignKey("coupon_redempt", "campaign", "campaign_desc"),
    ForeignKey("coupon_redempt", "coupon_upc", "coupon"),
    ForeignKey("hh_demographic", "household_key", "transaction_data"),
    ForeignKey("campaign_table", "household_key", "transaction_data"),
    ForeignKey("coupon_redempt", "household_key", "transaction_data"),
)


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return the child table's row, null key and orphan counts for each foreign key.

    Avoids joins by scanning each table once and counting all keys in a single aggregation.
    A key is an orphan if its count in the parent table is 0.
    """
    columns_by_table: dict[str, set[str]] = {}
    for child, column, parent in foreign_keys:
        columns_by_table.setdefault(child, set()).add(column)
        columns_by_table.setdefault(parent, set()).add(column)
    keys_df = reduce(
        DataFrame.unionByName,
        (_keys(tables[t], t, sorted(columns_by_table[t])) for t in columns_by_table),
    )
    key_counts_df = keys_df.groupBy("key_column", "key").agg(
        *named(
            **{
                f"in_{table}": f"count_if(source = '{table}')"
                for table in columns_by_table
            }
        )
    )
    reports = F.array(*(F.struct(*named(**_report_sql(fk))) for fk in foreign_keys))
    return key_counts_df.agg(reports.alias("reports")).select(F.inline("reports"))


def _keys(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "key_column", "key").withColumn(
        "source", F.lit(table_name)
    )


def _report_sql(fk: ForeignKey) -> dict[str, str]:
    child_count = f"IF(key_column = '{fk.key_column}', in_{fk.child_table}, 0)"
    is_orphan = f"key IS NOT NULL AND in_{fk.parent_table} = 0"
    return {
        **{field: f"'{name}'" for field, name in fk._asdict().items()},
        "row_count": f"coalesce(sum({child_count}), 0)",
        "null_rows": f"coalesce(sum(IF(key IS NULL, {child_count}, 0)), 0)",
        "orphan_rows": f"coalesce(sum(IF({is_orphan}, {child_count}, 0)), 0)",
        "orphan_values": f"count_if({is_orphan} AND {child_count} > 0)",
    }


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphan keys for the ten foreign keys across the eight tables."""
    raw = RawTables(spark, data_dir)
    return check_foreign_keys({name: raw.read(name) for name in FILE_TO_TABLE})
