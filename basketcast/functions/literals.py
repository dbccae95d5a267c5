"""Conversion of Python values to SQL strings, columns and small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def named(**expressions: str) -> list[Column]:
    """Return a column for each SQL expression, aliased to its keyword."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def string_at_index(values: Iterable[str], index_expr: str) -> Column:
    """Return the string at the zero-based index given by the SQL expression ``index_expr``."""
    return F.expr(f"get(array({', '.join(map(quoted, values))}), {index_expr})")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], **columns: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python worker."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
