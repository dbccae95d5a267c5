"""Read and write CSV files with headers, preserving field text exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.literals import to_ddl
from basketcast.sources.schemas import conform_to_schema

# RFC 4180: quotes are escaped by doubling; backslashes and surrounding whitespace are literal.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Column pruning is disabled because it hides rows with the wrong number of fields.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    free_text: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, lowercasing column names.

    A row with the wrong number of fields, or a value that its column type cannot represent
    exactly, fails the job with an error that shows the offending input.

    Args:
        path: Input file or directory. Mismatched headers fail the job.
        schema: Column names and types, matched to the header regardless of its case and order.
            Missing columns are null. By default all columns are read and their types are
            inferred, which takes an extra scan.
        free_text: Whether fields may contain line breaks. False skips the scan that detects them.
    """
    is_multiline = free_text and _has_multiline_fields(spark, path)
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=is_multiline
    )
    if schema is None:
        df = reader.options(inferSchema=True, preferDate=False).csv(path)
        return df.toDF(*(name.lower() for name in df.columns))

    header = [name.lower() for name in reader.csv(path).columns]
    # Read decimals as strings first, because Spark's reader rounds values that exceed the scale.
    decimal_columns = [
        name for name in header if schema.get(name, "").startswith("decimal")
    ]
    read_schema = {
        name: "string" if name in decimal_columns else schema.get(name, "string")
        for name in header
    }
    df = reader.schema(to_ddl(read_schema)).csv(path)
    return conform_to_schema(
        df.withColumns({n: _cast_exact_decimal(n, schema[n]) for n in decimal_columns}),
        schema,
    )


def _cast_exact_decimal(column: str, decimal_type: str) -> Column:
    """Cast a string column to a decimal, failing on values that are invalid or need rounding."""
    scale = int(decimal_type.rstrip(")").split(",")[1])
    text = F.col(column)
    is_valid = text.rlike(rf"\A\s*[+-]?[0-9]*(\.[0-9]{{0,{scale}}}0*)?\s*\z")
    cast_error = F.raise_error(
        F.concat(F.lit(f"{column} is not a {decimal_type}: "), text)
    )
    return F.coalesce(
        F.when(is_valid, text.try_cast(decimal_type)),
        F.when(text.isNotNull(), cast_error),
    )


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Detect line breaks in quoted fields by looking for a line with unbalanced quotes.

    Multiline mode makes files unsplittable (one task per file), so it is only used when needed.
    """
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    has_unbalanced_quotes = F.col("value").contains('"') & (quote_count % 2 == 1)
    return not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory in the source systems' format: uppercase header, empty nulls."""
    uppercase_df = df.toDF(*(name.upper() for name in df.columns))
    uppercase_df.write.options(
        **_CSV_DIALECT_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)
