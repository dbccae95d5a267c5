"""Parsing of delivered CSV files, each stored as one row with its full text and its own header.

A file is split into lines and fields within one task, so its lines are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions import csv_text
from basketcast.functions.days import is_day_column
from basketcast.sources.raw import RawTables
from basketcast.sources.schemas import PURCHASE_LINE_SCHEMA
from basketcast.sources.scratch import cached
from basketcast.sources.warehouse import Warehouse

# Candidate types for schema inference, narrowest first. Each accepts all values of earlier types.
_TYPES = ("int", "bigint", "double", "string")


def spread(files: DataFrame) -> DataFrame:
    """Repartition files across all cores. Parsing a file costs far more than shuffling it."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(parallelism, files.rdd.getNumPartitions()), "file_id")


def explode_file_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty line, the header's included, with its file's other columns.

    Adds ``line_no``, ``line``, its ``fields``, the file's lower-cased ``header`` names, and
    ``complete``: whether the line has as many fields as the header.
    """
    metadata_columns = [column for column in files.columns if column != "file_text"]
    split_files = files.select(
        *metadata_columns, csv_text.split_lines(F.col("file_text")).alias("lines")
    )
    lines = split_files.select(
        *metadata_columns,
        "lines",
        F.split(F.lower(F.get("lines", 0)), ",").alias("header"),
    )
    return (
        lines.selectExpr(
            *metadata_columns, "header", "posexplode_outer(lines) AS (place, line)"
        )
        .filter("line != ''")
        .select(
            *metadata_columns,
            "header",
            (F.col("place") + 1).alias("line_no"),
            "line",
            # Wrap the split in a generator so it is not re-evaluated for each downstream filter.
            F.explode_outer(F.array(csv_text.split_fields(F.col("line")))).alias(
                "fields"
            ),
        )
        .withColumn("complete", F.size("fields") == F.size("header"))
    )


def field_sql(name: str) -> str:
    """Return SQL that looks up a field by header name, yielding null if the name is missing."""
    return f"get(fields, INT(array_position(header, '{name}')) - 1)"


def parse_records(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse the lines after the header, adding a string column for each of ``column_names``."""
    field_exprs = (f"{field_sql(name)} AS {name}" for name in column_names)
    return explode_file_lines(files).filter("line_no > 1").selectExpr("*", *field_exprs)


def validate_purchase_lines(files: DataFrame) -> DataFrame:
    """Return each purchase line with a validation ``status``, and typed values if it is "ok"."""
    dtypes = {
        name: "date" if is_day_column(name) else dtype
        for name, dtype in PURCHASE_LINE_SCHEMA.items()
    }
    lineage_columns = ["file_id", "file_name", "line_no", "line"]
    raw_records = parse_records(
        spread(files.filter("feed = 'transaction_data'")), list(dtypes)
    ).select(
        *lineage_columns,
        "complete",
        *(csv_text.blank_to_null(F.col(name)).alias(f"{name}_text") for name in dtypes),
    )
    typed_records = raw_records.withColumns(
        {
            name: csv_text.strict_cast(F.col(f"{name}_text"), dtype)
            for name, dtype in dtypes.items()
        }
    )
    cast_failed = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in dtypes
    )
    status = F.when(~F.col("complete"), "field_count").when(
        F.expr(cast_failed), "bad_value"
    )
    return typed_records.withColumn("status", status.otherwise("ok")).selectExpr(
        *lineage_columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in dtypes),
    )


def load_delivered_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid lines from delivered purchase files, quarantine the rest, and return both."""
    warehouse = warehouse or Warehouse.temporary(spark)
    with cached(
        validate_purchase_lines(RawTables(spark, data_dir).read("csv_files"))
    ) as validated:
        valid_lines = validated.filter("status = 'ok'").select(
            "file_id", "line_no", *PURCHASE_LINE_SCHEMA
        )
        loaded = warehouse.replace("delivered_transactions", valid_lines)
        invalid_lines = validated.filter("status != 'ok'").drop(*PURCHASE_LINE_SCHEMA)
        quarantined = warehouse.replace("quarantined_transactions", invalid_lines)
    return loaded.selectExpr(
        "file_id", "line_no", "'ok' AS status", *PURCHASE_LINE_SCHEMA
    ).unionByName(
        quarantined.select("file_id", "line_no", "status"), allowMissingColumns=True
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per feed and column, with field counts."""
    field = F.col("field")
    type_index = (
        F.when(field.isNull() | ~F.col("is_data"), None)
        .when(~field.rlike(csv_text.NUMBER_PATTERN), _TYPES.index("string"))
        .when(field.contains("."), _TYPES.index("double"))
        .when(csv_text.fits_integer_type(field, "int"), _TYPES.index("int"))
        .when(csv_text.fits_integer_type(field, "bigint"), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )
    fields = (
        explode_file_lines(spread(files))
        .filter("complete")
        .selectExpr(
            "*", "line_no > 1 AS is_data", "posexplode(fields) AS (place, text)"
        )
        .withColumn("field", csv_text.blank_to_null(F.col("text")))
        .select(
            "feed",
            F.expr("header[place] AS column_name"),
            "is_data",
            type_index.alias("kind"),
        )
    )
    widest_type = F.get(F.array(*map(F.lit, _TYPES)), F.max("kind"))
    return fields.groupBy("feed", "column_name").agg(
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
        F.expr("count_if(NOT is_data) AS files"),
        F.expr("count(kind) AS value_count"),
        F.expr("count_if(is_data AND kind IS NULL) AS null_count"),
        F.expr(f"count_if(kind = {_TYPES.index('string')}) AS non_numbers"),
    )


def infer_delivery_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all of its delivered files."""
    return infer_schemas(RawTables(spark, data_dir).read("csv_files"))


def count_day_fields(files: DataFrame) -> DataFrame:
    """Count occurrences of each date, per feed and column whose name ends in "day"."""
    day = csv_text.strict_cast(F.trim("text"), "date")
    return (
        explode_file_lines(spread(files))
        .filter("line_no > 1 AND complete")
        .selectExpr("feed", "fields", "posexplode(header) AS (place, column_name)")
        .filter(F.col("column_name").endswith("day"))
        .selectExpr("feed", "column_name", "fields[place] AS text")
        .groupBy("feed", "column_name", day.alias("day_date"))
        .agg(F.count("*").alias("field_count"))
    )


def convert_day_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert day-number columns in delivered files to dates and count each date's occurrences."""
    return count_day_fields(RawTables(spark, data_dir).read("csv_files"))
