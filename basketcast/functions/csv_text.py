"""Column expressions for parsing CSV text.

``from_csv`` needs one schema for all rows and cannot distinguish missing fields from empty ones.
Delivered files each have their own header, so their lines are split into arrays instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketcast.functions.days import EPOCH, from_day_number

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear in line length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
MONEY_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"

MAX_DAY_NUMBER = 99_999


def split_lines(text: Column) -> Column:
    return F.split(text, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving commas inside quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def blank_to_null(field: Column) -> Column:
    """Trim the field and return null if the result is empty."""
    return F.nullif(F.trim(field), F.lit(""))


def fits_integer_type(digits: Column, dtype: str) -> Column:
    """Check whether an integer string is within the range of ``int`` or ``bigint``."""
    # A failed try_cast throws and catches an exception, which is too slow to do for every long ID.
    number = digits.try_cast("bigint")
    return number.between(-(2**31), 2**31 - 1) if dtype == "int" else number.isNotNull()


def strict_cast(field: Column, dtype: str, epoch: date = EPOCH) -> Column:
    """Cast a field to ``int``, ``bigint``, a decimal type, or ``date`` (from a day number).

    Returns null for anything but plain ASCII digits in range. Spark's built-in casts are more
    permissive: they accept ``+1`` and ``1e3``, and round off a third decimal place.
    """
    if dtype == "date":
        day_number = strict_cast(field, "int")
        return F.when(
            day_number.between(1, MAX_DAY_NUMBER), from_day_number(day_number, epoch)
        )
    pattern = MONEY_PATTERN if dtype.startswith("decimal") else INTEGER_PATTERN
    return F.when(field.rlike(pattern), field.try_cast(dtype))
