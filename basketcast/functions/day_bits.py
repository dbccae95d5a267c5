"""Bitmap-encoded sets of days, which aggregate in constant space without an extra shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from basketcast.functions.days import date_sql

_DAYS_PER_WORD = 64


def day_bitmap_sql(first: date, last: date) -> list[str]:
    """Return bigint SQL aggregates with a bit set per ``day`` seen from ``first`` to ``last``."""
    num_days = (last - first).days + 1
    offset = f"datediff(day, {date_sql(first)})"
    return [
        f"bit_or(IF({offset} BETWEEN {start} AND {min(start + _DAYS_PER_WORD, num_days) - 1}, "
        f"shiftleft(1L, {offset} - {start}), 0L))"
        for start in range(0, num_days, _DAYS_PER_WORD)
    ]


def day_count_sql(words: Sequence[str]) -> str:
    """Return SQL that counts the days in a bitmap."""
    return f"CAST({' + '.join(f'bit_count({word})' for word in words)} AS BIGINT)"


def distinct_days_sql(first: date, last: date) -> str:
    """Return a SQL aggregate for the exact count of distinct days from ``first`` to ``last``."""
    return day_count_sql(day_bitmap_sql(first, last))
