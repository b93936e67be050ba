"""Column expressions shared by the builders. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none needs Python at run time."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.config import MONTH_NAMES, NO_REGION

PERIOD = ["period_year", "period_month", "period_week", "period_label", "period_order"]
POINT = ["chain", "store_code", "client"]
STORE = ["chain", "store_code"]

# A decimal number written with '.', optionally signed and with an exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; an empty result becomes NULL.

    Spark's ``trim`` removes the space character alone, so tabs and no-break spaces are kept.
    """
    trimmed = F.trim(col(c))
    return F.when(trimmed != "", trimmed)


def parse_number(c: str | Column) -> Column:
    """Read text as a finite decimal number; anything else (junk, 'NaN', '1,5', overflow) is NULL."""
    text = F.trim(col(c))
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def period_order(year: str | Column, month: str | Column, week: str | Column) -> Column:
    """Sortable period number: year·1000 + month·10 + week."""
    return (col(year) * 1000 + col(month) * 10 + col(week)).cast("int")


def period_number(label: str) -> int:
    """``period_order`` of a label such as ``2025-06-S3``; 0 if it is none."""
    parts = re.fullmatch(r"(\d{4})-(\d{2})-S(\d)", label)
    return int(parts[1]) * 1000 + int(parts[2]) * 10 + int(parts[3]) if parts else 0


def ratio(a: str | Column, b: str | Column, digits: int = 4) -> Column:
    """round(a / b, digits) in doubles; NULL when b is 0 or NULL."""
    b = col(b)
    return F.when(b != 0, F.round(col(a).cast("double") / b.cast("double"), digits))


def pct(a: str | Column, b: str | Column, digits: int = 4) -> Column:
    """round(100·a / b, digits); NULL when b is 0 or NULL."""
    b = col(b)
    return F.when(b != 0, F.round((col(a).cast("double") * 100.0) / b.cast("double"), digits))


def count_distinct_if(cond: Column, value: str | Column) -> Column:
    """Exact distinct count of non-NULL ``value`` over rows where ``cond`` holds."""
    return F.count_distinct(F.when(cond, col(value)))


def sorted_set(c: str | Column) -> Column:
    """Sorted array of the distinct non-NULL values of a group (empty when there are none).

    Use it only on small groups (one point, store or person in one week)."""
    return F.array_sort(F.collect_set(col(c)))


def region_or_default(c: str | Column) -> Column:
    """Trimmed region, or the placeholder when it is NULL or blank."""
    return F.coalesce(clean_text(c), F.lit(NO_REGION))


def month_name(month: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), col(month).cast("int"))


def month_label(year: str | Column, month: str | Column) -> Column:
    return F.format_string("%04d-%02d", col(year), col(month))


def is_in(c: str | Column, values: Iterable[str]) -> Column:
    return col(c).isin(list(values))


def zero_fill(df, columns: Iterable[str]):
    """Counts and sums that arrive by left join become 0 instead of NULL."""
    return df.fillna(0, subset=list(columns))
