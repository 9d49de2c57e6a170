"""Date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the day/week (Monday)/month/quarter/year holding the date."""
    col = F.col(c) if isinstance(c, str) else c
    if grain == "day":
        return col
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {GRAINS}")
    return F.trunc(col, grain)


def date_key(c: Column | str) -> Column:
    """Integer yyyymmdd of a date; NULL for a NULL date."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
