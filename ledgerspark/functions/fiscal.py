"""Fiscal labels computed from a date.

The fiscal year is named after the calendar year in which it ends: with an
April start, April 2025 falls in ``FY2026``.  Fiscal quarters are fixed to an
April start whatever the start month; this is a rule of the model, kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(c: Column | str, start_month: int = 4) -> Column:
    d = _c(c)
    year = F.when(F.month(d) >= start_month, F.year(d) + 1).otherwise(F.year(d))
    return F.concat(F.lit("FY"), year.cast("string"))


def fiscal_quarter(c: Column | str) -> Column:
    """Apr-Jun Q1, Jul-Sep Q2, Oct-Dec Q3, anything else (also NULL) Q4."""
    m = F.month(_c(c))
    return (
        F.when(m.isin(4, 5, 6), "Q1")
        .when(m.isin(7, 8, 9), "Q2")
        .when(m.isin(10, 11, 12), "Q3")
        .otherwise("Q4")
    )


def fiscal_period(c: Column | str, start_month: int = 4) -> Column:
    m = F.month(_c(c))
    return F.when(m >= start_month, m - (start_month - 1)).otherwise(m + (13 - start_month)).cast("int")


def fiscal_period_name(c: Column | str) -> Column:
    """English three-letter month, a space and the calendar year: 'Apr 2025'."""
    return F.date_format(_c(c), "MMM yyyy")
