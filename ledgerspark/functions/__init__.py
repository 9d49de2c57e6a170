"""Column builders used across the jobs; all are built-in Spark expressions."""

from ledgerspark.functions.text import ascii_upper, trim_spaces
from ledgerspark.functions.keys import NULL_KEY_TEXT, surrogate_key
from ledgerspark.functions.dates import date_key, month_start, period_start
from ledgerspark.functions.fiscal import (
    fiscal_period,
    fiscal_period_name,
    fiscal_quarter,
    fiscal_year,
)

__all__ = [
    "ascii_upper",
    "trim_spaces",
    "NULL_KEY_TEXT",
    "surrogate_key",
    "date_key",
    "month_start",
    "period_start",
    "fiscal_year",
    "fiscal_quarter",
    "fiscal_period",
    "fiscal_period_name",
]
