"""Exchange-rate lookups.

Rates are daily, but facts use only the rate dated the first of the row's
month, from the row's currency to the reporting currency.  There is no
carry-forward, inverse or cross rate: a missing or NULL rate converts at 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _one_rate() -> Column:
    return F.lit(1).cast("decimal(18,8)")


def first_of_month_rates(fx: DataFrame, reporting_currency: str = "USD") -> DataFrame:
    """Staged rates into the reporting currency dated the first of a month.

    Every rate type is kept, so a day with both a SPOT and an AVERAGE rate has
    two rows.  Columns: from_currency, rate_date, rate_type, exchange_rate.
    """
    return fx.where(
        (F.col("to_currency") == F.lit(reporting_currency))
        & (F.dayofmonth("rate_date") == 1)
    ).select("from_currency", "rate_date", "rate_type", "exchange_rate")


def one_rate_per_month(rates: DataFrame) -> DataFrame:
    """Reduce first-of-month rates to a single rate per currency and month.

    The pick is deterministic: the lowest rate type in text order, then the
    lowest rate, NULL rates last.
    """
    pick = F.min(F.struct("rate_type", F.col("exchange_rate").isNull().alias("_null"), "exchange_rate"))
    return (
        rates.groupBy("from_currency", "rate_date")
        .agg(pick.alias("_p"))
        .select("from_currency", "rate_date", F.col("_p.rate_type").alias("rate_type"), F.col("_p.exchange_rate").alias("exchange_rate"))
    )


def join_rate(df: DataFrame, rates: DataFrame, currency_col: str, date_col: str) -> DataFrame:
    """Left-join each row to the rates of its currency dated the first of its month.

    With several rates per key a row is repeated once per rate; rows without
    a rate keep a NULL ``exchange_rate``.
    """
    r = rates.select(
        F.col("from_currency").alias("_fx_currency"),
        F.col("rate_date").alias("_fx_date"),
        F.col("exchange_rate"),
    )
    cond = (F.col(currency_col) == F.col("_fx_currency")) & (F.trunc(F.col(date_col), "month") == F.col("_fx_date"))
    return df.join(r, cond, "left").drop("_fx_currency", "_fx_date")


def converted(amount: Column, rate: Column) -> Column:
    """Amount (at most 17 integer digits) times the rate, 1.0 when missing: exact decimal(38,10)."""
    return amount.cast("decimal(19,2)") * F.coalesce(rate, _one_rate())


def convert_currency(
    df: DataFrame,
    fx: DataFrame,
    amount_col: str,
    currency_col: str,
    date_col: str,
    out_col: str,
    reporting_currency: str = "USD",
) -> DataFrame:
    """Convert ``amount_col`` with exactly one first-of-month rate; row count unchanged.

    Adds ``exchange_rate`` (NULL when no rate is found) and ``out_col``.
    """
    rates = one_rate_per_month(first_of_month_rates(fx, reporting_currency))
    out = join_rate(df, rates, currency_col, date_col)
    return out.withColumn(out_col, converted(F.col(amount_col), F.col("exchange_rate")))
