"""The ledger as it stood at a moment, for reports about closed months and open balances.

A ledger line may be delivered many times.  At any moment its latest delivery counts: the
greatest by delivery time, then posting date, account, currency and amount, NULL lowest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.facts import journal_entry_id
from ledgerspark.operators.fx import convert_currency, converted
from ledgerspark.operators.metrics import dec_combine

ORDER = ["extracted_at", "posting_date", "account_number", "currency_code", "net_amount"]


def converted_lines(stg: DataFrame, fx: DataFrame, reporting_currency: str = "USD") -> DataFrame:
    """Staged ledger lines with their key, ``net_amount`` and ``reporting_amount``, one row each."""
    net = stg.withColumn("net_amount", F.col("debit_amount") - F.col("credit_amount"))
    out = convert_currency(net, fx, "net_amount", "currency_code", "posting_date", "reporting_amount", reporting_currency)
    return out.select(journal_entry_id().alias("journal_entry_id"), "company_code", *ORDER, "reporting_amount")


def latest_lines(lines: DataFrame, *by: Column) -> DataFrame:
    """The latest delivery of every line, within each value of ``by`` if given."""
    last = F.max(F.struct(*ORDER, "reporting_amount", "company_code")).alias("last")
    return lines.groupBy("journal_entry_id", *by).agg(last)


def changes_after_close(lines: DataFrame, close_days: int = 5) -> DataFrame:
    """What late, backdated and corrected lines changed in months that had closed.

    A month closes at the end of the day ``close_days`` days after its last.  Returns the
    months, companies and accounts whose total then differs from the total now.

    Months close at the end of a day, so only a line's last delivery of each day can
    count; that leaves one row per line and day, however often a line is repeated.
    """
    daily = latest_lines(lines, F.to_date("extracted_at").alias("day"))
    replaced = F.lead("day").over(Window.partitionBy("journal_entry_id").orderBy("day"))
    closed = F.date_add(F.last_day("last.posting_date"), close_days)
    versions = daily.withColumn("replaced", replaced).where("last.posting_date is not null")
    counted = (F.col("day") <= closed) & (F.col("replaced").isNull() | (F.col("replaced") > closed))
    zero = F.lit(0).cast("decimal(38,10)")
    amount = F.col("last.reporting_amount")
    totals = versions.groupBy(F.trunc("last.posting_date", "month").alias("month"), "last.company_code", "last.account_number").agg(
        F.coalesce(F.sum(F.when(counted, amount)), zero).cast("decimal(38,10)").alias("closed_amount"),
        F.coalesce(F.sum(F.when(F.col("replaced").isNull(), amount)), zero).cast("decimal(38,10)").alias("current_amount"),
    )
    change = dec_combine((1, F.col("current_amount")), (-1, F.col("closed_amount")), scale=10)
    return totals.withColumn("change", change).where("change != 0")


def closing_rates(fx: DataFrame, as_of: dt.date, reporting_currency: str = "USD") -> DataFrame:
    """Per currency the spot rate of the latest date up to ``as_of``; the lowest if that date has several."""
    usable = fx.where(
        (F.col("to_currency") == reporting_currency) & (F.col("rate_type") == "SPOT") & F.col("exchange_rate").isNotNull() & (F.col("rate_date") <= F.lit(as_of))
    )
    daily = usable.groupBy("from_currency", "rate_date").agg(F.min("exchange_rate").alias("rate"))
    return daily.groupBy(F.col("from_currency").alias("currency_code")).agg(F.max_by("rate", "rate_date").alias("closing_rate"))


def revalue_foreign_balances(lines: DataFrame, accounts: DataFrame, fx: DataFrame, as_of: dt.date, reporting_currency: str = "USD") -> DataFrame:
    """Open foreign-currency balances of current assets and liabilities at the closing rate.

    ``unrealised_gain`` is the revalued balance less what the books carry, negative for a
    loss.  It and the revalued amount are NULL for a currency without a closing rate.
    """
    current = accounts.where(F.col("account_category").isin("CURRENT ASSETS", "CURRENT LIABILITIES"))
    held = latest_lines(lines).select("last.*").where((F.col("posting_date") <= F.lit(as_of)) & (F.col("currency_code") != reporting_currency))
    balances = (
        held.join(current.select(F.col("account_id").alias("account_number")), "account_number", "left_semi")
        .groupBy("company_code", "account_number", "currency_code")
        .agg(F.sum("net_amount").cast("decimal(38,2)").alias("balance"), F.sum("reporting_amount").cast("decimal(38,10)").alias("carrying_amount"))
    )
    revalued = F.when(F.col("closing_rate").isNotNull(), converted(F.col("balance"), F.col("closing_rate")))
    return (
        balances.join(closing_rates(fx, as_of, reporting_currency), "currency_code", "left")
        .withColumn("revalued_amount", revalued)
        .withColumn("unrealised_gain", dec_combine((1, F.col("revalued_amount")), (-1, F.col("carrying_amount")), scale=10))
        .select("company_code", "account_number", "currency_code", "balance", "carrying_amount", "closing_rate", "revalued_amount", "unrealised_gain")
    )
