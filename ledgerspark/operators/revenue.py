"""Explaining revenue: against the ledger, and from one month to the next."""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.fx import converted, first_of_month_rates, one_rate_per_month
from ledgerspark.operators.metrics import dec_combine, query_metrics

CHANGES = ["new_revenue", "returning_revenue", "expansion", "contraction", "lost_revenue"]


def reconcile_revenue(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Invoiced revenue beside the ledger's, per month and entity; a side without rows counts as 0.

    The ledger holds revenue as credits, so its sign is turned.
    """
    keys = ["metric_time__month", "legal_entity"]
    found = query_metrics(facts, ["net_revenue", "ledger_revenue"], by=keys, where={"journal": F.col("account_category") == "REVENUE"})
    zero = F.lit(0).cast("decimal(38,10)")
    sides = found.select(
        *keys,
        F.coalesce("net_revenue", zero).cast("decimal(38,10)").alias("invoiced_revenue"),
        dec_combine((-1, F.coalesce("ledger_revenue", zero)), scale=10).alias("ledger_revenue"),
    )
    return sides.withColumn("difference", dec_combine((1, F.col("invoiced_revenue")), (-1, F.col("ledger_revenue")), scale=10))


def revenue_bridge(invoices: DataFrame) -> DataFrame:
    """Each month's change in net revenue by what kind of customer caused it.

    Invoices are first summed per customer and month.  Such a sum closes its own month and
    opens the next, where the customer is lost if they have no invoices; so every
    customer's changes follow from their own rows, without pairing customers and months.
    """
    dated = invoices.where("invoice_date is not null")
    monthly = dated.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum("net_amount_usd").cast("decimal(37,10)").alias("revenue"))
    along = Window.partitionBy("customer_id").orderBy("month")
    previous, following = F.lag("month").over(along), F.lead("month").over(along)
    rows = monthly.select(
        "month",
        "revenue",
        previous.alias("previous"),
        F.coalesce(following == F.add_months("month", 1), F.lit(False)).alias("stays"),
        dec_combine((1, F.col("revenue")), (-1, F.lag("revenue").over(along)), scale=10).alias("change"),
    )
    kept_on = F.col("previous") == F.add_months("month", -1)
    kind = (
        F.when(F.col("previous").isNull(), "new_revenue")
        .when(~kept_on, "returning_revenue")
        .when(F.col("change") > 0, "expansion")
        .when(F.col("change") < 0, "contraction")
    )
    amount = F.when(kept_on, F.col("change")).otherwise(F.col("revenue").cast("decimal(38,10)"))
    nothing = F.lit(None).cast("decimal(38,10)")
    revenue = F.col("revenue").cast("decimal(38,10)")
    own = F.struct(F.col("month"), nothing.alias("opening"), revenue.alias("closing"), kind.alias("kind"), amount.alias("amount"))
    after = F.struct(
        F.add_months("month", 1).alias("month"),
        revenue.alias("opening"),
        nothing.alias("closing"),
        F.when(~F.col("stays"), "lost_revenue").alias("kind"),
        (-F.col("revenue")).cast("decimal(38,10)").alias("amount"),
    )
    sums = rows.select(F.inline(F.array(own, after))).groupBy("month").agg(
        F.sum("opening").alias("opening_revenue"),
        F.sum("closing").alias("closing_revenue"),
        *[F.sum(F.when(F.col("kind") == c, F.col("amount"))).alias(c) for c in CHANGES],
        F.count_if(F.col("kind") == "new_revenue").alias("new_customers"),
        F.count_if(F.col("kind") == "lost_revenue").alias("lost_customers"),
    )
    span = dated.agg(F.trunc(F.min("invoice_date"), "month").alias("first"), F.trunc(F.max("invoice_date"), "month").alias("last"))
    months = span.where("first is not null").select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(38,10)") for c in ["opening_revenue", *CHANGES, "closing_revenue"]}
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("new_customers", "lost_customers")}
    return months.join(sums, "month", "left").select("month", *[value.alias(c) for c, value in (money | counts).items()])


def constant_currency_growth(invoices: DataFrame, fx: DataFrame, as_of: dt.date, reporting_currency: str = "USD") -> DataFrame:
    """Monthly revenue growth over the year before, split into real growth and the effect of exchange rates.

    ``invoices`` are staged rows with their converted net amount.  ``constant_revenue`` is the
    month's revenue at the rate of a year earlier; where either month has no rate, it is the
    revenue itself.  All rows of a currency and month share one rate, so their sums are converted.
    """
    month = F.trunc("invoice_date", "month")
    sums = invoices.where("invoice_date is not null").groupBy(month.alias("month"), "currency_code").agg(
        F.sum("net_amount").cast("decimal(38,2)").alias("net"), F.sum("net_amount_usd").cast("decimal(38,10)").alias("revenue")
    )
    zero = F.lit(0).cast("decimal(38,10)")
    this_year = sums.withColumn("prior_revenue", zero)
    next_year = sums.select(F.add_months("month", 12).alias("month"), "currency_code", F.lit(0).cast("decimal(38,2)").alias("net"), zero.alias("revenue"), F.col("revenue").alias("prior_revenue"))
    both = this_year.unionByName(next_year).where(F.col("month") <= F.lit(as_of)).groupBy("month", "currency_code")
    both = both.agg(*[F.sum(c).cast(f"decimal(38,{scale})").alias(c) for c, scale in (("net", 2), ("revenue", 10), ("prior_revenue", 10))])
    rates = one_rate_per_month(first_of_month_rates(fx, reporting_currency)).where("exchange_rate is not null")
    rates = rates.select(F.col("from_currency").alias("currency_code"), F.col("rate_date").alias("month"), F.col("exchange_rate").alias("rate"))
    earlier = rates.select("currency_code", F.add_months("month", 12).alias("month"), F.col("rate").alias("earlier_rate"))
    at_earlier_rate = F.when(F.col("rate").isNotNull() & F.col("earlier_rate").isNotNull(), converted(F.col("net"), F.col("earlier_rate")))
    return (
        both.join(rates, ["month", "currency_code"], "left")
        .join(earlier, ["month", "currency_code"], "left")
        .withColumn("constant_revenue", F.coalesce(at_earlier_rate, "revenue").cast("decimal(38,10)"))
        .withColumn("real_growth", dec_combine((1, F.col("constant_revenue")), (-1, F.col("prior_revenue")), scale=10))
        .withColumn("currency_effect", dec_combine((1, F.col("revenue")), (-1, F.col("constant_revenue")), scale=10))
        .select("month", "currency_code", "revenue", "prior_revenue", "constant_revenue", "real_growth", "currency_effect")
    )
