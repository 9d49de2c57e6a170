"""Statements over the ledger's latest lines: receivables by age, cash flow, restated groups.

Each takes converted lines (see :func:`ledgerspark.operators.closing.converted_lines`), keeps
the latest delivery of every line and adds lines up by day or month before anything else,
so windows and joins run over sums, however many lines one company posts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import trim_spaces
from ledgerspark.operators.closing import latest_lines
from ledgerspark.operators.metrics import dec_combine

AMOUNT = "decimal(38,10)"


def _sum(amount: Column, where: Column | None = None) -> Column:
    """Sum of the amounts that meet a condition, 0 without any."""
    kept = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(kept), F.lit(0)).cast(AMOUNT)


def _minus(a: str | Column, b: str | Column) -> Column:
    return dec_combine((1, F.col(a) if isinstance(a, str) else a), (-1, F.col(b) if isinstance(b, str) else b), scale=10)


def age_receivables(lines: DataFrame, as_of: dt.date, account: str = "1200") -> DataFrame:
    """What each company is still owed at ``as_of``, by the days since the claim was posted.

    Positive amounts on accounts that start with ``account`` are claims, negative ones pay
    them off, oldest first.  A company that was paid more than it claimed has only a balance.
    """
    held = latest_lines(lines).select("last.*").where((F.col("posting_date") <= F.lit(as_of)) & F.col("account_number").startswith(account))
    amount = F.col("reporting_amount")
    daily = held.groupBy("company_code", "posting_date").agg(_sum(amount, amount > 0).alias("claimed"), _sum(-amount, amount < 0).alias("settled"))
    company = Window.partitionBy("company_code")
    claims = daily.withColumns({
        "claimed_so_far": F.sum("claimed").over(company.orderBy("posting_date")).cast(AMOUNT),
        "paid": F.sum("settled").over(company).cast(AMOUNT),
    })
    zero = F.lit(0).cast(AMOUNT)
    # the part of all claims up to a day that is unpaid, of which the day's own claims are the last to be paid
    unpaid = F.least("claimed", F.greatest(_minus("claimed_so_far", "paid"), zero))
    days = F.datediff(F.lit(as_of), "posting_date")
    return (
        claims.withColumns({"unpaid": unpaid, "days": days, "movement": _minus("claimed", "settled")})
        .groupBy("company_code")
        .agg(
            _sum(F.col("movement")).alias("balance"),
            _sum(F.col("unpaid"), F.col("days") <= 30).alias("days_0_30"),
            _sum(F.col("unpaid"), F.col("days").between(31, 60)).alias("days_31_60"),
            _sum(F.col("unpaid"), F.col("days").between(61, 90)).alias("days_61_90"),
            _sum(F.col("unpaid"), F.col("days") > 90).alias("over_90"),
        )
    )


def classify_accounts(accounts: DataFrame, ranges: DataFrame, chart: DataFrame) -> DataFrame:
    """Category and statement of account numbers by the range that holds them, and whether they hold depreciation.

    An account holds depreciation or amortization if any chart row of its number is named so.
    """
    number = F.when(F.col("account_number").rlike("^[0-9]+$"), F.expr("try_cast(account_number as bigint)"))
    named = F.lower("account_name")
    depreciation = chart.where(named.contains("depreciation") | named.contains("amortization"))
    depreciation = depreciation.select(trim_spaces("account_number").alias("account_number")).distinct().withColumn("written_off", F.lit(True))
    return (
        accounts.join(ranges, number.between(F.col("account_range_start"), F.col("account_range_end")), "left")
        .join(depreciation, "account_number", "left")
        .select("account_number", "category", "financial_statement", F.coalesce("written_off", F.lit(False)).alias("written_off"))
    )


def cash_flow_statement(lines: DataFrame, ranges: DataFrame, chart: DataFrame, cash_account: str = "1000") -> DataFrame:
    """Monthly change in cash per company, explained by result, working capital, investment and financing.

    Debits are positive in the ledger, so what raises cash is the negative sum of the other
    accounts.  ``unexplained`` is left by journals that do not balance and accounts without a range.
    """
    posted = latest_lines(lines).select("last.*").where("posting_date is not null")
    monthly = posted.groupBy(F.trunc("posting_date", "month").alias("month"), "company_code", "account_number").agg(_sum(F.col("reporting_amount")).alias("amount"))
    accounts = classify_accounts(posted.select("account_number").distinct(), ranges, chart)
    amount, category = F.col("amount"), F.col("category")
    cash = F.coalesce(F.col("account_number") == cash_account, F.lit(False))
    result = F.col("financial_statement") == "Income Statement"
    sums = monthly.join(accounts, "account_number", "left").groupBy("month", "company_code").agg(
        _sum(amount, cash).alias("cash_change"),
        _sum(-amount, result).alias("net_result"),
        _sum(amount, result & F.col("written_off")).alias("depreciation"),
        _sum(-amount, category.isin("Current Assets", "Current Liabilities") & ~cash).alias("working_capital"),
        _sum(-amount, category == "Non-Current Assets").alias("invested"),
        _sum(-amount, category.isin("Non-Current Liabilities", "Equity")).alias("financing"),
    )
    column = F.col
    operating = dec_combine((1, column("net_result")), (1, column("depreciation")), (1, column("working_capital")), scale=10)
    unexplained = dec_combine((1, column("cash_change")), (-1, column("operating")), (-1, column("investing")), (-1, column("financing")), scale=10)
    so_far = Window.partitionBy("company_code").orderBy("month")
    return (
        sums.withColumns({"operating": operating, "investing": _minus("invested", "depreciation")})
        .withColumns({"unexplained": unexplained, "closing_cash": F.sum("cash_change").over(so_far).cast(AMOUNT)})
        .select("month", "company_code", "net_result", "depreciation", "working_capital", "operating", "investing", "financing", "unexplained", "cash_change", "closing_cash")
    )


def restate_account_groups(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly amounts by the account groups of today, beside those valid when the lines were posted.

    ``versions`` is the history of the chart of accounts.  A line counts in the group its
    account had at the end of the posting day, and in the one it has now; without a
    version then or now, in the group NULL.
    """
    posted = latest_lines(lines).select("last.*").where("posting_date is not null")
    daily = posted.groupBy("account_number", "posting_date").agg(_sum(F.col("reporting_amount")).alias("amount"))
    group = F.struct(F.upper(trim_spaces("account_category")).alias("account_category"), trim_spaces("account_sub_category").alias("account_sub_category"))
    groups = versions.select(F.col("account_number").alias("number"), "valid_from", "valid_to", group.alias("group"))
    next_day = F.date_add("posting_date", 1).cast("timestamp_ntz")
    valid = (F.col("valid_from") < next_day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= next_day))
    then = daily.join(groups, (F.col("account_number") == F.col("number")) & valid, "left").select("account_number", "posting_date", "amount", F.col("group").alias("then"))
    now = groups.where("valid_to is null").select(F.col("number").alias("account_number"), F.col("group").alias("now"))
    zero = F.lit(0).cast(AMOUNT)
    sides = F.array(
        F.struct(F.col("then").alias("group"), F.col("amount").alias("as_posted"), zero.alias("today")),
        F.struct(F.col("now").alias("group"), zero.alias("as_posted"), F.col("amount").alias("today")),
    )
    return (
        then.join(now, "account_number", "left")
        .select(F.trunc("posting_date", "month").alias("month"), F.explode(sides).alias("side"))
        .groupBy("month", F.col("side.group.account_category").alias("account_category"), F.col("side.group.account_sub_category").alias("account_sub_category"))
        .agg(_sum(F.col("side.as_posted")).alias("amount_as_posted"), _sum(F.col("side.today")).alias("amount_today"))
        .withColumn("change", _minus("amount_today", "amount_as_posted"))
    )
