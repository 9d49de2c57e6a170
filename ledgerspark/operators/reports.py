"""Saved reports: fixed metric requests over the facts.

Each takes ``facts`` (a mapping with 'journal', 'invoices' and/or 'budget')
and returns the grouping keys followed by the metrics.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.metrics import dec_combine, query_metrics

Facts = Mapping[str, DataFrame]

PNL_METRICS = [
    "net_revenue", "cogs", "gross_profit", "gross_margin_pct", "operating_expenses",
    "operating_income", "depreciation_amortization", "ebitda", "net_income",
]


def monthly_pnl(facts: Facts) -> DataFrame:
    """Profit and loss by month: invoice revenue aligned with ledger costs.

    ``net_income`` follows the ledger sign convention (debit minus credit), so
    it is negative for a profit.
    """
    return query_metrics(facts, PNL_METRICS, by=["metric_time__month"])


def quarterly_pnl(facts: Facts) -> DataFrame:
    """Profit and loss by calendar quarter; D&A is used by EBITDA but not shown."""
    metrics = [m for m in PNL_METRICS if m != "depreciation_amortization"]
    return query_metrics(facts, metrics, by=["metric_time__quarter"])


def yearly_pnl(facts: Facts) -> DataFrame:
    return query_metrics(facts, PNL_METRICS, by=["metric_time__year"])


def balance_sheet_metrics(facts: Facts) -> DataFrame:
    """Monthly movement (not closing balance) of current assets and liabilities.

    Amounts are unconverted; ``dso`` multiplies by 365 at month grain.
    """
    return query_metrics(
        facts,
        ["current_assets", "current_liabilities", "working_capital", "accounts_receivable", "dso"],
        by=["metric_time__month"],
    )


def revenue_analysis(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["gross_revenue", "net_revenue", "total_discounts", "total_returns", "invoice_count", "active_customers"],
        by=["metric_time__month", "revenue_type", "customer_name", "entity_name"],
    )


def revenue_by_quarter(facts: Facts) -> DataFrame:
    """Revenue by fiscal year and fiscal quarter labels; no time grain."""
    return query_metrics(
        facts,
        ["net_revenue", "gross_revenue", "invoice_count", "active_customers"],
        by=["fiscal_year", "fiscal_quarter", "revenue_type"],
    )


def revenue_by_entity(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["net_revenue", "gross_revenue", "total_discounts", "invoice_count"],
        by=["metric_time__month", "entity_name", "fiscal_year", "fiscal_quarter", "currency_code"],
    )


def weekly_revenue(facts: Facts) -> DataFrame:
    """Revenue by ISO week (Monday start); weeks crossing months are not split."""
    return query_metrics(facts, ["net_revenue", "invoice_count", "active_customers"], by=["metric_time__week"])


def gl_by_department(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["actual_gl", "cogs", "operating_expenses", "depreciation_amortization"],
        by=["metric_time__month", "cost_center_name", "division", "account_category"],
    )


def gl_by_entity(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["actual_gl", "cogs", "operating_expenses", "depreciation_amortization", "net_income", "entry_count"],
        by=[
            "metric_time__month", "entity_name", "entity_country", "fiscal_year", "fiscal_quarter",
            "fiscal_period_name", "account_category",
        ],
    )


def gl_by_account(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["actual_gl", "entry_count"],
        by=[
            "metric_time__month", "account_category", "account_name", "account_number",
            "financial_statement_line", "fiscal_year", "fiscal_period_name",
        ],
    )


def gl_detail(facts: Facts) -> DataFrame:
    """The widest ledger export: thirteen grouping keys."""
    return query_metrics(
        facts,
        ["actual_gl", "entry_count"],
        by=[
            "metric_time__month", "fiscal_year", "fiscal_quarter", "fiscal_period_name", "account_category",
            "account_name", "cost_center_name", "division", "business_unit", "entity_name", "entity_country",
            "journal_type", "source_system",
        ],
    )


def gl_by_cost_center(facts: Facts) -> DataFrame:
    """Ledger totals by the staged cost-center code, matched or not."""
    return query_metrics(
        facts,
        ["actual_gl", "operating_expenses", "entry_count"],
        by=["metric_time__month", "cost_center"],
    )


def opex_detail(facts: Facts) -> DataFrame:
    """Operating expenses and D&A over all accounts; other accounts show zeros."""
    return query_metrics(
        facts,
        ["operating_expenses", "depreciation_amortization"],
        by=[
            "metric_time__month", "cost_center_name", "department", "division", "account_name",
            "fiscal_year", "fiscal_period_name",
        ],
    )


def balance_sheet_by_entity(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["current_assets", "current_liabilities", "working_capital", "accounts_receivable"],
        by=["metric_time__month", "entity_name", "entity_country", "fiscal_year"],
    )


def budget_variance_report(facts: Facts) -> DataFrame:
    """Budget and forecast totals over all versions (no variance column)."""
    return query_metrics(
        facts,
        ["budget_total", "forecast_total"],
        by=["metric_time__month", "cost_center_name", "division", "account_category"],
    )


def budget_by_account(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["budget_total", "forecast_total"],
        by=[
            "metric_time__month", "account_category", "account_name", "cost_center_name", "fiscal_year",
            "fiscal_quarter", "fiscal_period_name", "budget_version",
        ],
    )


def budget_vs_actual(facts: Facts, entity: str) -> DataFrame:
    """Monthly ledger actuals against budget totals of all versions, by account or cost center.

    Budgets are unconverted while actuals are converted, as in the model.
    """
    out = query_metrics(
        facts,
        ["actual_gl", "budget_total", "budget_variance", "budget_variance_pct"],
        by=["metric_time__month", entity],
    )
    return out


def pnl_by_legal_entity(facts: Facts) -> DataFrame:
    return query_metrics(
        facts,
        ["net_revenue", "cogs", "gross_profit", "operating_expenses", "operating_income"],
        by=["metric_time__month", "legal_entity"],
    )


def dso_by_legal_entity(facts: Facts) -> DataFrame:
    return query_metrics(facts, ["accounts_receivable", "net_revenue", "dso"], by=["metric_time__month", "legal_entity"])


def closing_balances(journal: DataFrame) -> DataFrame:
    """Per ledger account and month with postings: the month's converted movement and
    the running balance from the account's first posting through that month.

    The movement-only balance-sheet metrics report period changes; this adds the
    balances they accumulate to.  Ledger lines are first summed per account and
    month, so the running-total window holds one row per month of an account,
    however many lines a busy account carries.  Undated lines are left out; the
    staged account code (matched or not) is the account, NULL being one account.
    """
    from pyspark.sql import Window

    monthly = (
        journal.where(F.col("posting_date").isNotNull())
        .groupBy(F.col("account_id").alias("account"), F.trunc("posting_date", "month").alias("metric_time__month"))
        .agg(F.sum("reporting_amount").alias("movement"))
    )
    w = Window.partitionBy("account").orderBy("metric_time__month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "account",
        "metric_time__month",
        F.col("movement").cast("decimal(38,10)").alias("movement"),
        F.sum("movement").over(w).cast("decimal(38,10)").alias("closing_balance"),
    )


def budget_version_drift(budget: DataFrame) -> DataFrame:
    """Per month, account and budget version: the version's budget and forecast totals and
    the change of the budget total from the previous version of the same month and account.

    Versions are ordered by name as staged (trimmed, case kept), so
    'Original' precedes 'Reforecast_Q1' and 'Reforecast_Q2'; lines without a
    version form one unnamed version ordered first.  The first version of a
    month and account has no previous one.  Lines are summed per version
    first, so each window holds one row per version.
    """
    from pyspark.sql import Window

    totals = budget.groupBy(
        F.trunc("budget_date", "month").alias("metric_time__month"),
        F.col("account_id").alias("account"),
        "budget_version",
    ).agg(
        F.sum("budget_amount").cast("decimal(38,2)").alias("budget_total"),
        F.sum("forecast_amount").cast("decimal(38,2)").alias("forecast_total"),
    )
    w = Window.partitionBy("metric_time__month", "account").orderBy(F.asc_nulls_first("budget_version"))
    prev_total = F.lag("budget_total").over(w)
    return totals.select(
        "metric_time__month",
        "account",
        "budget_version",
        "budget_total",
        "forecast_total",
        F.lag("budget_version").over(w).alias("previous_version"),
        prev_total.alias("previous_budget_total"),
        dec_combine((1, F.col("budget_total")), (-1, prev_total), scale=2).alias("budget_change"),
    )


def monthly_pnl_check(journal: DataFrame) -> DataFrame:
    """Ledger-only P&L by fiscal year and period name, sorted as text, NULLs last.

    Ledger revenue carries the credit sign, so it is negative where invoice
    revenue is positive; period names sort alphabetically ('Apr' before 'Aug').
    """
    out = query_metrics(
        {"journal": journal},
        ["ledger_revenue", "cogs", "operating_expenses"],
        by=["fiscal_year", "fiscal_period_name"],
    )
    return out.select(
        "fiscal_year",
        "fiscal_period_name",
        F.col("ledger_revenue").alias("revenue"),
        "cogs",
        F.col("operating_expenses").alias("opex"),
        dec_combine((1, F.col("ledger_revenue")), (-1, F.col("cogs")), scale=10).alias("gross_profit"),
        dec_combine((1, F.col("ledger_revenue")), (-1, F.col("cogs")), (-1, F.col("operating_expenses")), scale=10).alias("operating_income"),
    ).orderBy(F.asc_nulls_last("fiscal_year"), F.asc_nulls_last("fiscal_period_name"))


# Saved reports written by the export job, by export table name.
SAVED_REPORTS = {
    "monthly_pnl": monthly_pnl,
    "quarterly_pnl": quarterly_pnl,
    "balance_sheet": balance_sheet_metrics,
    "revenue_analysis": revenue_analysis,
    "revenue_by_quarter": revenue_by_quarter,
    "revenue_by_entity": revenue_by_entity,
    "gl_by_department": gl_by_department,
    "gl_by_entity": gl_by_entity,
    "gl_by_account": gl_by_account,
    "gl_detail": gl_detail,
    "opex_detail": opex_detail,
    "balance_sheet_by_entity": balance_sheet_by_entity,
    "budget_variance": budget_variance_report,
    "budget_by_account": budget_by_account,
}
