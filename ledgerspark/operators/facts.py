"""Fact builds: staged rows enriched with dimensions, fiscal labels and rates.

Every join is a left join on a small lookup that ``build_dimensions`` hinted
for broadcast after a size check, so the fact is streamed once and never
shuffled.  Fiscal labels come from the calendar's own rules, applied only to
dates inside the calendar, which equals a lookup of the calendar by date key.  Unmatched rows keep
NULL attributes; a lookup key with several rows repeats the fact row (two
rate types on one day double a line, by design of the model).

A fact that is shuffled anyway, to be stored by month or reduced by key, can be dealt
out before it gets its lookup columns (``deal``): the narrow rows take about half the room.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import date_key, surrogate_key
from ledgerspark.operators.calendar import with_calendar_labels
from ledgerspark.operators.dimensions import Dimensions
from ledgerspark.operators.fx import converted, join_rate

JOURNAL_COLUMNS = [
    "journal_entry_id", "account_id", "cost_center_id", "entity_id", "date_key", "posting_date",
    "debit_amount", "credit_amount", "net_amount", "reporting_amount", "account_name", "account_number",
    "account_category", "account_sub_category", "financial_statement_line", "is_revenue_account",
    "is_expense_account", "cost_center_name", "department", "division", "business_unit", "entity_name",
    "entity_country", "fiscal_year", "fiscal_quarter", "fiscal_period", "fiscal_period_name",
    "journal_type", "source_system", "created_at",
]

INVOICE_COLUMNS = [
    "invoice_id", "invoice_date", "date_key", "customer_id", "customer_name", "entity_id", "revenue_type",
    "invoice_amount", "discount_amount", "return_amount", "net_amount", "net_amount_usd", "currency_code",
    "payment_terms", "entity_name", "entity_country", "fiscal_year", "fiscal_quarter", "fiscal_period_name",
    "created_at",
]

BUDGET_COLUMNS = [
    "budget_line_id", "budget_version", "budget_date", "date_key", "account_id", "cost_center_id",
    "budget_amount", "forecast_amount", "account_name", "account_category", "cost_center_name", "division",
    "fiscal_year", "fiscal_quarter", "fiscal_period_name",
]


def journal_entry_id() -> F.Column:
    """Line key of a staged ledger row; the posting date is deliberately not part of it."""
    return surrogate_key("journal_number", "line_number", "company_code")


def enrich_dimension(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, cols: dict[str, str]) -> DataFrame:
    """Left-join ``dim`` on ``left_key = dim_key`` and copy ``cols`` (source -> output name).

    Unmatched rows keep NULL attributes; a key repeated in ``dim`` repeats the row.
    """
    d = dim.select(F.col(dim_key).alias("_k"), *[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.join(d, F.col(left_key) == F.col("_k"), "left").drop("_k")


def _with_calendar(df: DataFrame, dims: Dimensions, date_col: str, cols: list[str]) -> DataFrame:
    """Fiscal labels of the calendar day; dates outside the calendar keep NULL labels."""
    return with_calendar_labels(df, date_col, dims.cfg, cols)


def journal_fact_rows(stg: DataFrame, dims: Dimensions, deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """All journal-fact columns plus ``extracted_at`` (needed to order deliveries)."""
    gl = stg.select(
        journal_entry_id().alias("journal_entry_id"),
        F.col("account_number").alias("account_id"),
        F.col("cost_center_code").alias("cost_center_id"),
        F.col("company_code").alias("entity_id"),
        date_key("posting_date").alias("date_key"),
        "posting_date",
        "debit_amount",
        "credit_amount",
        (F.col("debit_amount") - F.col("credit_amount")).alias("net_amount"),
        "currency_code",
        "journal_type",
        "source_system",
        "created_at",
        "extracted_at",
    )
    gl = enrich_dimension(deal(gl), dims.accounts, "account_id", "account_id", {
        "account_name": "account_name",
        "account_number": "account_number",
        "account_category": "account_category",
        "account_sub_category": "account_sub_category",
        "financial_statement": "financial_statement_line",
        "is_revenue_account": "is_revenue_account",
        "is_expense_account": "is_expense_account",
    })
    gl = enrich_dimension(gl, dims.cost_centers, "cost_center_id", "cost_center_id", {
        "cost_center_name": "cost_center_name",
        "department": "department",
        "division": "division",
        "business_unit": "business_unit",
    })
    gl = enrich_dimension(gl, dims.entities, "entity_id", "entity_id", {
        "entity_name": "entity_name",
        "entity_country": "entity_country",
    })
    gl = _with_calendar(gl, dims, "posting_date", ["fiscal_year", "fiscal_quarter", "fiscal_period", "fiscal_period_name"])
    gl = join_rate(gl, dims.rates, "currency_code", "posting_date")
    gl = gl.withColumn("reporting_amount", converted(F.col("net_amount"), F.col("exchange_rate")))
    return gl.select(*JOURNAL_COLUMNS, "extracted_at")


def fct_journal_entries(stg: DataFrame, dims: Dimensions) -> DataFrame:
    return journal_fact_rows(stg, dims).select(*JOURNAL_COLUMNS)


def invoice_fact_rows(stg: DataFrame, dims: Dimensions, deal: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """All invoice-fact columns plus ``extracted_at``."""
    inv = stg.select(
        F.col("invoice_number").alias("invoice_id"),
        "invoice_date",
        date_key("invoice_date").alias("date_key"),
        "customer_id",
        "customer_name",
        F.col("company_code").alias("entity_id"),
        "revenue_type",
        "invoice_amount",
        "discount_amount",
        "return_amount",
        (F.col("invoice_amount") - F.col("discount_amount") - F.col("return_amount")).alias("net_amount"),
        "currency_code",
        "payment_terms",
        "created_at",
        "extracted_at",
    )
    inv = enrich_dimension(deal(inv), dims.entities, "entity_id", "entity_id", {
        "entity_name": "entity_name",
        "entity_country": "entity_country",
    })
    inv = _with_calendar(inv, dims, "invoice_date", ["fiscal_year", "fiscal_quarter", "fiscal_period_name"])
    inv = join_rate(inv, dims.rates, "currency_code", "invoice_date")
    inv = inv.withColumn("net_amount_usd", converted(F.col("net_amount"), F.col("exchange_rate")))
    return inv.select(*INVOICE_COLUMNS, "extracted_at")


def fct_invoices(stg: DataFrame, dims: Dimensions) -> DataFrame:
    return invoice_fact_rows(stg, dims).select(*INVOICE_COLUMNS)


def fct_budget(stg: DataFrame, dims: Dimensions) -> DataFrame:
    """All budget versions, unconverted; the currency is not carried."""
    bud = stg.select(
        F.col("budget_id").alias("budget_line_id"),
        "budget_version",
        F.col("fiscal_period_start").alias("budget_date"),
        date_key("fiscal_period_start").alias("date_key"),
        F.col("account_number").alias("account_id"),
        F.col("cost_center_code").alias("cost_center_id"),
        "budget_amount",
        "forecast_amount",
    )
    bud = enrich_dimension(bud, dims.accounts, "account_id", "account_id", {
        "account_name": "account_name",
        "account_category": "account_category",
    })
    bud = enrich_dimension(bud, dims.cost_centers, "cost_center_id", "cost_center_id", {
        "cost_center_name": "cost_center_name",
        "division": "division",
    })
    bud = _with_calendar(bud, dims, "budget_date", ["fiscal_year", "fiscal_quarter", "fiscal_period_name"])
    return bud.select(*BUDGET_COLUMNS)
