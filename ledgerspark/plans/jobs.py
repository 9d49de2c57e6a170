"""Named jobs: each reads a folder of raw extracts and returns a DataFrame.

Report jobs return lazy results; build jobs store their table (under the
session's shared folder unless a target is given), run the table's tests and
return the stored table read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import FinanceConfig, default_config
from ledgerspark.functions import trim_spaces
from ledgerspark.operators import cumulative, exports, history, quality, reports
from ledgerspark.operators.calendar import label_fiscal_periods as _label_dates
from ledgerspark.operators.facts import INVOICE_COLUMNS, JOURNAL_COLUMNS, journal_entry_id
from ledgerspark.operators.fx import convert_currency
from ledgerspark.operators.incremental import refresh_fact, replace_fact
from ledgerspark.operators.metrics import query_metrics
from ledgerspark.operators.replay import plan_replay, replay_final, replay_load_history, replay_missed
from ledgerspark.plans.model import FinanceModel
from ledgerspark.session import fresh_dir, steady_dir
from ledgerspark.sources.raw import load_seed, read_source
from ledgerspark.sources.sinks import export_report, read_by_month, write_table
from ledgerspark.sources.staged import read_whole


def _model(spark: SparkSession, location: str, cfg: FinanceConfig | None = None) -> FinanceModel:
    return FinanceModel(spark, location, cfg)


# ---------------------------------------------------------------- staging


def stage_gl_journal_entries(spark: SparkSession, location: str) -> DataFrame:
    """Raw ledger lines with codes trimmed, currency upper-cased and amounts zero-filled."""
    return _model(spark, location).stg_gl


def stage_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Raw invoice rows with text trimmed, currency upper-cased and amounts zero-filled."""
    return _model(spark, location).stg_invoices


def stage_budget(spark: SparkSession, location: str) -> DataFrame:
    """Raw budget lines with codes trimmed, currency upper-cased and amounts zero-filled."""
    return _model(spark, location).stg_budget


def stage_fx_rates(spark: SparkSession, location: str) -> DataFrame:
    """Raw exchange rates with both currencies and the rate type trimmed and upper-cased."""
    return _model(spark, location).stg_fx


def journal_entry_keys(spark: SparkSession, location: str) -> DataFrame:
    """The hashed line key of every staged ledger line."""
    stg = _model(spark, location).stg_gl
    return stg.select("journal_number", "line_number", "company_code", journal_entry_id().alias("journal_entry_id"))


def label_fiscal_periods(spark: SparkSession, location: str) -> DataFrame:
    """Fiscal labels computed from every distinct posting date, in or out of the calendar."""
    m = _model(spark, location)
    return _label_dates(m.raw("raw_gl_journal_entries"), "posting_date", m.cfg)


# ---------------------------------------------------------------- dimensions


def _store_with_tests(df: DataFrame, target: str, model: str, unique=(), not_null=()) -> DataFrame:
    stored = write_table(df, target)
    quality.key_test_results(model, stored, unique, not_null).write.mode("overwrite").parquet(f"{target}_tests")
    return stored


def build_dim_chart_of_accounts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Store the account dimension (active accounts) and test its key."""
    m = _model(spark, location)
    target = target or fresh_dir(spark, "dim_chart_of_accounts")
    return _store_with_tests(m.dims.accounts, target, "build_dim_chart_of_accounts", ["account_id"], ["account_id"])


def build_dim_cost_center(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Store the cost-center dimension (active cost centers, trimmed codes) and test its key."""
    m = _model(spark, location)
    target = target or fresh_dir(spark, "dim_cost_center")
    return _store_with_tests(m.dims.cost_centers, target, "build_dim_cost_center", ["cost_center_id"], ["cost_center_id"])


def build_dim_legal_entity(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Store the legal-entity dimension (every entity, trimmed codes) and test its key."""
    m = _model(spark, location)
    target = target or fresh_dir(spark, "dim_legal_entity")
    return _store_with_tests(m.dims.entities, target, "build_dim_legal_entity", ["entity_id"], ["entity_id"])


def build_fiscal_calendar(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """The fiscal calendar: one row per day of the time spine with fiscal labels and period flags."""
    cfg = default_config() if as_of is None else default_config().with_as_of(as_of)
    return _model(spark, location, cfg).dims.calendar


def build_time_spine(spark: SparkSession, location: str) -> DataFrame:
    """One row per day from the start of the time spine up to, not including, its end."""
    from ledgerspark.operators.calendar import time_spine

    cfg = default_config()
    return time_spine(spark, cfg.spine_start, cfg.spine_end)


def load_account_category_seed(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Read the account-range lookup with its declared schema and store it."""
    seed = load_seed(spark, f"{location.rstrip('/')}/account_category_mapping.parquet")
    target = target or fresh_dir(spark, "account_category_mapping")
    return write_table(seed, target)


# ---------------------------------------------------------------- facts


def _store_fact(df: DataFrame, target: str, date_col: str, columns: list[str]) -> DataFrame:
    replace_fact(df, target, date_col)
    return read_by_month(df.sparkSession, target, columns)


def build_journal_fact(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Full build of the journal-line fact, stored by posting month, then tested."""
    m = _model(spark, location)
    target = target or fresh_dir(spark, "fct_journal_entries")
    stored = _store_fact(m.journal, target, "posting_date", JOURNAL_COLUMNS)
    journal_tests(m, stored).write.mode("overwrite").parquet(f"{target}_tests")
    return stored


def journal_tests(m: FinanceModel, journal: DataFrame) -> DataFrame:
    """Key, not-null and relationship test results of a journal fact, one row per test."""
    keys = quality.key_test_results(
        "build_journal_fact", journal, ["journal_entry_id"], ["journal_entry_id", "posting_date", "account_id"]
    )
    rel = journal_relationship_failures(m, journal).groupBy("test").agg(F.count(F.lit(1)).alias("failures"))
    rel = rel.select(F.lit("build_journal_fact").alias("model"), F.col("test").alias("column_name"), F.lit("relationships").alias("test"), "failures")
    return keys.unionByName(rel.withColumn("status", F.lit("fail")))


def build_invoice_fact(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Full build of the invoice fact, stored by invoice month, then tested."""
    m = _model(spark, location)
    target = target or fresh_dir(spark, "fct_invoices")
    stored = _store_fact(m.invoices, target, "invoice_date", INVOICE_COLUMNS)
    quality.key_test_results("build_invoice_fact", stored, ["invoice_id"], ["invoice_id", "invoice_date"]).write.mode(
        "overwrite"
    ).parquet(f"{target}_tests")
    return stored


def build_budget_fact(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Replace the stored budget fact in full (every version, unconverted)."""
    m = _model(spark, location)
    target = target or fresh_dir(spark, "fct_budget")
    return _store_with_tests(m.budget, target, "build_budget_fact", ["budget_line_id"], ["budget_line_id"])


def convert_invoice_currency(spark: SparkSession, location: str) -> DataFrame:
    """Invoice net amounts converted with exactly one first-of-month rate per row."""
    m = _model(spark, location)
    inv = m.stg_invoices.withColumn(
        "net_amount", F.col("invoice_amount") - F.col("discount_amount") - F.col("return_amount")
    )
    out = convert_currency(inv, m.stg_fx, "net_amount", "currency_code", "invoice_date", "net_amount_usd", m.cfg.reporting_currency)
    return out.select("invoice_number", "invoice_date", "currency_code", "net_amount", "exchange_rate", "net_amount_usd")


def convert_journal_currency(spark: SparkSession, location: str) -> DataFrame:
    """Ledger net amounts converted with exactly one first-of-month rate per line."""
    m = _model(spark, location)
    gl = m.stg_gl.withColumn("net_amount", F.col("debit_amount") - F.col("credit_amount"))
    out = convert_currency(gl, m.stg_fx, "net_amount", "currency_code", "posting_date", "reporting_amount", m.cfg.reporting_currency)
    return out.select(
        "journal_number", "line_number", "company_code", "posting_date", "currency_code", "net_amount",
        "exchange_rate", "reporting_amount",
    )


# ---------------------------------------------------------------- incremental history


def _journal_replay(m: FinanceModel):
    keys = m.stg_gl.select(journal_entry_id().alias("journal_entry_id"), "posting_date", "extracted_at")
    return plan_replay(keys, "journal_entry_id", "posting_date", m.cfg.lookback_days)


def _store_refreshed(fact: DataFrame, target: str, date_col: str, tests) -> DataFrame:
    """Store a replayed fact by month with its test results beside it, and return it read back."""
    replace_fact(fact, target, date_col)
    stored = read_by_month(fact.sparkSession, target, fact.columns)
    write_table(tests(stored), f"{target}_tests")
    return stored


def refresh_journal_fact(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The journal fact after replaying every daily load of the extract history.

    Each extraction day is one load with a lookback on posting date, an upsert
    by line key and new columns appended; see :mod:`ledgerspark.operators.replay`.
    """
    m = _model(spark, location)
    plan = _journal_replay(m)
    fact = replay_final(m.journal_rows, plan, "journal_entry_id", "posting_date").select(*JOURNAL_COLUMNS)
    target = target or fresh_dir(spark, "fct_journal_entries")
    return _store_refreshed(fact, target, "posting_date", lambda stored: journal_tests(m, stored))


def refresh_invoice_fact(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The invoice fact after replaying every daily load: lookback on invoice date, upsert by invoice id, new columns ignored."""
    m = _model(spark, location)
    keys = m.stg_invoices.select(F.col("invoice_number").alias("invoice_id"), "invoice_date", "extracted_at")
    plan = plan_replay(keys, "invoice_id", "invoice_date", m.cfg.lookback_days)
    fact = replay_final(m.invoice_rows, plan, "invoice_id", "invoice_date").select(*INVOICE_COLUMNS)
    target = target or fresh_dir(spark, "fct_invoices")
    return _store_refreshed(fact, target, "invoice_date", _invoice_tests)


def _invoice_tests(invoices: DataFrame) -> DataFrame:
    return quality.key_test_results("build_invoice_fact", invoices, ["invoice_id"], ["invoice_id", "invoice_date"])


def missed_backdated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Ledger lines the daily loads never store: every delivery arrived dated before the cutoff."""
    m = _model(spark, location)
    plan = _journal_replay(m)
    keys = m.stg_gl.select(journal_entry_id().alias("journal_entry_id"), "posting_date", "extracted_at")
    return replay_missed(keys, plan, "journal_entry_id", "posting_date")


def backfill_journal_fact(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Rebuild the stored journal fact month by month; a call after a stop goes on where it ended."""
    from ledgerspark.operators.backfill import backfill_by_month

    m = _model(spark, location)
    target = target or steady_dir(spark, "fct_journal_entries_backfill", location)
    backfill_by_month(m.journal_rows_by_month.select(*JOURNAL_COLUMNS), target, "posting_date", dealt=True)
    return read_by_month(spark, target, JOURNAL_COLUMNS)


def _history(spark: SparkSession, location: str) -> DataFrame:
    return history.snapshot_history(read_source(spark, location, "raw_chart_of_accounts_extracts"))


def snapshot_chart_of_accounts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Type-2 history of the chart of accounts over all monthly extracts, stored whole."""
    target = target or fresh_dir(spark, "snap_chart_of_accounts")
    return write_table(_history(spark, location), target)


def accounts_as_of(spark: SparkSession, location: str, moment: dt.datetime = dt.datetime(2024, 6, 30, 23, 59, 59)) -> DataFrame:
    """The chart-of-accounts versions valid at ``moment``, one row per account number."""
    return history.accounts_as_of(_history(spark, location), moment)


def account_change_log(spark: SparkSession, location: str) -> DataFrame:
    """One row per new version of an account: old and new name, category and active flag."""
    return history.account_change_log(_history(spark, location))


# ---------------------------------------------------------------- period to date


def revenue_ytd(spark: SparkSession, location: str) -> DataFrame:
    """Daily calendar-year-to-date net revenue, carried forward over days without invoices."""
    m = _model(spark, location)
    return cumulative.period_to_date(m.invoices, m.cfg, "year", name="revenue_ytd")


def revenue_qtd(spark: SparkSession, location: str) -> DataFrame:
    """Daily calendar-quarter-to-date net revenue, carried forward over days without invoices."""
    m = _model(spark, location)
    return cumulative.period_to_date(m.invoices, m.cfg, "quarter", name="revenue_qtd")


def revenue_ytd_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Year-to-date revenue at month grain: each month's first daily value."""
    return cumulative.at_grain(revenue_ytd(spark, location), "revenue_ytd", "month")


def revenue_ytd_by_entity(spark: SparkSession, location: str) -> DataFrame:
    """Daily calendar-year-to-date net revenue per legal entity name."""
    m = _model(spark, location)
    return cumulative.period_to_date(m.invoices, m.cfg, "year", by=["entity_name"], name="revenue_ytd")


# ---------------------------------------------------------------- reports


def _saved(report: DataFrame, name: str, root: str | None) -> DataFrame:
    """Store a report as table ``name`` under ``root``, or in a new folder, and return it read back."""
    return export_report(report, root or fresh_dir(report.sparkSession, "reports"), name)


def monthly_pnl(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly profit and loss: invoice revenue aligned with ledger COGS, operating expenses, D&A and net income."""
    return _saved(reports.monthly_pnl(_model(spark, location).facts), "monthly_pnl", root)


def quarterly_pnl(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Profit and loss by calendar quarter, with the monthly metrics except D&A."""
    return _saved(reports.quarterly_pnl(_model(spark, location).facts), "quarterly_pnl", root)


def yearly_pnl(spark: SparkSession, location: str) -> DataFrame:
    """Profit and loss by calendar year, with all the monthly metrics."""
    return reports.yearly_pnl(_model(spark, location).facts)


def balance_sheet(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly current assets and liabilities movement, working capital, receivables and days sales outstanding."""
    return _saved(reports.balance_sheet_metrics(_model(spark, location).facts), "balance_sheet", root)


def revenue_analysis(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly revenue by revenue type, customer and entity with invoice and customer counts."""
    return _saved(reports.revenue_analysis(_model(spark, location).facts), "revenue_analysis", root)


def revenue_by_quarter(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Revenue by fiscal year, fiscal quarter and revenue type with invoice and customer counts."""
    return _saved(reports.revenue_by_quarter(_model(spark, location).facts), "revenue_by_quarter", root)


def revenue_by_entity(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly revenue by legal entity, fiscal labels and invoice currency."""
    return _saved(reports.revenue_by_entity(_model(spark, location).facts), "revenue_by_entity", root)


def weekly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Weekly (Monday start) net revenue with invoice and distinct customer counts."""
    return reports.weekly_revenue(_model(spark, location).facts)


def gl_by_department(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly ledger totals by cost center, division and account category."""
    return _saved(reports.gl_by_department(_model(spark, location).facts), "gl_by_department", root)


def gl_by_entity(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly ledger totals by legal entity, country, fiscal labels and account category."""
    return _saved(reports.gl_by_entity(_model(spark, location).facts), "gl_by_entity", root)


def gl_by_account(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly ledger movement and distinct line counts by account and fiscal labels."""
    return _saved(reports.gl_by_account(_model(spark, location).facts), "gl_by_account", root)


def gl_detail(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """The widest ledger export: thirteen grouping keys with converted movement and distinct lines."""
    return _saved(reports.gl_detail(_model(spark, location).facts), "gl_detail", root)


def gl_by_cost_center(spark: SparkSession, location: str) -> DataFrame:
    """Monthly ledger totals by the staged cost-center code, matched or not."""
    return reports.gl_by_cost_center(_model(spark, location).facts)


def opex_detail(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly operating expenses and D&A by cost center, department, division and account name."""
    return _saved(reports.opex_detail(_model(spark, location).facts), "opex_detail", root)


def balance_sheet_by_entity(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly balance-sheet movement by legal entity and country."""
    return _saved(reports.balance_sheet_by_entity(_model(spark, location).facts), "balance_sheet_by_entity", root)


def budget_variance(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly budget and forecast totals by cost center, division and account category, all versions added."""
    return _saved(reports.budget_variance_report(_model(spark, location).facts), "budget_variance", root)


def budget_by_account(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Monthly budget and forecast totals by account, cost center, fiscal labels and version."""
    return _saved(reports.budget_by_account(_model(spark, location).facts), "budget_by_account", root)


def budget_vs_actual_by_account(spark: SparkSession, location: str) -> DataFrame:
    """Monthly converted actuals against budget totals per account, with variance and variance percent."""
    return reports.budget_vs_actual(_model(spark, location).facts, "account")


def budget_vs_actual_by_cost_center(spark: SparkSession, location: str) -> DataFrame:
    """Monthly converted actuals against budget totals per cost center, with variance and variance percent."""
    return reports.budget_vs_actual(_model(spark, location).facts, "cost_center")


def fiscal_ytd_budget_vs_actual(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """Fiscal year-to-date actuals, budget and forecast per account.

    Rows count when their date is flagged year-to-date in the fiscal calendar
    for ``as_of``: from the start of the fiscal year holding ``as_of`` through
    ``as_of``, within the calendar.
    """
    cfg = default_config() if as_of is None else default_config().with_as_of(as_of)
    m = _model(spark, location, cfg)
    s = cfg.fiscal_year_start_month
    start = dt.date(cfg.as_of.year if cfg.as_of.month >= s else cfg.as_of.year - 1, s, 1)
    lo, hi = max(start, cfg.spine_start), min(cfg.as_of, cfg.spine_end - dt.timedelta(days=1))
    where = {
        "journal": F.col("posting_date").between(F.lit(lo), F.lit(hi)),
        "budget": F.col("budget_date").between(F.lit(lo), F.lit(hi)),
    }
    out = query_metrics(m.facts, ["actual_gl", "budget_total", "forecast_total", "budget_variance", "budget_variance_pct"], by=["account"], where=where)
    return out.select(
        "account",
        F.col("actual_gl").alias("actual_ytd"),
        F.col("budget_total").alias("budget_ytd"),
        F.col("forecast_total").alias("forecast_ytd"),
        F.col("budget_variance").alias("variance"),
        F.col("budget_variance_pct").alias("variance_pct"),
    )


def pnl_by_legal_entity(spark: SparkSession, location: str) -> DataFrame:
    """Monthly profit and loss per legal entity, aligning invoice revenue and ledger costs on the entity key."""
    return reports.pnl_by_legal_entity(_model(spark, location).facts)


def dso_by_legal_entity(spark: SparkSession, location: str) -> DataFrame:
    """Monthly receivable movement, net revenue and days sales outstanding per legal entity."""
    return reports.dso_by_legal_entity(_model(spark, location).facts)


def budget_version_drift(spark: SparkSession, location: str) -> DataFrame:
    """Budget totals per month, account and version, with the change from the previous version."""
    return reports.budget_version_drift(_model(spark, location).budget)


def closing_balances(spark: SparkSession, location: str) -> DataFrame:
    """Monthly converted movement and running balance per ledger account."""
    return reports.closing_balances(_model(spark, location).journal)


def monthly_pnl_check(spark: SparkSession, location: str) -> DataFrame:
    """Ledger-only profit and loss by fiscal year and period name, for reconciling with the invoice-based report."""
    return reports.monthly_pnl_check(_model(spark, location).journal)


def ad_hoc_metrics(
    spark: SparkSession,
    location: str,
    metrics=("net_revenue", "cogs", "gross_profit", "operating_expenses", "operating_income", "entry_count", "invoice_count"),
    by=("metric_time__quarter", "legal_entity"),
    where=None,
) -> DataFrame:
    """Any metrics by any shared dimensions, time grain and filter, aligned across facts.

    The default request is quarterly profit and loss with line and invoice
    counts per legal entity.
    """
    return query_metrics(_model(spark, location).facts, list(metrics), by=list(by), where=where)


def approx_active_customers(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month and entity (about 1% error)."""
    inv = _model(spark, location).invoices
    return inv.groupBy(F.trunc("invoice_date", "month").alias("metric_time__month"), "entity_name").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_estimate")
    )


def approx_entry_count(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct journal lines per month and account category (about 1% error)."""
    gl = _model(spark, location).journal
    return gl.groupBy(F.trunc("posting_date", "month").alias("metric_time__month"), "account_category").agg(
        F.approx_count_distinct("journal_entry_id", rsd).cast("double").alias("entry_count_estimate")
    )


# ---------------------------------------------------------------- tests and checks


def test_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Unique and not-null tests on fact and dimension keys; one row per test."""
    m = _model(spark, location)
    parts = [
        quality.key_test_results("build_journal_fact", m.journal, ["journal_entry_id"], ["journal_entry_id", "posting_date", "account_id"]),
        quality.key_test_results("build_invoice_fact", m.invoices, ["invoice_id"], ["invoice_id", "invoice_date"]),
        quality.key_test_results("build_budget_fact", m.budget, ["budget_line_id"], ["budget_line_id"]),
        quality.key_test_results("build_dim_chart_of_accounts", m.dims.accounts, ["account_id"], ["account_id"]),
        quality.key_test_results("build_fiscal_calendar", m.dims.calendar, ["date_key"], ["date_key"]),
        quality.key_test_results("build_dim_cost_center", m.dims.cost_centers, ["cost_center_id"], ["cost_center_id"]),
        quality.key_test_results("build_dim_legal_entity", m.dims.entities, ["entity_id"], ["entity_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def journal_relationship_failures(m: FinanceModel, journal: DataFrame) -> DataFrame:
    """Journal keys without a row in their dimension: (test, value, failing_rows)."""
    checks = [
        ("account", "account_id", m.dims.accounts, "account_id"),
        ("cost_center", "cost_center_id", m.dims.cost_centers, "cost_center_id"),
        ("entity", "entity_id", m.dims.entities, "entity_id"),
    ]
    out = None
    for name, col, parent, field in checks:
        part = quality.check_relationships(journal, col, parent, field).select(F.lit(name).alias("test"), "value", "failing_rows")
        out = part if out is None else out.unionByName(part)
    return out


def test_journal_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Journal-fact keys with no account, cost-center or entity dimension row, with the rows carrying each."""
    m = _model(spark, location)
    return journal_relationship_failures(m, m.journal)


def test_source_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Raw ledger lines missing a journal number or a posting date, one row per failed column."""
    raw = read_source(spark, location, "raw_gl_journal_entries")
    cols = ["journal_number", "line_number", "company_code", "posting_date", "extracted_at"]
    missing = raw.where(F.col("journal_number").isNull() | F.col("posting_date").isNull()).select(*cols)
    failed = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("journal_number").isNull(), F.lit("journal_number")),
                F.when(F.col("posting_date").isNull(), F.lit("posting_date")),
            )
        )
    )
    return missing.select(failed.alias("failed_column"), *cols)


def test_no_future_postings(spark: SparkSession, location: str, as_of: dt.date | None = None) -> DataFrame:
    """Journal-fact lines posted after ``as_of`` (the run date)."""
    m = _model(spark, location)
    as_of = as_of or m.cfg.as_of
    return quality.check_no_future_postings(m.journal, as_of).select(
        "journal_entry_id", "posting_date", "account_id", "entity_id", "net_amount", "reporting_amount", "created_at"
    )


def test_revenue_positive(spark: SparkSession, location: str) -> DataFrame:
    """Fiscal periods whose converted net invoice revenue is negative."""
    return quality.check_revenue_positive(_model(spark, location).invoices)


def test_fx_rate_range(spark: SparkSession, location: str, min_value: str = "0.0001", max_value: str = "1000") -> DataFrame:
    """Staged rates outside the accepted bounds; the bounds and NULL rates pass."""
    fx = _model(spark, location).stg_fx
    return quality.check_accepted_range(
        fx, "exchange_rate", F.lit(min_value).cast("decimal(18,8)"), F.lit(max_value).cast("decimal(18,8)")
    )


def unbalanced_journals(spark: SparkSession, location: str) -> DataFrame:
    """Journals whose latest-delivered lines do not balance, in transaction currency."""
    stg = _model(spark, location).stg_gl.where(F.col("journal_number").isNotNull())
    line_key = ["journal_number", "line_number", "company_code"]
    latest = stg.groupBy(*line_key).agg(
        F.max(F.struct("extracted_at", "debit_amount", "credit_amount")).alias("_r")
    )
    return (
        latest.groupBy("journal_number", "company_code")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("_r.debit_amount").cast("decimal(38,2)").alias("total_debit"),
            F.sum("_r.credit_amount").cast("decimal(38,2)").alias("total_credit"),
        )
        .withColumn("difference", (F.col("total_debit").cast("decimal(37,2)") - F.col("total_credit").cast("decimal(37,2)")).cast("decimal(38,2)"))
        .where(F.col("difference") != 0)
    )


def fx_rate_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per foreign currency and month in use: is a first-of-month rate present, missing or duplicated?"""
    m = _model(spark, location)
    rc = m.cfg.reporting_currency

    def usage(df: DataFrame, date_col: str, name: str) -> DataFrame:
        return (
            df.where(F.col("currency_code").isNotNull() & F.col(date_col).isNotNull() & (F.col("currency_code") != rc))
            .groupBy("currency_code", F.trunc(date_col, "month").alias("month"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    used = usage(m.stg_gl, "posting_date", "ledger_lines").unionByName(
        usage(m.stg_invoices, "invoice_date", "invoice_rows"), allowMissingColumns=True
    ).groupBy("currency_code", "month").agg(
        F.coalesce(F.sum("ledger_lines"), F.lit(0)).cast("long").alias("ledger_lines"),
        F.coalesce(F.sum("invoice_rows"), F.lit(0)).cast("long").alias("invoice_rows"),
    )
    rates = (
        m.stg_fx.where(F.col("to_currency") == rc)
        .groupBy(F.col("from_currency").alias("currency_code"), F.col("rate_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rate_rows"), F.count("exchange_rate").alias("_usable"))
    )
    out = used.join(rates, ["currency_code", "month"], "left")
    rate_rows = F.coalesce(F.col("rate_rows"), F.lit(0)).cast("long")
    status = F.when(F.coalesce(F.col("_usable"), F.lit(0)) == 0, "missing").when(rate_rows > 1, "duplicated").otherwise("ok")
    return out.select("currency_code", "month", "ledger_lines", "invoice_rows", rate_rows.alias("rate_rows"), status.alias("status"))


def account_range_conformance(spark: SparkSession, location: str) -> DataFrame:
    """Chart accounts against the account-range lookup: unmapped numbers and label mismatches."""
    chart = read_source(spark, location, "raw_chart_of_accounts")
    seed = load_seed(spark, f"{location.rstrip('/')}/account_category_mapping.parquet")
    digits = trim_spaces("account_number")
    n = F.when(digits.rlike("^[0-9]+$"), F.expr("try_cast(trim(account_number) as bigint)"))
    chart = chart.withColumn("_n", n)
    ranges = seed.select(
        F.col("account_range_start").alias("_lo"),
        F.col("account_range_end").alias("_hi"),
        F.col("category").alias("mapped_category"),
        F.col("financial_statement").alias("mapped_statement"),
    )
    joined = chart.join(ranges, F.col("_n").between(F.col("_lo"), F.col("_hi")), "left")

    def norm(c: str) -> F.Column:
        return F.lower(trim_spaces(c))

    unmapped = F.col("_lo").isNull()
    issues = F.array_compact(
        F.array(
            F.when(unmapped, F.lit("unmapped")),
            F.when(~unmapped & ~norm("account_category").eqNullSafe(norm("mapped_category")), F.lit("category_mismatch")),
            F.when(~unmapped & ~norm("financial_statement").eqNullSafe(norm("mapped_statement")), F.lit("statement_mismatch")),
        )
    )
    return joined.select(
        "account_number", "account_name", "account_category", "mapped_category", "mapped_statement",
        F.explode(issues).alias("issue"),
    )


# ---------------------------------------------------------------- exports and the daily run


def store_facts(m: FinanceModel, root: str) -> dict[str, DataFrame]:
    """Store the three facts under ``root`` and return them read back.

    Reports that share the facts then read stored, column-pruned parquet
    instead of rebuilding the joins from the raw extracts each time.
    """
    replace_fact(m.journal_rows_by_month.select(*JOURNAL_COLUMNS), f"{root}/fct_journal_entries", "posting_date", dealt=True)
    replace_fact(m.invoice_rows_by_month.select(*INVOICE_COLUMNS), f"{root}/fct_invoices", "invoice_date", dealt=True)
    return {
        "journal": read_by_month(m.spark, f"{root}/fct_journal_entries", JOURNAL_COLUMNS),
        "invoices": read_by_month(m.spark, f"{root}/fct_invoices", INVOICE_COLUMNS),
        "budget": write_table(m.budget, f"{root}/fct_budget"),
    }


def export_reports(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Write the fourteen saved reports as tables under ``root``, replacing earlier exports.

    The facts are built and stored once, then every report reads them.
    Returns one row per export with the row count of the stored table read back.
    """
    m = _model(spark, location)
    root = root or fresh_dir(spark, "reporting_exports")
    facts = store_facts(m, fresh_dir(spark, "export-facts"))
    counts = []
    for name, report in reports.SAVED_REPORTS.items():
        stored = export_report(report(facts), root, name)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "export_name string, row_count bigint")


def nightly_build(spark: SparkSession, location: str, root: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """The whole daily run over one folder of extracts.

    Stages the extracts, stores the dimensions and the budget fact, loads the
    journal and invoice facts incrementally into their stores (a full build on
    the first run), snapshots the chart of accounts, runs the data tests and
    renews the exported reports for the months that the loads changed.  ``as_of``
    is the run date, today unless given: it sets the calendar's period flags and
    what counts as a future posting.  Returns one row per step with the row count
    of what it stored.
    """
    m = _model(spark, location, default_config().with_as_of(as_of or dt.date.today()))
    root = (root or fresh_dir(spark, "finance")).rstrip("/")
    steps = []

    def record(step: str, df: DataFrame) -> DataFrame:
        steps.append((step, df.count()))
        return df

    record("dim_chart_of_accounts", write_table(m.dims.accounts, f"{root}/dim_chart_of_accounts"))
    record("dim_cost_center", write_table(m.dims.cost_centers, f"{root}/dim_cost_center"))
    record("dim_legal_entity", write_table(m.dims.entities, f"{root}/dim_legal_entity"))
    record("dim_fiscal_calendar", write_table(m.dims.calendar, f"{root}/dim_fiscal_calendar"))
    record("fct_budget", write_table(m.budget, f"{root}/fct_budget"))
    journal = refresh_fact(spark, f"{root}/fct_journal_entries", m.journal_rows, "journal_entry_id", "posting_date", m.cfg.lookback_days, "append_new_columns", by_month=m.journal_rows_by_month)
    record("fct_journal_entries", journal)
    record("tests:fct_journal_entries", write_table(journal_tests(m, journal.select(*JOURNAL_COLUMNS)), f"{root}/tests_journal"))
    invoices = refresh_fact(spark, f"{root}/fct_invoices", m.invoice_rows, "invoice_id", "invoice_date", m.cfg.lookback_days, None, by_month=m.invoice_rows_by_month)
    record("fct_invoices", invoices)
    record("tests:fct_invoices", write_table(_invoice_tests(invoices), f"{root}/tests_invoices"))
    snap = history.snapshot_run(
        read_whole(spark, f"{root}/snap_chart_of_accounts"), m.raw("raw_chart_of_accounts")
    )
    record("snap_chart_of_accounts", write_table(snap, f"{root}/snap_chart_of_accounts"))
    record("tests", write_table(data_tests(m, journal, invoices), f"{root}/tests"))
    stores = {"journal": f"{root}/fct_journal_entries", "invoices": f"{root}/fct_invoices"}
    exports.keep_exports_current(spark, stores, m.budget, f"{root}/reporting_exports", (m.cfg.spine_start, m.cfg.spine_end))
    for name, report in reports.SAVED_REPORTS.items():
        schema = report(m.facts).schema
        record(f"export:{name}", spark.read.schema(schema).parquet(f"{root}/reporting_exports/{name}"))
    return spark.createDataFrame(steps, "step string, row_count bigint")


def data_tests(m: FinanceModel, journal: DataFrame, invoices: DataFrame) -> DataFrame:
    """Failure counts of the tests on data rather than keys: ``test`` and ``failures``.

    Ledger lines that arrived without a journal number or posting date, stored lines
    posted after the run date, and fiscal periods with negative net revenue.
    """
    found = {
        "source_journal_number_not_null": quality.check_not_null(m.raw("raw_gl_journal_entries"), "journal_number"),
        "source_posting_date_not_null": quality.check_not_null(m.raw("raw_gl_journal_entries"), "posting_date"),
        "no_future_postings": quality.check_no_future_postings(journal, m.cfg.as_of),
        "revenue_positive": quality.check_revenue_positive(invoices),
    }
    counts = [rows.agg(F.lit(name).alias("test"), F.count("*").alias("failures")) for name, rows in found.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- load and conversion diagnostics


def journal_load_history(spark: SparkSession, location: str) -> DataFrame:
    """One row per daily load of the journal fact: what arrived and what the lookback turned away.

    ``load_number`` counts loads from 1 in extraction-day order; ``cutoff`` is the
    load's lookback cutoff (NULL for the first load, which stores everything);
    ``lines_delivered`` counts the ledger rows extracted that day and
    ``lines_behind_cutoff`` those among them dated before the cutoff or undated,
    which that load does not upsert.
    """
    m = _model(spark, location)
    plan = _journal_replay(m)
    keys = m.stg_gl.select("posting_date", "extracted_at")
    return replay_load_history(keys, plan, "posting_date")


def invoice_load_history(spark: SparkSession, location: str) -> DataFrame:
    """One row per daily load of the invoice fact: load number, extraction day, cutoff,
    invoice rows delivered that day and those among them undated or dated before the cutoff."""
    m = _model(spark, location)
    keys = m.stg_invoices.select(F.col("invoice_number").alias("invoice_id"), "invoice_date", "extracted_at")
    plan = plan_replay(keys, "invoice_id", "invoice_date", m.cfg.lookback_days)
    return replay_load_history(keys, plan, "invoice_date").withColumnsRenamed(
        {"lines_delivered": "rows_delivered", "lines_behind_cutoff": "rows_behind_cutoff"}
    )


def fx_fallback_impact(spark: SparkSession, location: str) -> DataFrame:
    """Amounts converted at the 1.0 fallback because no usable first-of-month rate exists.

    Per foreign currency and month: the ledger lines and invoice rows whose
    currency has no non-NULL rate into the reporting currency dated the first of
    their month, with the sums of their unconverted net amounts.
    """
    m = _model(spark, location)
    rc = m.cfg.reporting_currency
    usable = (
        m.stg_fx.where((F.col("to_currency") == rc) & (F.dayofmonth("rate_date") == 1) & F.col("exchange_rate").isNotNull())
        .select(F.col("from_currency").alias("currency_code"), F.col("rate_date").alias("month"))
        .distinct()
    )

    def uncovered(df: DataFrame, date_col: str, net: F.Column, rows_name: str, amount_name: str) -> DataFrame:
        used = df.where(F.col("currency_code").isNotNull() & F.col(date_col).isNotNull() & (F.col("currency_code") != rc))
        used = used.select("currency_code", F.trunc(date_col, "month").alias("month"), net.alias("_net"))
        return (
            used.join(usable, ["currency_code", "month"], "left_anti")
            .groupBy("currency_code", "month")
            .agg(F.count(F.lit(1)).alias(rows_name), F.sum("_net").cast("decimal(38,2)").alias(amount_name))
        )

    ledger = uncovered(m.stg_gl, "posting_date", F.col("debit_amount") - F.col("credit_amount"), "ledger_lines", "ledger_net_amount")
    invoices = uncovered(
        m.stg_invoices, "invoice_date",
        F.col("invoice_amount") - F.col("discount_amount") - F.col("return_amount"), "invoice_rows", "invoice_net_amount",
    )
    from ledgerspark.operators.metrics import align_on_keys

    out = align_on_keys([ledger, invoices], ["currency_code", "month"])
    return out.select(
        "currency_code",
        "month",
        F.coalesce("ledger_lines", F.lit(0)).cast("long").alias("ledger_lines"),
        F.coalesce("ledger_net_amount", F.lit(0).cast("decimal(38,2)")).alias("ledger_net_amount"),
        F.coalesce("invoice_rows", F.lit(0)).cast("long").alias("invoice_rows"),
        F.coalesce("invoice_net_amount", F.lit(0).cast("decimal(38,2)")).alias("invoice_net_amount"),
    )
