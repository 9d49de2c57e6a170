"""Jobs for month-end work: reconciling, closing, revaluing and consolidating.

Each reads a folder of raw extracts and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import DEFAULT_AS_OF, default_config
from ledgerspark.operators import closing, exports, history, intercompany, quality, revenue, statements
from ledgerspark.operators.incremental import latest_per_key, repeated_keys, replace_fact, upsert_into_months
from ledgerspark.plans.jobs import convert_invoice_currency, store_facts
from ledgerspark.plans.model import FinanceModel
from ledgerspark.session import fresh_dir
from ledgerspark.sources.raw import load_seed
from ledgerspark.sources.sinks import write_table
from ledgerspark.sources.staged import names


def reconcile_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Invoiced revenue against the revenue posted in the ledger, per month and legal entity."""
    return revenue.reconcile_revenue(FinanceModel(spark, location).facts)


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Monthly change in net revenue by new, returning, growing, shrinking and lost customers."""
    return revenue.revenue_bridge(FinanceModel(spark, location).invoices)


def _lines(m: FinanceModel) -> DataFrame:
    return closing.converted_lines(m.stg_gl, m.stg_fx, m.cfg.reporting_currency)


def changes_after_close(spark: SparkSession, location: str, close_days: int = 5) -> DataFrame:
    """Amounts of closed months that changed afterwards, per company and account."""
    return closing.changes_after_close(_lines(FinanceModel(spark, location)), close_days)


def revalue_foreign_balances(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unrealised exchange gain or loss on open foreign-currency balances at ``as_of``."""
    m = FinanceModel(spark, location)
    return closing.revalue_foreign_balances(_lines(m), m.dims.accounts, m.stg_fx, as_of, m.cfg.reporting_currency)


def age_receivables(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each company is still owed at ``as_of``, by how long it has been outstanding."""
    return statements.age_receivables(_lines(FinanceModel(spark, location)), as_of)


def cash_flow_statement(spark: SparkSession, location: str, cash_account: str = "1000") -> DataFrame:
    """Monthly change in cash per company, explained by result, working capital, investment and financing."""
    m = FinanceModel(spark, location)
    ranges = load_seed(spark, f"{m.location}/account_category_mapping.parquet")
    return statements.cash_flow_statement(_lines(m), ranges, m.raw("raw_chart_of_accounts"), cash_account)


def restate_account_groups(spark: SparkSession, location: str) -> DataFrame:
    """Monthly ledger amounts in today's account groups, beside those valid when the lines were posted."""
    m = FinanceModel(spark, location)
    return statements.restate_account_groups(_lines(m), history.snapshot_history(m.raw("raw_chart_of_accounts_extracts")))


def constant_currency_growth(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue growth over the year before per invoice currency: real growth and the effect of exchange rates."""
    m = FinanceModel(spark, location)
    return revenue.constant_currency_growth(convert_invoice_currency(spark, location), m.stg_fx, as_of, m.cfg.reporting_currency)


def intercompany_movement(spark: SparkSession, location: str) -> DataFrame:
    """Monthly postings of intercompany entities against each counterpart, beside the counterpart's own."""
    m = FinanceModel(spark, location)
    return intercompany.intercompany_movement(m.journal, m.raw("raw_gl_trading_partners"), m.dims.entities)


def consolidate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Monthly ledger totals per consolidation group, less what its entities posted against each other."""
    m = FinanceModel(spark, location)
    return intercompany.consolidate_groups(m.journal, m.raw("raw_gl_trading_partners"), m.dims.entities)


def run_data_tests(spark: SparkSession, location: str, root: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Store the model's tables, run every data test on them and store the outcomes with the run date.

    Returns one row per test with its number of failures and ``pass`` or ``fail``.  The
    outcomes are table ``data_tests`` under ``root``.
    """
    m = FinanceModel(spark, location, default_config().with_as_of(as_of))
    root = (root or fresh_dir(spark, "tested")).rstrip("/")
    facts = store_facts(m, root)
    dims = {name: write_table(getattr(m.dims, name), f"{root}/dim_{name}") for name in ("accounts", "calendar", "cost_centers", "entities")}
    keys = [
        ("build_journal_fact", facts["journal"], "journal_entry_id", ["posting_date", "account_id"]),
        ("build_invoice_fact", facts["invoices"], "invoice_id", ["invoice_date"]),
        ("build_budget_fact", facts["budget"], "budget_line_id", []),
        ("build_dim_chart_of_accounts", dims["accounts"], "account_id", []),
        ("build_fiscal_calendar", dims["calendar"], "date_key", []),
        ("build_dim_cost_center", dims["cost_centers"], "cost_center_id", []),
        ("build_dim_legal_entity", dims["entities"], "entity_id", []),
    ]
    outcomes = [quality.key_test_results(model, table, [key], [key, *filled]).drop("status") for model, table, key, filled in keys]

    def outcome(model: str, column: str, test: str, failures: DataFrame, count=F.count("*")) -> None:
        named = [F.lit(text).alias(name) for text, name in ((model, "model"), (column, "column_name"), (test, "test"))]
        outcomes.append(failures.agg(F.coalesce(count, F.lit(0)).cast("long").alias("failures")).select(*named, "failures"))

    for column in ("journal_number", "posting_date"):
        outcome("raw_gl_journal_entries", column, "not_null", quality.check_not_null(m.raw("raw_gl_journal_entries"), column))
    for column, dim in (("account_id", "accounts"), ("cost_center_id", "cost_centers"), ("entity_id", "entities")):
        orphans = quality.check_relationships(facts["journal"], column, dims[dim], column)
        outcome("build_journal_fact", column, "relationships", orphans, F.sum("failing_rows"))
    outcome("build_journal_fact", "posting_date", "no_future_postings", quality.check_no_future_postings(facts["journal"], as_of))
    outcome("build_invoice_fact", "net_amount_usd", "revenue_positive", quality.check_revenue_positive(facts["invoices"]))
    results = reduce(DataFrame.unionByName, outcomes).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    return write_table(results.withColumn("run_date", F.lit(as_of)), f"{root}/data_tests").drop("run_date")


def refresh_exports(spark: SparkSession, location: str, since: dt.datetime = dt.datetime(2025, 12, 1), root: str | None = None) -> DataFrame:
    """Bring the stored reports up to date after a load, and list the periods that it changed.

    The load is every ledger and invoice row extracted at or after ``since``.  Exports stored under ``root`` are those of the
    time before it; if there are none yet, they are written first.  Returns the export, the period, and how many of its rows went and came.
    """
    m = FinanceModel(spark, location)
    facts = exports.store_facts_by_month({"journal": m.journal_rows_by_month, "invoices": m.invoice_rows_by_month}, fresh_dir(spark, "export-facts"))
    loaded = F.col("extracted_at") >= F.lit(since.isoformat(" ")).cast(facts["journal"].schema["extracted_at"].dataType)
    root = root or fresh_dir(spark, "reporting_exports")
    if not names(spark, root):
        before = {name: rows.where(F.coalesce(~loaded, F.lit(True))) for name, rows in facts.items()}
        exports.store_exports(before | {"budget": m.budget}, root)
    changes = exports.renew_exports(facts, root, F.coalesce(loaded, F.lit(False)))
    return spark.createDataFrame(changes, "export_name string, period date, removed_rows bigint, added_rows bigint")


def repeated_after_load(spark: SparkSession, location: str, since: dt.datetime = dt.datetime(2025, 12, 1), target: str | None = None) -> DataFrame:
    """Ledger lines that the months changed by a load hold more than once, there or in any other month.

    The load is every line extracted at or after ``since``; the fact without it holds every delivery, as a first load
    stores them.  Only the changed months, and others that hold one of their keys, are read for the check.
    """
    m = FinanceModel(spark, location)
    loaded = F.coalesce(F.col("extracted_at") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz"), F.lit(False))
    target = target or fresh_dir(spark, "loaded-journal")
    replace_fact(m.journal_rows_by_month.where(~loaded), target, "posting_date", dealt=True)
    months = upsert_into_months(spark, target, latest_per_key(m.journal_rows_by_key.where(loaded), "journal_entry_id"), "journal_entry_id", "posting_date")
    return repeated_keys(spark, target, "journal_entry_id", months).withColumnRenamed("count", "stored_rows")
