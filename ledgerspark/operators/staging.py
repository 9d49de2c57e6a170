"""Row-wise cleaning of raw extracts.

Staging never drops, deduplicates or casts: each output row is one input row
with text trimmed of U+0020 spaces, currency codes upper-cased and missing
amounts zero-filled.  Applying a staging function to its own output changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import ascii_upper, trim_spaces


# Account-number ranges (inclusive, compared as text) flagged as revenue and as expense.
REVENUE_ACCOUNTS = ("4000", "4999")
EXPENSE_ACCOUNTS = ("6000", "8999")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c)


def _t(c: str) -> F.Column:
    return trim_spaces(c).alias(c)


def _tu(c: str) -> F.Column:
    return ascii_upper(trim_spaces(c)).alias(c)


def stg_gl_journal_entries(raw: DataFrame) -> DataFrame:
    return raw.select(
        _t("journal_number"),
        F.col("line_number"),
        _t("company_code"),
        F.col("posting_date"),
        _t("account_number"),
        _t("cost_center_code"),
        _zero("debit_amount"),
        _zero("credit_amount"),
        _tu("currency_code"),
        _t("journal_type"),
        _t("description"),
        _t("source_system"),
        F.col("created_at"),
        F.col("extracted_at"),
    )


def stg_invoices(raw: DataFrame) -> DataFrame:
    return raw.select(
        _t("invoice_number"),
        F.col("invoice_date"),
        _t("customer_id"),
        _t("customer_name"),
        _t("company_code"),
        _t("revenue_type"),
        _zero("invoice_amount"),
        _zero("discount_amount"),
        _zero("return_amount"),
        _tu("currency_code"),
        _t("payment_terms"),
        F.col("created_at"),
        F.col("extracted_at"),
    )


def stg_budget(raw: DataFrame) -> DataFrame:
    return raw.select(
        _t("budget_id"),
        _t("budget_version"),
        F.col("fiscal_period_start"),
        _t("account_number"),
        _t("cost_center_code"),
        _zero("budget_amount"),
        _zero("forecast_amount"),
        _tu("currency_code"),
    )


def stg_fx_rates(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("rate_date"),
        _tu("from_currency"),
        _tu("to_currency"),
        F.col("exchange_rate"),
        _tu("rate_type"),
    )


def stg_chart_of_accounts(raw: DataFrame) -> DataFrame:
    """Active accounts only.

    ``account_id`` is the number exactly as stored, untrimmed, while
    ``account_number`` is trimmed; a padded master row therefore never matches
    a (trimmed) ledger account.  The revenue and expense flags compare the
    untrimmed number as text: '4000'..'4999' is revenue and '6000'..'8999' is
    expense, so '45' counts as revenue and ' 4500' does not; COGS accounts are
    not expenses.
    """
    num = F.col("account_number")
    return raw.filter(F.col("is_active")).select(
        num.alias("account_id"),
        trim_spaces(num).alias("account_number"),
        _t("account_name"),
        F.upper(trim_spaces("account_category")).alias("account_category"),
        _t("account_sub_category"),
        _t("financial_statement"),
        F.upper(trim_spaces("normal_balance")).alias("normal_balance"),
        F.coalesce(num.between(*REVENUE_ACCOUNTS), F.lit(False)).alias("is_revenue_account"),
        F.coalesce(num.between(*EXPENSE_ACCOUNTS), F.lit(False)).alias("is_expense_account"),
        F.col("is_active"),
    )


def stg_cost_centers(raw: DataFrame) -> DataFrame:
    code = trim_spaces("cost_center_code")
    return raw.filter(F.col("is_active")).select(
        code.alias("cost_center_id"),
        code.alias("cost_center_code"),
        _t("cost_center_name"),
        _t("department"),
        _t("division"),
        _t("business_unit"),
        _t("cost_center_owner"),
    )


def stg_legal_entities(raw: DataFrame) -> DataFrame:
    """All entities, active or not; intercompany entities are kept."""
    code = trim_spaces("entity_code")
    return raw.select(
        code.alias("entity_id"),
        code.alias("entity_code"),
        _t("entity_name"),
        _t("entity_country"),
        _tu("entity_currency"),
        F.col("is_intercompany"),
        _t("consolidation_group"),
    )
