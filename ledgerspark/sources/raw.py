"""Declared schemas of the raw finance extracts and the seed lookup.

Extracts are read with these schemas rather than inferred, so a file whose
column types drift fails loudly instead of silently changing the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_MONEY = T.DecimalType(18, 2)
_RATE = T.DecimalType(18, 8)
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_INT = T.IntegerType()
_BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_CHART_COLUMNS = (
    ("account_number", _S),
    ("account_name", _S),
    ("account_category", _S),
    ("account_sub_category", _S),
    ("financial_statement", _S),
    ("normal_balance", _S),
    ("is_active", _BOOL),
    ("updated_at", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_gl_journal_entries": _schema(
        ("journal_number", _S),
        ("line_number", _INT),
        ("company_code", _S),
        ("posting_date", _DATE),
        ("account_number", _S),
        ("cost_center_code", _S),
        ("debit_amount", _MONEY),
        ("credit_amount", _MONEY),
        ("currency_code", _S),
        ("journal_type", _S),
        ("description", _S),
        ("source_system", _S),
        ("created_at", _TS),
        ("extracted_at", _TS),
    ),
    "raw_gl_trading_partners": _schema(
        ("journal_number", _S),
        ("line_number", _INT),
        ("company_code", _S),
        ("partner_company_code", _S),
        ("extracted_at", _TS),
    ),
    "raw_invoices": _schema(
        ("invoice_number", _S),
        ("invoice_date", _DATE),
        ("customer_id", _S),
        ("customer_name", _S),
        ("company_code", _S),
        ("revenue_type", _S),
        ("invoice_amount", _MONEY),
        ("discount_amount", _MONEY),
        ("return_amount", _MONEY),
        ("currency_code", _S),
        ("payment_terms", _S),
        ("created_at", _TS),
        ("extracted_at", _TS),
    ),
    "raw_budget": _schema(
        ("budget_id", _S),
        ("budget_version", _S),
        ("fiscal_period_start", _DATE),
        ("account_number", _S),
        ("cost_center_code", _S),
        ("budget_amount", _MONEY),
        ("forecast_amount", _MONEY),
        ("currency_code", _S),
    ),
    "raw_chart_of_accounts": _schema(*_CHART_COLUMNS),
    "raw_chart_of_accounts_extracts": _schema(("extract_date", _DATE), *_CHART_COLUMNS),
    "raw_cost_centers": _schema(
        ("cost_center_code", _S),
        ("cost_center_name", _S),
        ("department", _S),
        ("division", _S),
        ("business_unit", _S),
        ("cost_center_owner", _S),
        ("is_active", _BOOL),
    ),
    "raw_legal_entities": _schema(
        ("entity_code", _S),
        ("entity_name", _S),
        ("entity_country", _S),
        ("entity_currency", _S),
        ("is_intercompany", _BOOL),
        ("consolidation_group", _S),
    ),
    "raw_fx_rates": _schema(
        ("rate_date", _DATE),
        ("from_currency", _S),
        ("to_currency", _S),
        ("exchange_rate", _RATE),
        ("rate_type", _S),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

SEED_SCHEMA = T.StructType(
    [
        T.StructField("account_range_start", _INT, False),
        T.StructField("account_range_end", _INT, False),
        T.StructField("category", _S, False),
        T.StructField("financial_statement", _S, False),
    ]
)


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one raw extract, stored as ``{location}/{name}.parquet``."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, location: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_source(spark, location, n) for n in (names or RAW_TABLES)}


def load_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load the account-range lookup with its declared schema.

    CSV files are parsed in FAILFAST mode, so a bound that is not an integer is
    an error rather than a NULL.  Parquet files are read with the same schema.
    """
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(SEED_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in SEED_SCHEMA.fields])
    return spark.read.schema(nullable).parquet(path)
