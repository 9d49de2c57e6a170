"""Small raw extracts built by the tests.

The worked example is a ten-line ledger with five invoices, four rates and
two budget lines over a sixteen-account chart; all of it is made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.sources.raw import RAW_SCHEMAS

D = dt.date
TS = dt.datetime(2025, 1, 1)

# idx, account number, title, category, normal side (made-up chart for the tests)
ACCOUNTS = [
    ("1000", "Cash", "Current Assets", "Debit"),
    ("1200", "Accounts Receivable", "Current Assets", "Debit"),
    ("1500", "Equipment", "Non-Current Assets", "Debit"),
    ("1590", "Accumulated Depreciation", "Non-Current Assets", "Credit"),
    ("2000", "Accounts Payable", "Current Liabilities", "Credit"),
    ("2500", "Long-Term Debt", "Non-Current Liabilities", "Credit"),
    ("3000", "Common Stock", "Equity", "Credit"),
    ("4000", "Product Revenue", "Revenue", "Credit"),
    ("5000", "Cost of Goods Sold", "COGS", "Debit"),
    ("6000", "Salaries", "Operating Expense", "Debit"),
    ("6500", "Depreciation Expense", "Operating Expense", "Debit"),
    ("6600", "Software AMORTIZATION", "Operating Expense", "Debit"),
    ("7000", "Retired Program", "Operating Expense", "Debit"),
    ("9000", "Interest Income", "Other Income", "Credit"),
    ("9100", "Interest Expense", "Other Expense", "Debit"),
    ("9500", "Income Tax", "Tax", "Debit"),
]


def chart_rows(updated_at=TS):
    return [
        (
            num,
            f"{title} ",
            cat,
            f"Group {num[:2]}",
            "Balance Sheet" if num < "4000" else "Income Statement",
            side,
            num != "7000",
            updated_at,
        )
        for num, title, cat, side in ACCOUNTS
    ]


def cost_center_rows():
    return [
        ("CC1 ", "Berlin", "Dept 1", "EUROPE", "BU1", "Owner 1", True),
        ("CC24 ", "Lima", "Dept 4", "AMERICA", "BU0", "Owner 24", False),
    ]


def entity_rows():
    return [
        ("E0", "AFRICA Ltd", "US", "usd", False, "G0"),
        ("E1", "AMERICA Ltd", "DE", " eur", False, "G1"),
        ("E4", "MIDDLE EAST Ltd", "CH", "CHF", True, "G0"),
    ]


def m(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ledger_rows():
    rows = [
        ("JRN1", 1, "E0", D(2025, 3, 31), "1200", "CC1", 900, None, "USD"),
        ("JRN1", 2, "E0", D(2025, 3, 31), "4000", "CC1", None, 900, "USD"),
        ("JRN2", 1, "E0", D(2025, 3, 31), "5000", "CC1", 360, None, "USD"),
        ("JRN2", 2, "E0", D(2025, 3, 31), "2000", None, None, 360, "USD"),
        ("JRN3", 1, "E1", D(2025, 4, 15), "6500", "CC1", 100, None, "eur"),
        ("JRN3", 2, "E1", D(2025, 4, 15), "1590", "CC1", None, 100, "eur"),
        ("JRN4", 1, "E0", D(2025, 5, 10), "6000", "CC24", 70, None, "USD"),
        ("JRN4", 2, "E0", D(2025, 5, 10), "7000", "CC1", None, 70, "USD"),
        ("JRN5", 1, "E0", D(2025, 6, 1), "6600", "CC1", 30, None, "USD"),
        ("JRN5", 2, "E0", D(2025, 6, 1), "1500", "CC1", None, 30, "USD"),
    ]
    return [
        (j, n, c, p, a, cc, m(dr), m(cr), cur, "Standard", "line", "ERP",
         dt.datetime.combine(p, dt.time()), dt.datetime.combine(p, dt.time(6)))
        for j, n, c, p, a, cc, dr, cr, cur in rows
    ]


def invoice_rows():
    rows = [
        ("INV1", D(2025, 3, 31), "1", "E0", 1000, 100, None, "USD"),
        ("INV2", D(2025, 4, 15), "2", "E1", 500, 0, 100, "eur"),
        ("INV3", D(2025, 4, 20), "2", "E4", 200, None, None, "CHF"),
        ("INV4", D(2025, 6, 1), "1", "E0", 50, 0, 50, "USD"),
        ("INV5", D(2025, 7, 1), "1", "E0", 10, 0, 40, "USD"),
    ]
    return [
        (n, d, cust, f"Customer {cust}", co, "Product", m(a), m(di), m(r), cur, "NET30",
         dt.datetime.combine(d, dt.time()), dt.datetime.combine(d, dt.time(6)))
        for n, d, cust, co, a, di, r, cur in rows
    ]


def fx_rows():
    return [
        (D(2025, 3, 1), "EUR", "USD", Decimal("1.10000000"), "SPOT"),
        (D(2025, 4, 1), "EUR", "USD", Decimal("1.20000000"), "SPOT"),
        (D(2025, 4, 15), "EUR", "USD", Decimal("9.99000000"), "SPOT"),
        (D(2025, 4, 1), "EUR", "GBP", Decimal("0.85000000"), "SPOT"),
    ]


def budget_rows():
    return [
        ("B1", "Original", D(2025, 4, 1), "6500", "CC1", m(100), m(110), "USD"),
        ("B2", "Reforecast_Q1", D(2025, 4, 1), "6500", "CC1", m(100), None, "EUR"),
    ]


def write_example(spark, folder: str, **overrides) -> str:
    """Write the worked example as raw extracts under ``folder``; ``overrides`` replace tables' rows."""
    tables = {
        "raw_gl_journal_entries": ledger_rows(),
        "raw_invoices": invoice_rows(),
        "raw_budget": budget_rows(),
        "raw_chart_of_accounts": chart_rows(),
        "raw_cost_centers": cost_center_rows(),
        "raw_legal_entities": entity_rows(),
        "raw_fx_rates": fx_rows(),
    }
    tables.update(overrides)
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
