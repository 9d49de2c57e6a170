"""ledgerspark: corporate-finance analytics as Spark DataFrame jobs.

The package cleans general-ledger, invoice, budget and exchange-rate extracts,
builds a star schema with a fiscal calendar and currency conversion, keeps the
facts current with incremental upserts and account history, and computes
profit-and-loss, balance-sheet, revenue and budget metrics and reports.

Layout:

- ``sources``    reading raw extracts with declared schemas, writing tables
- ``functions``  column builders (text cleaning, keys, fiscal labels)
- ``operators``  staging, dimensions, facts, currency, metrics, history, checks
- ``plans``      named jobs that read a folder of extracts and return a result
- ``streaming``  Structured Streaming versions of the loads
"""

from ledgerspark.config import FinanceConfig

__all__ = ["FinanceConfig"]
