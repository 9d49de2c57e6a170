"""The finance model over one folder of raw extracts, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.config import FinanceConfig, default_config
from ledgerspark.operators import facts as fct
from ledgerspark.operators import staging
from ledgerspark.operators.dimensions import DIMENSION_SOURCES, Dimensions, build_dimensions
from ledgerspark.operators.incremental import deal_by_key
from ledgerspark.sources.raw import RAW_TABLES, read_source
from ledgerspark.sources.sinks import deal_by_month


class FinanceModel:
    """Staged tables, dimensions and facts of one set of extracts.

    Nothing is computed until a result is requested; every fact is a lazy plan
    over the raw scans, so a report reads only the columns it needs and date
    filters reach the parquet scan.
    """

    def __init__(self, spark: SparkSession, location: str, cfg: FinanceConfig | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.cfg = cfg or default_config()

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.location, name)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in RAW_TABLES}

    @cached_property
    def stg_gl(self) -> DataFrame:
        return staging.stg_gl_journal_entries(self.raw("raw_gl_journal_entries"))

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return staging.stg_invoices(self.raw("raw_invoices"))

    @cached_property
    def stg_budget(self) -> DataFrame:
        return staging.stg_budget(self.raw("raw_budget"))

    @cached_property
    def stg_fx(self) -> DataFrame:
        return staging.stg_fx_rates(self.raw("raw_fx_rates"))

    @cached_property
    def dims(self) -> Dimensions:
        return build_dimensions(self.spark, {n: self.raw(n) for n in DIMENSION_SOURCES}, self.cfg)

    @cached_property
    def journal_rows(self) -> DataFrame:
        """Journal fact with the delivery time of each line."""
        return fct.journal_fact_rows(self.stg_gl, self.dims)

    @cached_property
    def invoice_rows(self) -> DataFrame:
        return fct.invoice_fact_rows(self.stg_invoices, self.dims)

    @cached_property
    def journal_rows_by_month(self) -> DataFrame:
        """The journal fact's rows dealt out by posting month, to be stored so."""
        return fct.journal_fact_rows(self.stg_gl, self.dims, lambda rows: deal_by_month(rows, "posting_date"))

    @cached_property
    def invoice_rows_by_month(self) -> DataFrame:
        return fct.invoice_fact_rows(self.stg_invoices, self.dims, lambda rows: deal_by_month(rows, "invoice_date"))

    @cached_property
    def journal_rows_by_key(self) -> DataFrame:
        """The journal fact's rows with all deliveries of a line in one task, to be reduced to one."""
        return fct.journal_fact_rows(self.stg_gl, self.dims, lambda rows: deal_by_key(rows, "journal_entry_id"))

    @cached_property
    def journal(self) -> DataFrame:
        return self.journal_rows.select(*fct.JOURNAL_COLUMNS)

    @cached_property
    def invoices(self) -> DataFrame:
        return self.invoice_rows.select(*fct.INVOICE_COLUMNS)

    @cached_property
    def budget(self) -> DataFrame:
        return fct.fct_budget(self.stg_budget, self.dims)

    @property
    def facts(self) -> dict[str, DataFrame]:
        return {"journal": self.journal, "invoices": self.invoices, "budget": self.budget}
