"""Dimension tables, built from staged master data and replaced whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.config import FinanceConfig
from ledgerspark.operators import staging
from ledgerspark.operators.calendar import dim_fiscal_calendar
from ledgerspark.operators.fx import first_of_month_rates


def dim_chart_of_accounts(raw: DataFrame) -> DataFrame:
    return staging.stg_chart_of_accounts(raw)


def dim_cost_center(raw: DataFrame) -> DataFrame:
    return staging.stg_cost_centers(raw)


def dim_legal_entity(raw: DataFrame) -> DataFrame:
    return staging.stg_legal_entities(raw)


@dataclass(frozen=True)
class Dimensions:
    """The conformed lookups every fact build joins to."""

    accounts: DataFrame
    cost_centers: DataFrame
    entities: DataFrame
    calendar: DataFrame
    rates: DataFrame  # first-of-month rates into the reporting currency, all rate types
    cfg: FinanceConfig


# Raw extracts the dimensions are built from.
DIMENSION_SOURCES = ("raw_chart_of_accounts", "raw_cost_centers", "raw_legal_entities", "raw_fx_rates")


def build_dimensions(spark: SparkSession, raw: dict[str, DataFrame], cfg: FinanceConfig) -> Dimensions:
    """Staged lookups.  Spark broadcasts those below its size limit when a fact joins them."""
    fx = staging.stg_fx_rates(raw["raw_fx_rates"])
    return Dimensions(
        accounts=dim_chart_of_accounts(raw["raw_chart_of_accounts"]),
        cost_centers=dim_cost_center(raw["raw_cost_centers"]),
        entities=dim_legal_entity(raw["raw_legal_entities"]),
        calendar=dim_fiscal_calendar(spark, cfg),
        rates=first_of_month_rates(fx, cfg.reporting_currency),
        cfg=cfg,
    )
