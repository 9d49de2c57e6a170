"""Time spine and fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import FinanceConfig
from ledgerspark.functions import date_key, fiscal_period, fiscal_period_name, fiscal_quarter, fiscal_year


def time_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row ``ds`` per day from ``start`` up to but excluding ``end``."""
    days = (end - start).days
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("ds")
    )


def with_period_flags(df: DataFrame, date_col: str, cfg: FinanceConfig) -> DataFrame:
    """Add ``is_current_period`` and ``is_ytd`` relative to ``cfg.as_of``.

    ``is_current_period`` marks every day of the calendar month holding
    ``as_of`` (later days included); ``is_ytd`` marks days from the start of
    the fiscal year holding ``as_of`` through ``as_of`` inclusive.
    """
    as_of = cfg.as_of
    s = cfg.fiscal_year_start_month
    fy_start_year = as_of.year if as_of.month >= s else as_of.year - 1
    d = F.col(date_col)
    return df.withColumns(
        {
            "is_current_period": F.coalesce(F.trunc(d, "month") == F.lit(as_of.replace(day=1)), F.lit(False)),
            "is_ytd": F.coalesce(d.between(F.make_date(F.lit(fy_start_year), F.lit(s), F.lit(1)), F.lit(as_of)), F.lit(False)),
        }
    )


def dim_fiscal_calendar(spark: SparkSession, cfg: FinanceConfig) -> DataFrame:
    """One row per spine day with calendar parts, fiscal labels and period flags."""
    s = cfg.fiscal_year_start_month
    d = F.col("calendar_date")
    cal = time_spine(spark, cfg.spine_start, cfg.spine_end).select(
        date_key("ds").alias("date_key"),
        F.col("ds").alias("calendar_date"),
        F.year("ds").alias("calendar_year"),
        F.month("ds").alias("calendar_month"),
        F.concat(F.lit("Q"), F.quarter("ds").cast("string")).alias("calendar_quarter"),
    )
    cal = cal.withColumns(
        {
            "fiscal_year": fiscal_year(d, s),
            "fiscal_quarter": fiscal_quarter(d),
            "fiscal_period": fiscal_period(d, s),
            "fiscal_period_name": fiscal_period_name(d),
        }
    )
    return with_period_flags(cal, "calendar_date", cfg)


def with_calendar_labels(df: DataFrame, date_col: str, cfg: FinanceConfig, labels: list[str]) -> DataFrame:
    """Add the fiscal calendar's labels for ``date_col``, NULL outside the calendar.

    Gives exactly what a lookup in :func:`dim_fiscal_calendar` on the date
    key gives, as a projection: no join and no broadcast.
    """
    s = cfg.fiscal_year_start_month
    d = F.col(date_col)
    inside = (d >= F.lit(cfg.spine_start)) & (d < F.lit(cfg.spine_end))
    build = {
        "fiscal_year": lambda: fiscal_year(d, s),
        "fiscal_quarter": lambda: fiscal_quarter(d),
        "fiscal_period": lambda: fiscal_period(d, s),
        "fiscal_period_name": lambda: fiscal_period_name(d),
    }
    return df.withColumns({name: F.when(inside, build[name]()) for name in labels})


def label_fiscal_periods(dates: DataFrame, date_col: str, cfg: FinanceConfig) -> DataFrame:
    """Fiscal labels computed from each distinct non-NULL date itself.

    Unlike the calendar lookup this also labels dates outside the spine.
    """
    s = cfg.fiscal_year_start_month
    d = F.col(date_col)
    return (
        dates.select(d).where(d.isNotNull()).distinct()
        .select(
            d,
            fiscal_year(d, s).alias("fiscal_year"),
            fiscal_quarter(d).alias("fiscal_quarter"),
            fiscal_period(d, s).alias("fiscal_period"),
            fiscal_period_name(d).alias("fiscal_period_name"),
        )
    )
