"""Period-to-date running totals of net revenue.

Daily sums are computed first (one partial aggregate over the invoices), so
the window only ever sees one row per group and day.  The running total is a window
partitioned by group and period: a partition holds at most 366 rows whatever
the data size.  Each total is then repeated for the days up to the next one, the last
through the period's end (within the time spine).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.config import FinanceConfig

_PERIOD_END = {
    "year": lambda start: F.add_months(start, 12),
    "quarter": lambda start: F.add_months(start, 3),
    "month": lambda start: F.add_months(start, 1),
}


def period_to_date(
    invoices: DataFrame,
    cfg: FinanceConfig,
    period: str = "year",
    by: Sequence[str] = (),
    name: str = "revenue_ytd",
    amount: str = "net_amount_usd",
    date_col: str = "invoice_date",
) -> DataFrame:
    """Daily running ``amount`` since the start of the calendar ``period``.

    Rows: each spine day on or after the first day of its period with an
    amount, through the period's end; days without invoices carry the total
    forward.  Dates outside the spine contribute nothing.  Output columns:
    ``by``, ``metric_time__day``, ``name``.
    """
    if period not in _PERIOD_END:
        raise ValueError(f"period must be one of {sorted(_PERIOD_END)}")
    keys = list(by)
    d = F.col(date_col)
    daily = (
        invoices.where(d.isNotNull() & (d >= F.lit(cfg.spine_start)) & (d < F.lit(cfg.spine_end)))
        .groupBy(*keys, d.alias("ds"))
        .agg(F.sum(amount).alias("_amount"))
    )
    order = Window.partitionBy(*keys, "_period").orderBy("ds")
    to_date = F.sum(F.coalesce("_amount", F.lit(0).cast("decimal(38,10)"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after_period = F.least(_PERIOD_END[period](F.col("_period")), F.lit(cfg.spine_end))
    until = F.date_sub(F.coalesce(F.lead("ds").over(order), after_period), 1)
    totals = daily.withColumn("_period", F.trunc("ds", period)).select(*keys, "ds", until.alias("_until"), to_date.cast("decimal(38,10)").alias(name))
    # each total holds until the day before the next one
    return totals.select(*keys, F.explode(F.sequence("ds", "_until")).alias("metric_time__day"), name)


def at_grain(daily: DataFrame, name: str, grain: str, by: Sequence[str] = (), how: str = "first") -> DataFrame:
    """Coarsen daily running totals to ``grain``: the first (or last) daily value of each bucket."""
    pick = F.min if how == "first" else F.max
    bucket = f"metric_time__{grain}"
    return (
        daily.groupBy(*by, F.trunc("metric_time__day", grain).alias(bucket))
        .agg(pick(F.struct("metric_time__day", name)).alias("_v"))
        .select(*by, bucket, F.col(f"_v.{name}").alias(name))
    )


def revenue_to_date(
    facts,
    cfg: FinanceConfig,
    period: str = "year",
    by: Sequence[str] = (),
    grain: str = "day",
    period_agg: str = "first",
) -> DataFrame:
    """Net revenue to date since the start of the calendar ``period``, at ``grain``.

    At day grain this is :func:`period_to_date`.  At a coarser grain each
    bucket reports its first daily value (``period_agg='first'``, the model's
    default) or its last (``'last'``, the period-end figure).  Filter dates
    after this step, never before, or the totals lose their earlier days.
    """
    name = {"year": "revenue_ytd", "quarter": "revenue_qtd", "month": "revenue_mtd"}[period]
    daily = period_to_date(facts["invoices"], cfg, period, by=by, name=name)
    if grain == "day":
        return daily
    if period_agg not in ("first", "last"):
        raise ValueError("period_agg must be 'first' or 'last'")
    return at_grain(daily, name, grain, by=by, how=period_agg)
