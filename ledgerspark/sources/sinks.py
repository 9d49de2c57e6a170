"""Writing tables.

Plain parquet is the storage format: dimensions, the budget fact and report
exports are replaced whole; the journal and invoice facts are laid out in one
folder per business month so that date filters skip whole folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.staged import replace_whole

MONTH_COLUMN = "month"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazily evaluated result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` in full and return it read back.

    ``df`` may read from ``target``.  A stop leaves the old table or, after the next
    write, the new one; see :mod:`ledgerspark.sources.staged`.
    """
    return replace_whole(df, target)


def month_label(date_col: Column | str) -> Column:
    """Partition value for a business date: 'yyyy-MM', NULL for a NULL date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def deal_by_month(df: DataFrame, date_col: str) -> DataFrame:
    """Deal rows out by month and even them out by size.

    By adaptive execution's rebalancing small months share a task, and a month with a
    large share of the rows is split over several.
    """
    return df.withColumn(MONTH_COLUMN, month_label(date_col)).hint("rebalance", MONTH_COLUMN).drop(MONTH_COLUMN)


def write_by_month(df: DataFrame, target: str, date_col: str, dealt: bool = False) -> None:
    """Store a fact in one folder per month of ``date_col``, sorted by date inside a file.

    ``dealt`` tells that :func:`deal_by_month` already dealt the rows out, best while they were still narrow.
    """
    out = (df if dealt else deal_by_month(df, date_col)).withColumn(MONTH_COLUMN, month_label(date_col))
    out.sortWithinPartitions(MONTH_COLUMN, date_col).write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(target)


def read_by_month(spark, target: str, columns: list[str] | None = None) -> DataFrame:
    """Read a month-laid-out fact back, without its partition column."""
    df = spark.read.option("mergeSchema", "true").parquet(target)
    if columns is None:
        columns = [c for c in df.columns if c != MONTH_COLUMN]
    return df.select(*columns)


def export_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a report as table ``name`` under ``root``, replacing any earlier export."""
    return write_table(df, f"{root.rstrip('/')}/{name}")
