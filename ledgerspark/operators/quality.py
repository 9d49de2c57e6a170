"""Data-quality checks.

Each check returns the offending rows (or groups), so an empty result is a
pass.  Checks aggregate before they compare, so a hot key costs one partial
aggregate rather than one oversized task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of child rows carrying each."""
    keys = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("failing_rows"))
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return keys.join(parents, "value", "left_anti")


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    """Rows below ``min_value`` or above ``max_value``; the bounds and NULL pass."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | (c < F.lit(min_value))
    if max_value is not None:
        bad = bad | (c > F.lit(max_value))
    return df.where(F.coalesce(bad, F.lit(False)))


def check_no_future_postings(journal: DataFrame, as_of) -> DataFrame:
    return journal.where(F.col("posting_date") > F.lit(as_of))


def check_revenue_positive(invoices: DataFrame) -> DataFrame:
    """Fiscal periods whose converted net revenue is below zero; zero passes."""
    return (
        invoices.groupBy("fiscal_period_name")
        .agg(F.sum("net_amount_usd").alias("period_revenue"))
        .where(F.col("period_revenue") < 0)
    )


def key_test_results(model: str, df: DataFrame, unique: Sequence[str] = (), not_null: Sequence[str] = ()) -> DataFrame:
    """Failure counts of unique and not-null tests on one model.

    One row per (model, column_name, test): for not_null the number of NULL
    rows, for unique the number of distinct non-NULL values occurring more
    than once.  The first unique column is grouped once (partial aggregation
    before the shuffle) and every not-null count rides along in that
    aggregate, so a model with one key is read once; further unique columns
    each add one grouped pass.
    """
    spark = df.sparkSession
    parts = []
    carried = [c for c in not_null if not unique or c != unique[0]]
    for i, c in enumerate(unique):
        extra = carried if i == 0 else []
        counts = df.groupBy(F.col(c).alias("_v")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(F.col(x).isNull().cast("long")).alias(f"_null_{j}") for j, x in enumerate(extra)],
        )
        row = counts.agg(
            F.count(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), 1)).alias("unique"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("not_null"),
            *[F.coalesce(F.sum(f"_null_{j}"), F.lit(0)).cast("long").alias(f"_null_{j}") for j in range(len(extra))],
        )
        tests = [("unique", c, "unique")] + ([("not_null", c, "not_null")] if c in not_null else [])
        tests += [(f"_null_{j}", x, "not_null") for j, x in enumerate(extra) if x not in unique]
        stack = ", ".join(f"'{col}', '{test}', `{src}`" for src, col, test in tests)
        parts.append(
            row.selectExpr(f"stack({len(tests)}, {stack}) as (column_name, test, failures)").select(
                F.lit(model).alias("model"), "column_name", "test", F.col("failures").cast("long").alias("failures")
            )
        )
    if not unique and not_null:
        counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in not_null])
        stack = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in not_null)
        parts.append(
            counts.selectExpr(f"stack({len(not_null)}, {stack}) as (column_name, failures)")
            .select(F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("test"), "failures")
        )
    if not parts:
        return spark.createDataFrame([], "model string, column_name string, test string, failures bigint, status string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
