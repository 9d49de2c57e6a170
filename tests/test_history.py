"""Type-2 history of the chart of accounts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fixtures import chart_rows
from ledgerspark.operators import history
from ledgerspark.sources.raw import RAW_SCHEMAS, read_source

T = dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.select(*history.HISTORY_COLUMNS).collect()), key=str)


def test_runs_one_by_one_equal_the_single_pass(spark, data_root):
    extracts = read_source(spark, os.path.join(data_root, "odd"), "raw_chart_of_accounts_extracts")
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    hist = None
    for d in dates:
        hist = history.snapshot_run(hist, extracts.where(F.col("extract_date") == d).drop("extract_date"))
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    once = history.snapshot_history(extracts)
    assert _rows(hist) == _rows(once)
    # versions of an account never overlap
    rows = once.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.account_number, []).append((r.valid_from, r.valid_to))
    for versions in by_key.values():
        versions.sort(key=lambda v: v[0])
        for (f1, t1), (f2, _) in zip(versions, versions[1:]):
            assert t1 == f2 and f1 < f2
        assert versions[-1][1] is None
    assert len({r.scd_id for r in rows}) == len(rows)


def test_rename_rules(spark):
    base = spark.createDataFrame(chart_rows(T(2025, 1, 1)), RAW_SCHEMAS["raw_chart_of_accounts"])
    h1 = history.snapshot_run(None, base)
    same = history.snapshot_run(h1, base)
    assert _rows(same) == _rows(h1)
    renamed_same_time = base.withColumn(
        "account_name", F.when(F.col("account_number") == "1000", "Cash and Banks").otherwise(F.col("account_name"))
    )
    assert _rows(history.snapshot_run(h1, renamed_same_time)) == _rows(h1)
    deleted = base.where(F.col("account_number") != "1000")
    assert _rows(history.snapshot_run(h1, deleted)) == _rows(h1)
    renamed = renamed_same_time.withColumn(
        "updated_at", F.when(F.col("account_number") == "1000", F.lit(T(2025, 2, 1))).otherwise(F.col("updated_at"))
    )
    h2 = history.snapshot_run(h1, renamed).where("account_number = '1000'").orderBy("valid_from").collect()
    assert [(r.account_name, r.valid_from, r.valid_to) for r in h2] == [
        ("Cash ", T(2025, 1, 1), T(2025, 2, 1)),
        ("Cash and Banks", T(2025, 2, 1), None),
    ]
    log = history.account_change_log(history.snapshot_run(h1, renamed)).collect()
    assert [(r.account_number, r.old_account_name, r.new_account_name) for r in log] == [("1000", "Cash ", "Cash and Banks")]
    as_of = history.accounts_as_of(history.snapshot_run(h1, renamed), T(2025, 1, 15))
    assert as_of.where("account_number = '1000'").first().account_name == "Cash "
