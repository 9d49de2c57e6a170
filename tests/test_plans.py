"""Physical plans: broadcast lookups, pruned scans, pushed filters, no Python in the hot path."""

import os

from ledgerspark.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_broadcasts_lookups(spark, data_root):
    from ledgerspark.plans.model import FinanceModel

    m = FinanceModel(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(m.journal)
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_scan_is_pruned(spark, data_root):
    plan = _plan(jobs.gl_by_cost_center(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "raw_gl_journal_entries" in line][0]
    assert "description" not in scan and "journal_type" not in scan


def test_date_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.test_no_future_postings(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "raw_gl_journal_entries" in line][0]
    assert "posting_date" in scan and "GreaterThan" in scan


def test_lookups_beyond_the_bound_use_shuffle_joins(spark, data_root):
    from ledgerspark.plans.model import FinanceModel

    loc = os.path.join(data_root, "sf0.001")
    small = FinanceModel(spark, loc)
    expected = sorted(map(tuple, jobs.reports.gl_by_entity(small.facts).collect()), key=str)
    assert "BroadcastHashJoin" in _plan(small.journal)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = FinanceModel(spark, loc)
        plan = _plan(large.journal)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        got = sorted(map(tuple, jobs.reports.gl_by_entity(large.facts).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert got == expected


def test_revenue_to_date_reads_invoices_once(spark, data_root):
    for job in (jobs.revenue_ytd, jobs.revenue_ytd_by_entity):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert sum("FileScan" in line and "raw_invoices" in line for line in plan.splitlines()) == 1


def test_deliveries_dealt_out_while_narrow_are_reduced_without_another_shuffle(spark):
    from pyspark.sql import functions as F

    from ledgerspark.operators.incremental import deal_by_key, latest_per_key

    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 3)], "id string, extracted_at int, amount int")
    names = spark.createDataFrame([(n, f"name {n}") for n in range(4)], "amount int, name string")
    wide = deal_by_key(rows, "id").join(F.broadcast(names), "amount", "left")
    latest = latest_per_key(wide, "id")
    assert _plan(latest).count("Exchange hashpartitioning") == 1
    assert sorted((r.id, r.name) for r in latest.collect()) == [("a", "name 2"), ("b", "name 3")]
