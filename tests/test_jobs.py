"""Jobs without reference SQL: approximate counts, exports, the nightly run, planted faults."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import write_example
from ledgerspark.operators import quality, reports
from ledgerspark.plans import jobs
from ledgerspark.plans.model import FinanceModel

D = dt.date


def test_approximate_counts_within_five_percent(spark, data_root):
    loc = os.path.join(data_root, "sf0.01")
    m = FinanceModel(spark, loc)
    exact = {
        (r[0], r[1]): r[2]
        for r in m.invoices.groupBy(F.trunc("invoice_date", "month"), "entity_name").agg(F.count_distinct("customer_id")).collect()
    }
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_active_customers(spark, loc).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert approx[k] == 0 if v == 0 else abs(approx[k] - v) <= 0.05 * v
    exact_e = {
        (r[0], r[1]): r[2]
        for r in m.journal.groupBy(F.trunc("posting_date", "month"), "account_category").agg(F.count_distinct("journal_entry_id")).collect()
    }
    approx_e = {(r[0], r[1]): r[2] for r in jobs.approx_entry_count(spark, loc).collect()}
    assert set(approx_e) == set(exact_e)
    assert all(abs(approx_e[k] - v) <= 0.05 * v for k, v in exact_e.items())


def test_exports_count_what_the_reports_return(spark, data_root, scratch):
    loc = os.path.join(data_root, "sf0.001")
    out = {r.export_name: r.row_count for r in jobs.export_reports(spark, loc, root=f"{scratch}/exports").collect()}
    assert len(out) == 14
    facts = FinanceModel(spark, loc).facts
    for name, report in reports.SAVED_REPORTS.items():
        assert out[name] == report(facts).count(), name
    again = {r.export_name: r.row_count for r in jobs.export_reports(spark, loc, root=f"{scratch}/exports").collect()}
    assert again == out


def test_nightly_build_twice_changes_nothing(spark, scratch):
    folder = write_example(spark, f"{scratch}/extracts")
    spark.createDataFrame(
        [(D(2025, 1, 1), *r) for r in __import__("fixtures").chart_rows()], "extract_date date, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in FinanceModel(spark, folder).raw("raw_chart_of_accounts").schema.fields
        )
    ).write.mode("overwrite").parquet(f"{folder}/raw_chart_of_accounts_extracts.parquet")
    first = {r.step: r.row_count for r in jobs.nightly_build(spark, folder, root=f"{scratch}/model").collect()}
    second = {r.step: r.row_count for r in jobs.nightly_build(spark, folder, root=f"{scratch}/model").collect()}
    assert first == second
    assert first["fct_journal_entries"] == 10 and first["fct_invoices"] == 5
    assert first["snap_chart_of_accounts"] == 16
    assert first["export:monthly_pnl"] == 5


def test_quality_checks_see_planted_faults(spark):
    # made-up rows for the test
    df = spark.createDataFrame(
        [(1, Decimal("0.00005000")), (2, Decimal("0.00010000")), (3, None), (4, Decimal("1000.00000000")), (5, Decimal("1000.00000001"))],
        "id int, rate decimal(18,8)",
    )
    low, high = F.lit("0.0001").cast("decimal(18,8)"), F.lit("1000").cast("decimal(18,8)")
    assert sorted(r.id for r in quality.check_accepted_range(df, "rate", low, high).collect()) == [1, 5]
    assert [r.id for r in quality.check_not_null(df, "rate").collect()] == [3]
    dup = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [(r.k, r["count"]) for r in quality.check_unique(dup, "k").collect()] == [("a", 2)]


def test_unbalanced_journal_uses_latest_delivery(spark, scratch):
    from fixtures import ledger_rows

    rows = ledger_rows()
    # a made-up corrected re-delivery of JRN1 line 1 that unbalances the journal
    fix = list(rows[0])
    fix[6] = Decimal("950.00")
    fix[13] = fix[13] + dt.timedelta(days=1)
    folder = write_example(spark, f"{scratch}/x", raw_gl_journal_entries=rows + [tuple(rows[0]), tuple(fix)])
    out = {(r.journal_number, r.company_code): (r.line_count, r.difference) for r in jobs.unbalanced_journals(spark, folder).collect()}
    assert out == {("JRN1", "E0"): (2, Decimal("50.00"))}


def test_fx_coverage_statuses(spark, scratch):
    from fixtures import fx_rows

    rates = fx_rows() + [
        (D(2025, 4, 1), "EUR", "USD", Decimal("1.25000000"), "AVERAGE"),
        (D(2025, 6, 1), "CHF", "USD", None, "SPOT"),
    ]
    folder = write_example(spark, f"{scratch}/x", raw_fx_rates=rates)
    out = {(r.currency_code, r.month): (r.ledger_lines, r.invoice_rows, r.rate_rows, r.status) for r in jobs.fx_rate_coverage(spark, folder).collect()}
    assert out == {
        ("EUR", D(2025, 4, 1)): (2, 1, 2, "duplicated"),
        ("CHF", D(2025, 4, 1)): (0, 1, 0, "missing"),
    }


def test_metric_query_rejects_keys_not_shared(spark, data_root):
    m = FinanceModel(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(ValueError):
        reports.query_metrics(m.facts, ["net_revenue", "cogs"], by=["account_category"])
    out = reports.query_metrics(m.facts, ["net_revenue", "entry_count"])
    assert out.count() == 1


def test_nightly_run_depends_on_its_date_and_reports_planted_faults(spark, scratch):
    import datetime as dt

    from fixtures import write_example

    folder = write_example(spark, f"{scratch}/raw")
    flags = {}
    for as_of in (dt.date(2024, 6, 30), dt.date(2021, 4, 1)):
        root = f"{scratch}/{as_of}"
        jobs.nightly_build(spark, folder, root=root, as_of=as_of)
        calendar = spark.read.parquet(f"{root}/dim_fiscal_calendar")
        flags[as_of] = calendar.where("is_current_period").agg({"calendar_date": "min"}).first()[0]
        tests = {r.test: r.failures for r in spark.read.parquet(f"{root}/tests").collect()}
        stored = spark.read.parquet(f"{root}/fct_journal_entries")
        assert tests["no_future_postings"] == stored.where(F.col("posting_date") > F.lit(as_of)).count()
    assert len(set(flags.values())) == 2
    assert tests["no_future_postings"] > 0


def test_reports_are_stored(spark, scratch):
    from fixtures import write_example

    folder = write_example(spark, f"{scratch}/raw")
    jobs.monthly_pnl(spark, folder, root=f"{scratch}/reports")
    stored = spark.read.parquet(f"{scratch}/reports/monthly_pnl")
    assert stored.count() > 0 and stored.columns[0] == "metric_time__month"
