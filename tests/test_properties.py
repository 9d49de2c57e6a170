"""Laws that tie the reports and loads together."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators.incremental import latest_per_key, refresh_fact
from ledgerspark.plans import jobs
from ledgerspark.plans.model import FinanceModel

D = dt.date
T = dt.datetime


def test_quarters_add_up_from_months(spark, data_root):
    loc = os.path.join(data_root, "sf0.01")
    months = {r.metric_time__month: r for r in jobs.monthly_pnl(spark, loc).collect()}
    quarters = {r.metric_time__quarter: r for r in jobs.quarterly_pnl(spark, loc).collect()}
    checked = 0
    for q, row in quarters.items():
        if q is None:
            continue
        three = [months.get(dt.date(q.year, q.month + i, 1)) for i in range(3)]
        if any(m is None or m.net_revenue is None or m.cogs is None for m in three):
            continue
        for col in ("net_revenue", "cogs", "gross_profit", "operating_expenses", "operating_income", "ebitda", "net_income"):
            assert row[col] == sum((m[col] for m in three), Decimal(0)), (q, col)
        checked += 1
    assert checked > 0


def test_ad_hoc_metrics_equal_direct_aggregates(spark, data_root):
    loc = os.path.join(data_root, "sf0.01")
    m = FinanceModel(spark, loc)
    got = {(r.metric_time__quarter, r.legal_entity): (r.net_revenue, r.entry_count, r.invoice_count) for r in jobs.ad_hoc_metrics(spark, loc).collect()}
    inv = {
        (r[0], r[1]): (r[2], r[3])
        for r in m.invoices.groupBy(F.trunc("invoice_date", "quarter"), "entity_id")
        .agg(F.sum("net_amount_usd"), F.count_distinct("invoice_id")).collect()
    }
    gl = {
        (r[0], r[1]): r[2]
        for r in m.journal.groupBy(F.trunc("posting_date", "quarter"), "entity_id").agg(F.count_distinct("journal_entry_id")).collect()
    }
    assert set(got) == set(inv) | set(gl)
    for k, (rev, entries, invoices) in got.items():
        assert rev == (inv[k][0] if k in inv else None)
        assert invoices == (inv[k][1] if k in inv else None)
        assert entries == gl.get(k)


def test_incremental_equals_full_build_inside_the_lookback(spark, scratch):
    schema = "id string, p date, amount int, extracted_at timestamp_ntz"
    day1 = [("a", D(2024, 3, 10), 1, T(2024, 3, 11)), ("b", D(2024, 3, 10), 2, T(2024, 3, 11))]
    # later changes all dated inside the three-day lookback of the first load
    day2 = [("a", D(2024, 3, 11), 5, T(2024, 3, 12)), ("c", D(2024, 3, 9), 3, T(2024, 3, 12))]
    day3 = [("b", D(2024, 3, 12), 7, T(2024, 3, 13)), ("d", D(2024, 3, 12), 4, T(2024, 3, 13))]
    seen = []
    for batch in (day1, day2, day3):
        seen += batch
        stored = refresh_fact(spark, f"{scratch}/s", spark.createDataFrame(seen, schema), "id", "p", 3)
        got = sorted(tuple(r) for r in stored.select("id", "p", "amount").collect())
    full = latest_per_key(spark.createDataFrame(seen, schema), "id")
    assert got == sorted(tuple(r) for r in full.select("id", "p", "amount").collect())


def test_entity_ytd_adds_up_to_total(spark, data_root):
    loc = os.path.join(data_root, "sf0.01")
    total = {r.metric_time__day: r.revenue_ytd for r in jobs.revenue_ytd(spark, loc).collect()}
    by_entity = jobs.revenue_ytd_by_entity(spark, loc).collect()
    entities = {r.entity_name for r in by_entity}
    per_day = {}
    for r in by_entity:
        per_day.setdefault(r.metric_time__day, []).append(r)
    checked = 0
    for day, rows in per_day.items():
        if {r.entity_name for r in rows} == entities:
            assert sum((r.revenue_ytd for r in rows), Decimal(0)) == total[day], day
            checked += 1
    assert checked > 0


def test_named_slices_equal_the_generic_query(spark, data_root):
    from ledgerspark.operators import metrics as mt

    m = FinanceModel(spark, os.path.join(data_root, "sf0.001"))

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(mt.metrics_by_time(m.facts, ["net_revenue", "cogs"], "quarter")) == rows(
        mt.query_metrics(m.facts, ["net_revenue", "cogs"], by=["metric_time__quarter"])
    )
    assert rows(mt.metrics_by_entity(m.facts, ["actual_gl", "budget_total"], "cost_center", grain="year")) == rows(
        mt.query_metrics(m.facts, ["actual_gl", "budget_total"], by=["metric_time__year", "cost_center"])
    )
    assert rows(mt.metrics_across_facts(m.facts, ["dso"], ["legal_entity"])) == rows(
        mt.query_metrics(m.facts, ["dso"], by=["legal_entity"])
    )
