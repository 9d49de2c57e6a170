"""The hand-worked example: a ten-line ledger, five invoices, rates and budgets."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import write_example
from ledgerspark.plans import jobs
from ledgerspark.plans.model import FinanceModel
from ledgerspark.operators import quality, reports

D = dt.date


@pytest.fixture(scope="module")
def example(spark):
    from ledgerspark.session import fresh_dir

    return write_example(spark, fresh_dir(spark, "worked-example"))


def _n(v):
    return None if v is None else float(v)


def test_monthly_pnl(spark, example):
    rows = {r[0]: tuple(_n(v) for v in r[1:]) for r in jobs.monthly_pnl(spark, example).collect()}
    expected = {
        D(2025, 3, 1): (900, 360, 540, 60, 0, 540, 0, 540, -540),
        D(2025, 4, 1): (680, 0, 680, 100, 120, 560, 0, 560, 120),
        D(2025, 5, 1): (None, 0, None, None, 70, None, 0, None, 70),
        D(2025, 6, 1): (0, 0, 0, None, 30, -30, 30, 0, 30),
        D(2025, 7, 1): (-30, None, None, None, None, None, None, None, None),
    }
    assert rows == expected


def test_balance_sheet_march(spark, example):
    row = [r for r in jobs.balance_sheet(spark, example).collect() if r.metric_time__month == D(2025, 3, 1)][0]
    assert (row.current_assets, row.current_liabilities, row.working_capital, row.accounts_receivable) == (
        Decimal("900.00"), Decimal("-360.00"), Decimal("1260.00"), Decimal("900.00")
    )
    assert row.dso == pytest.approx(365.0)


def test_ledger_pnl_check_march(spark, example):
    rows = jobs.monthly_pnl_check(spark, example).collect()
    march = [r for r in rows if r.fiscal_period_name == "Mar 2025"][0]
    assert march.fiscal_year == "FY2025"
    assert (_n(march.revenue), _n(march.cogs), _n(march.opex), _n(march.gross_profit), _n(march.operating_income)) == (
        -900, 360, 0, -1260, -1260
    )
    keys = [(r.fiscal_year, r.fiscal_period_name) for r in rows]
    assert keys == sorted(keys)
    assert [k[1] for k in keys if k[0] == "FY2026"] == ["Apr 2025", "Jun 2025", "May 2025"]


def test_period_to_date(spark, example):
    ytd = {r[0]: _n(r[1]) for r in jobs.revenue_ytd(spark, example).collect()}
    assert D(2025, 3, 30) not in ytd
    assert ytd[D(2025, 3, 31)] == 900 and ytd[D(2025, 4, 1)] == 900
    assert ytd[D(2025, 4, 15)] == 1380 and ytd[D(2025, 4, 20)] == 1580
    assert ytd[D(2025, 7, 1)] == 1550 and ytd[D(2025, 12, 31)] == 1550
    assert D(2026, 1, 1) not in ytd
    qtd = {r[0]: _n(r[1]) for r in jobs.revenue_qtd(spark, example).collect()}
    assert qtd[D(2025, 3, 31)] == 900 and D(2025, 4, 1) not in qtd
    assert qtd[D(2025, 4, 15)] == 480 and qtd[D(2025, 4, 20)] == 680 and qtd[D(2025, 7, 1)] == -30
    assert qtd[D(2025, 6, 30)] == 680 and D(2025, 10, 1) not in qtd
    monthly = {r[0]: _n(r[1]) for r in jobs.revenue_ytd_monthly(spark, example).collect()}
    assert monthly[D(2025, 3, 1)] == 900 and monthly[D(2025, 4, 1)] == 900 and monthly[D(2025, 5, 1)] == 1580


def test_budget_variance_april(spark, example):
    m = FinanceModel(spark, example)
    total = reports.query_metrics(m.facts, ["budget_variance", "budget_variance_pct"], by=["metric_time__month"])
    april = [r for r in total.collect() if r[0] == D(2025, 4, 1)][0]
    assert (_n(april[1]), april[2]) == (-200, pytest.approx(-100.0))
    by_account = {(r[0], r[1]): (_n(r[4]), r[5]) for r in jobs.budget_vs_actual_by_account(spark, example).collect()}
    assert by_account[(D(2025, 4, 1), "6500")] == (-80, pytest.approx(-40.0))


def test_checks_find_planted_faults(spark, example):
    rel = {(r.test, r.value): r.failing_rows for r in jobs.test_journal_relationships(spark, example).collect()}
    assert rel == {("account", "7000"): 1, ("cost_center", "CC24"): 1}
    m = FinanceModel(spark, example)
    future = quality.check_no_future_postings(m.journal, D(2025, 5, 10)).collect()
    assert sorted(r.posting_date for r in future) == [D(2025, 6, 1)] * 2
    neg = {r.fiscal_period_name: _n(r.period_revenue) for r in jobs.test_revenue_positive(spark, example).collect()}
    assert neg == {"Jul 2025": -30}


def test_key_tests_fail_on_duplicates(spark, example):
    m = FinanceModel(spark, example)
    dup = m.invoices.unionByName(m.invoices.limit(1))
    res = {(r.column_name, r.test): (r.failures, r.status) for r in quality.key_test_results("inv", dup, ["invoice_id"], ["invoice_id"]).collect()}
    assert res[("invoice_id", "unique")] == (1, "fail")
    assert res[("invoice_id", "not_null")] == (0, "pass")


def test_two_rate_types_double_lines(spark):
    from fixtures import fx_rows
    from ledgerspark.session import fresh_dir

    rates = fx_rows() + [(D(2025, 4, 1), "EUR", "USD", Decimal("1.25000000"), "AVERAGE")]
    folder = write_example(spark, fresh_dir(spark, "two-rates"), raw_fx_rates=rates)
    m = FinanceModel(spark, folder)
    assert m.journal.count() == 12 and m.invoices.count() == 6
    april = [r for r in jobs.monthly_pnl(spark, folder).collect() if r[0] == D(2025, 4, 1)][0]
    assert _n(april.net_revenue) == 1180
    conv = {r.invoice_number: _n(r.net_amount_usd) for r in jobs.convert_invoice_currency(spark, folder).collect()}
    assert conv["INV2"] == 500 and len(conv) == 5


def test_padded_master_account_never_matches(spark):
    from fixtures import chart_rows
    from ledgerspark.session import fresh_dir

    chart = [(" 5000" if r[0] == "5000" else r[0], *r[1:]) for r in chart_rows()]
    folder = write_example(spark, fresh_dir(spark, "padded"), raw_chart_of_accounts=chart)
    march = [r for r in jobs.monthly_pnl(spark, folder).collect() if r[0] == D(2025, 3, 1)][0]
    assert _n(march.cogs) == 0


def test_dates_outside_calendar_keep_key_without_labels(spark):
    from fixtures import ledger_rows
    from ledgerspark.session import fresh_dir

    extra = ledger_rows()[0]
    extra = ("JRN9", 1, "E0", D(2019, 12, 31), *extra[4:])
    folder = write_example(spark, fresh_dir(spark, "outside"), raw_gl_journal_entries=ledger_rows() + [extra])
    row = FinanceModel(spark, folder).journal.where("posting_date = date'2019-12-31'").first()
    assert row.date_key == 20191231 and row.fiscal_year is None and row.fiscal_period_name is None


def test_to_date_at_coarse_grains(spark, example):
    from ledgerspark.operators.cumulative import revenue_to_date

    m = FinanceModel(spark, example)
    first = {r[0]: _n(r[1]) for r in revenue_to_date(m.facts, m.cfg, "year", grain="month").collect()}
    last = {r[0]: _n(r[1]) for r in revenue_to_date(m.facts, m.cfg, "year", grain="month", period_agg="last").collect()}
    assert first[D(2025, 4, 1)] == 900 and last[D(2025, 4, 1)] == 1580
    assert first[D(2025, 3, 1)] == 900 and last[D(2025, 12, 1)] == 1550
    quarters = {r[0]: _n(r[1]) for r in revenue_to_date(m.facts, m.cfg, "quarter", grain="quarter", period_agg="last").collect()}
    assert quarters == {D(2025, 1, 1): 900, D(2025, 4, 1): 680, D(2025, 7, 1): -30}


def test_budget_version_drift(spark, example):
    rows = {r.budget_version: r for r in jobs.budget_version_drift(spark, example).collect()}
    assert set(rows) == {"Original", "Reforecast_Q1"}
    o, r = rows["Original"], rows["Reforecast_Q1"]
    assert (o.account, o.metric_time__month, _n(o.budget_total), _n(o.forecast_total), o.previous_version) == (
        "6500", D(2025, 4, 1), 100, 110, None
    )
    assert (r.previous_version, _n(r.previous_budget_total), _n(r.budget_change), _n(r.forecast_total)) == ("Original", 100, 0, 0)
