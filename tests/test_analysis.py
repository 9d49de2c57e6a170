"""Month-end jobs on made-up ledgers with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from fixtures import invoice_rows, ledger_rows, write_example
from ledgerspark.plans import analysis, jobs

D = dt.date


def test_late_line_and_redated_line_change_closed_months(spark, scratch):
    rows = ledger_rows()
    # made up: JRN1 line 1 corrected after the close of March, JRN2 line 1 moved to April before it
    late = (*rows[0][:6], Decimal("950.00"), *rows[0][7:13], dt.datetime(2025, 4, 6))
    moved = (*rows[2][:3], D(2025, 4, 2), *rows[2][4:13], dt.datetime(2025, 4, 5, 23))
    folder = write_example(spark, f"{scratch}/raw", raw_gl_journal_entries=[*rows, rows[0], late, late, moved])
    found = [tuple(r) for r in analysis.changes_after_close(spark, folder).collect()]
    assert found == [(D(2025, 3, 1), "E0", "1200", Decimal(900), Decimal(950), Decimal(50))]
    shorter = {(r.month, r.account_number): r.change for r in analysis.changes_after_close(spark, folder, close_days=4).collect()}
    assert shorter == {(D(2025, 3, 1), "1200"): 50, (D(2025, 3, 1), "5000"): -360}


def test_bridge_explains_every_change(spark, scratch):
    def invoice(number, day, customer, amount):
        return (number, day, customer, *invoice_rows()[0][3:6], Decimal(amount), None, None, *invoice_rows()[0][9:])

    rows = [
        invoice("1", D(2025, 1, 5), "a", 10), invoice("2", D(2025, 1, 6), None, 5), invoice("3", D(2025, 2, 1), "a", 15),
        invoice("4", D(2025, 4, 9), None, 7), invoice("5", D(2025, 4, 9), "b", 1), invoice("6", None, "c", 99),
    ]
    folder = write_example(spark, f"{scratch}/raw", raw_invoices=rows)
    found = {r.month.month: tuple(map(int, r[1:])) for r in analysis.revenue_bridge(spark, folder).collect()}
    assert found == {
        1: (0, 15, 0, 0, 0, 0, 15, 2, 0),
        2: (15, 0, 0, 5, 0, -5, 15, 0, 1),
        3: (15, 0, 0, 0, 0, -15, 0, 0, 1),
        4: (0, 1, 7, 0, 0, 0, 8, 1, 0),
    }


def test_data_tests_run_on_stored_tables(spark, scratch):
    folder = write_example(spark, f"{scratch}/raw", raw_gl_journal_entries=[*ledger_rows(), ledger_rows()[0]])
    outcomes = analysis.run_data_tests(spark, folder, root=f"{scratch}/model", as_of=D(2025, 5, 10)).collect()
    failed = {(r.model, r.column_name, r.test): r.failures for r in outcomes if r.status == "fail"}
    assert len(outcomes) == 24 and failed == {
        ("build_journal_fact", "journal_entry_id", "unique"): 1,
        ("build_journal_fact", "account_id", "relationships"): 1,
        ("build_journal_fact", "cost_center_id", "relationships"): 1,
        ("build_journal_fact", "posting_date", "no_future_postings"): 2,
        ("build_invoice_fact", "net_amount_usd", "revenue_positive"): 1,
    }
    keys = {tuple(r) for r in jobs.test_fact_keys(spark, folder).collect()}
    assert len(keys) == 17 and keys <= {tuple(r) for r in outcomes}
    stored = spark.read.parquet(f"{scratch}/model/data_tests")
    assert stored.count() == 24 and stored.select("run_date").distinct().first()[0] == D(2025, 5, 10)


def _lines(*items):
    """Made-up ledger lines from (company, posting date, account, amount), one journal each."""
    base = ledger_rows()[0]
    return [
        (f"JRN{i}", 1, company, day, account, "CC1", Decimal(max(amount, 0)), Decimal(max(-amount, 0)), *base[8:])
        for i, (company, day, account, amount) in enumerate(items)
    ]


def test_payments_settle_oldest_claims_first(spark, scratch):
    rows = _lines(
        ("A", D(2025, 9, 1), "1200", 100), ("A", D(2025, 11, 1), "12001", 50), ("A", D(2025, 12, 1), "1200", 30), ("A", D(2025, 10, 1), "1200", -120),
        ("B", D(2025, 12, 2), "1200", 10), ("B", D(2025, 11, 30), "1200", -25),
        (None, D(2025, 10, 2), "1200", 7), ("C", None, "1200", 5), ("C", D(2026, 1, 1), "1200", 5), ("C", D(2025, 1, 1), "4000", 5),
    )
    folder = write_example(spark, f"{scratch}/raw", raw_gl_journal_entries=[*rows, rows[0]])
    found = {r.company_code: tuple(map(int, r[1:])) for r in analysis.age_receivables(spark, folder, as_of=D(2025, 12, 31)).collect()}
    assert found == {"A": (60, 30, 30, 0, 0), "B": (-15, 0, 0, 0, 0), None: (7, 0, 0, 7, 0)}


def test_cash_flow_explains_the_change_in_cash(spark, scratch):
    rows = _lines(
        ("A", D(2025, 1, 5), "1000", 500), ("A", D(2025, 1, 5), "3000", -500),  # capital paid in
        ("A", D(2025, 1, 9), "1500", 200), ("A", D(2025, 1, 9), "1000", -200),  # equipment bought
        ("A", D(2025, 3, 1), "6500", 20), ("A", D(2025, 3, 1), "1500", -20),  # and written off in part
        ("A", D(2025, 3, 2), "1200", 90), ("A", D(2025, 3, 2), "4000", -90),  # sold, not yet paid
        ("A", D(2025, 3, 3), "1000", 5), ("A", D(2025, 3, 3), "x", -5),  # an account without a range
    )
    folder = write_example(spark, f"{scratch}/raw", raw_gl_journal_entries=rows)
    ranges = [(1000, 1449, "Current Assets", "Balance Sheet"), (1450, 1899, "Non-Current Assets", "Balance Sheet"), (3000, 3899, "Equity", "Balance Sheet"),
              (4000, 4899, "Revenue", "Income Statement"), (6000, 8899, "Operating Expense", "Income Statement")]
    schema = "account_range_start int, account_range_end int, category string, financial_statement string"
    spark.createDataFrame(ranges, schema).write.parquet(f"{folder}/account_category_mapping.parquet")
    found = {r.month.month: tuple(map(int, r[2:])) for r in analysis.cash_flow_statement(spark, folder).collect()}
    assert found == {1: (0, 0, 0, 0, -200, 500, 0, 300, 300), 3: (70, 20, -90, 0, 0, 0, 5, 5, 305)}


def test_growth_at_last_years_rates(spark, scratch):
    def invoice(number, day, amount, currency):
        return (number, day, *invoice_rows()[0][2:6], Decimal(amount), None, None, currency, *invoice_rows()[0][10:])

    rates = [(D(year, 3, 1), "EUR", "USD", Decimal(rate), "SPOT") for year, rate in ((2024, "1.00"), (2025, "1.50"))]
    rows = [invoice("1", D(2024, 3, 9), 100, "EUR"), invoice("2", D(2025, 3, 9), 120, "EUR"), invoice("3", D(2025, 4, 1), 10, "EUR"), invoice("4", D(2025, 5, 1), 8, None)]
    folder = write_example(spark, f"{scratch}/raw", raw_invoices=rows, raw_fx_rates=rates)
    found = {(r.month, r.currency_code): tuple(map(int, r[2:])) for r in analysis.constant_currency_growth(spark, folder, as_of=D(2026, 3, 31)).collect()}
    assert found == {
        (D(2024, 3, 1), "EUR"): (100, 0, 100, 100, 0),
        (D(2025, 3, 1), "EUR"): (180, 100, 120, 20, 60),
        (D(2025, 4, 1), "EUR"): (10, 0, 10, 10, 0),
        (D(2025, 5, 1), None): (8, 0, 8, 8, 0),
        (D(2026, 3, 1), "EUR"): (0, 180, 0, -180, 0),
    }


def test_history_restated_in_todays_groups(spark):
    from ledgerspark.operators.statements import restate_account_groups

    at = dt.datetime
    versions = spark.createDataFrame(
        [("10", "old ", "a", at(2025, 1, 5), at(2025, 2, 1)), ("10", "new", "a", at(2025, 2, 1), None)],
        "account_number string, account_category string, account_sub_category string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(str(i), "A", at(2025, 9, 1), day, account, "USD", Decimal(amount), Decimal(amount))
         for i, (day, account, amount) in enumerate([(D(2025, 1, 4), "10", 1), (D(2025, 1, 5), "10", 2), (D(2025, 1, 31), "10", 4), (D(2025, 2, 1), "10", 8), (D(2025, 2, 1), "11", 16)])],
        "journal_entry_id string, company_code string, extracted_at timestamp_ntz, posting_date date, account_number string, currency_code string, net_amount decimal(19,2), reporting_amount decimal(38,10)",
    )
    found = {(r.month.month, r.account_category): tuple(map(int, r[3:])) for r in restate_account_groups(lines, versions).collect()}
    assert found == {(1, None): (1, 0, -1), (1, "OLD"): (6, 0, -6), (1, "NEW"): (0, 7, 7), (2, "NEW"): (8, 8, 0), (2, None): (16, 16, 0)}


def test_repeated_lines_of_changed_months(spark, scratch):
    rows = ledger_rows()
    # made up: JRN1 line 1 stored twice in March and May before the load, JRN5 line 1 twice in June
    twice = [(*rows[0][:3], D(2025, 5, 2), *rows[0][4:]), rows[8]]
    late = (*rows[2][:13], dt.datetime(2025, 12, 5))  # JRN2 line 1, a line of March, is corrected
    folder = write_example(spark, f"{scratch}/raw", raw_gl_journal_entries=[*rows, *twice, late])
    found = analysis.repeated_after_load(spark, folder, target=f"{scratch}/fact").collect()
    keys = {r.journal_entry_id for r in jobs.journal_entry_keys(spark, folder).where("journal_number = 'JRN1' and line_number = 1").collect()}
    assert {(r.journal_entry_id, r.stored_rows) for r in found} == {(k, 2) for k in keys}
