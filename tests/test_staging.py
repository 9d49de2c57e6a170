"""Staging laws on the odd extracts: one row per input row, idempotent, spaces-only trim."""

import os

from ledgerspark.operators import staging
from ledgerspark.sources.raw import read_source


def test_idempotent_and_row_preserving(spark, data_root):
    loc = os.path.join(data_root, "odd")
    for table, fn in [
        ("raw_gl_journal_entries", staging.stg_gl_journal_entries),
        ("raw_invoices", staging.stg_invoices),
        ("raw_budget", staging.stg_budget),
        ("raw_fx_rates", staging.stg_fx_rates),
    ]:
        raw = read_source(spark, loc, table)
        once = fn(raw)
        twice = fn(once)
        assert once.count() == raw.count()
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_trim_keeps_tabs_and_upper_is_ascii(spark):
    # made-up codes for the test
    df = spark.createDataFrame([(" \tab c ", " eur ", "é")], "a string, b string, c string")
    from ledgerspark.functions import ascii_upper, trim_spaces

    r = df.select(trim_spaces("a").alias("a"), ascii_upper(trim_spaces("b")).alias("b"), ascii_upper("c").alias("c")).first()
    assert (r.a, r.b, r.c) == ("\tab c", "EUR", "é")


def test_period_flags_end_with_the_run_date(spark):
    import datetime as dt

    from ledgerspark.config import default_config
    from ledgerspark.operators.calendar import with_period_flags

    days = {"2025-03-31": (False, False), "2025-04-01": (True, False), "2026-01-31": (True, False), "2026-02-10": (True, True), "2026-02-11": (False, True), None: (False, False)}
    rows = spark.createDataFrame([(d,) for d in days], "text string").selectExpr("text", "cast(text as date) as day")
    found = with_period_flags(rows, "day", default_config().with_as_of(dt.date(2026, 2, 10))).collect()
    assert {r.text: (r.is_ytd, r.is_current_period) for r in found} == days


def test_published_view_can_be_queried(spark):
    from ledgerspark.sources import publish_view

    publish_view(spark.range(3), "published_rows")
    assert spark.sql("select sum(id) from published_rows").first()[0] == 3
