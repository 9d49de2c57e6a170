"""Month-by-month backfill: a stop and a restart lose and double nothing."""

import datetime as dt
import os

import pytest

from ledgerspark.operators.backfill import backfill_by_month, committed_units
from ledgerspark.operators.facts import JOURNAL_COLUMNS
from ledgerspark.plans.model import FinanceModel
from ledgerspark.sources import staged
from ledgerspark.sources.sinks import read_by_month


def test_resume_after_stop(spark, data_root, scratch):
    m = FinanceModel(spark, os.path.join(data_root, "odd"))
    fact = m.journal.where("posting_date < date'2022-01-01' or posting_date is null or posting_date > date'2050-01-01'")
    target = f"{scratch}/fact"
    first = backfill_by_month(fact, target, "posting_date", stop_after=3)
    assert len(first) == 3 and committed_units(spark, target) == set(first)
    rest = backfill_by_month(fact, target, "posting_date")
    assert not set(first) & set(rest)
    assert "__HIVE_DEFAULT_PARTITION__" in rest
    got = sorted(map(tuple, read_by_month(spark, target, JOURNAL_COLUMNS).collect()), key=str)
    want = sorted(map(tuple, fact.collect()), key=str)
    assert got == want


def test_finished_rebuild_can_be_run_again(spark, scratch):
    import datetime as dt

    fact = spark.createDataFrame([(1, dt.date(2024, 1, 5), 10), (2, dt.date(2024, 2, 5), 20)], "id int, d date, amount int")
    target = f"{scratch}/again"
    backfill_by_month(fact, target, "d")
    backfill_by_month(fact.withColumn("amount", fact.amount + 1), target, "d")
    assert sorted(r.amount for r in read_by_month(spark, target, ["amount"]).collect()) == [11, 21]


def test_rebuild_leaves_no_month_behind(spark, scratch):
    """A line moved to another month is stored once, also where it was its month's only one."""
    import datetime as dt

    rows = lambda *dates: spark.createDataFrame(list(enumerate(dates)), "id int, d date")
    target = f"{scratch}/moved"
    backfill_by_month(rows(dt.date(2024, 1, 5), dt.date(2024, 2, 5), None), target, "d")
    backfill_by_month(rows(dt.date(2024, 2, 7), dt.date(2024, 2, 5), dt.date(2024, 2, 8)), target, "d")
    assert sorted(r.id for r in read_by_month(spark, target, ["id"]).collect()) == [0, 1, 2]


def test_new_months_are_moved_and_a_stop_before_their_record_loses_none(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(n, dt.date(2024, 1 + n % 3, 5)) for n in range(9)] + [(9, None)], "id int, d date")
    moved, move, put = [], staged.move, staged.put
    monkeypatch.setattr(staged, "move", lambda spark_, source, place: (moved.append(place), move(spark_, source, place)))

    def stop(spark_, path, text=""):
        if path.endswith("_committed/2024-02"):
            raise RuntimeError("stopped")
        put(spark_, path, text)

    with monkeypatch.context() as m:
        m.setattr(staged, "put", stop)
        with pytest.raises(RuntimeError):
            backfill_by_month(rows, f"{scratch}/f", "d")
    assert len(backfill_by_month(rows, f"{scratch}/f", "d")) == 3 and len(moved) == 4
    stored = lambda: sorted(r.id for r in spark.read.parquet(f"{scratch}/f").collect())
    assert stored() == list(range(10))
    backfill_by_month(rows, f"{scratch}/f", "d")
    assert stored() == list(range(10)) and len(moved) == 4
