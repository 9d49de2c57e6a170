"""The declarative replay of daily loads against a day-by-day simulation."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.facts import journal_entry_id
from ledgerspark.operators.incremental import refresh_fact
from ledgerspark.operators.replay import plan_replay, redated_choices, replay_final, replay_load_history, replay_missed
from ledgerspark.plans.model import FinanceModel

D = dt.date
T = dt.datetime


def simulate(rows, lookback=3, cutoffs=None):
    """Run every daily load one after another; rows are (id, date, extracted_at, row_id)."""
    days = sorted({r[2].date() for r in rows})
    store, first_cutoff = {}, {}
    cutoffs = {} if cutoffs is None else cutoffs
    for k, day in enumerate(days):
        seen = [r for r in rows if r[2].date() <= day]
        if k == 0:
            for r in seen:
                store.setdefault(r[0], []).append(r)
            continue
        dates = [r[1] for rs in store.values() for r in rs if r[1] is not None]
        cutoff = max(dates) - dt.timedelta(days=lookback) if dates else None
        cutoffs[day] = cutoff
        for r in rows:
            if r[2].date() == day and r[0] not in first_cutoff and r[0] not in {x[0] for x in rows if x[2].date() < day}:
                first_cutoff[r[0]] = cutoff
        if cutoff is None:
            continue
        batch = {}
        for r in seen:
            if r[1] is not None and r[1] >= cutoff:
                if r[0] not in batch or (r[2], r[1]) > (batch[r[0]][2], batch[r[0]][1]):
                    batch[r[0]] = r
        for key, r in batch.items():
            store[key] = [r]
    return store, first_cutoff


def _compare(spark, rows, lookback=3):
    df = spark.createDataFrame(rows, "id string, p date, extracted_at timestamp_ntz, rid long")
    plan = plan_replay(df, "id", "p", lookback)
    final = replay_final(df, plan, "id", "p").collect()
    store, first_cutoff = simulate(rows, lookback)
    got = {}
    for r in final:
        got.setdefault(r.id, []).append((r.p, r.extracted_at))
    want = {k: [(r[1], r[2]) for r in v] for k, v in store.items()}
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in want.items()}
    cutoffs = {}
    simulate(rows, lookback, cutoffs)
    history = {r.extraction_day: r for r in replay_load_history(df, plan, "p").collect()}
    days = sorted({r[2].date() for r in rows})
    assert sorted(history) == days
    for n, day in enumerate(days, start=1):
        h = history[day]
        delivered = [r for r in rows if r[2].date() == day]
        cut = cutoffs.get(day)
        assert (h.load_number, h.cutoff, h.lines_delivered) == (n, cut, len(delivered))
        assert h.lines_behind_cutoff == (0 if cut is None else sum(1 for r in delivered if r[1] is None or r[1] < cut))
    missed = {r.id: (r.first_seen, r.p, r.cutoff) for r in replay_missed(df, plan, "id", "p").collect()}
    all_ids = {r[0] for r in rows}
    assert set(missed) == all_ids - set(want)
    for key, (first_seen, p, cutoff) in missed.items():
        earliest = min((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1] is not None, r[1] or D(1, 1, 1)))
        assert first_seen == earliest[2]
        assert cutoff == first_cutoff[key]


def test_made_up_history(spark):
    # made-up deliveries: a future-dated line, a redated correction, backdated and undated lines
    rows = [
        ("a", D(2024, 1, 1), T(2024, 1, 2, 1), 1),
        ("a", D(2024, 1, 1), T(2024, 1, 2, 1), 2),
        ("b", None, T(2024, 1, 2, 2), 3),
        ("c", D(2024, 1, 2), T(2024, 1, 3, 1), 4),
        ("d", D(2023, 12, 1), T(2024, 1, 3, 1), 5),
        ("c", D(2024, 1, 5), T(2024, 1, 6, 1), 6),
        ("e", D(2024, 1, 5), T(2024, 1, 6, 2), 7),
        ("f", None, T(2024, 1, 7, 1), 8),
        ("g", D(2024, 1, 3), T(2024, 1, 7, 1), 9),
        ("h", D(2030, 5, 1), T(2024, 1, 8, 1), 10),
        ("h", D(2024, 1, 8), T(2024, 1, 9, 1), 11),
        ("i", D(2024, 1, 9), T(2024, 1, 10, 1), 12),
        ("j", D(2030, 4, 29), T(2024, 1, 11, 1), 13),
        ("a", D(2030, 4, 30), T(2024, 1, 12, 1), 14),
    ]
    _compare(spark, rows)


def test_first_load_without_dates(spark):
    rows = [
        ("a", None, T(2024, 1, 2, 1), 1),
        ("b", D(2024, 1, 2), T(2024, 1, 3, 1), 2),
    ]
    _compare(spark, rows)


def test_real_extract_history(spark, data_root):
    m = FinanceModel(spark, os.path.join(data_root, "sf0.001"))
    keys = m.stg_gl.select(
        journal_entry_id().alias("id"), F.col("posting_date").alias("p"), "extracted_at",
        F.monotonically_increasing_id().alias("rid"),
    )
    rows = [tuple(r) for r in keys.collect()]
    # choose among same-time deliveries of a line the same way the simulation does
    _compare(spark, rows)


def test_daily_job_matches_replay(spark, scratch):
    rows = [
        ("a", D(2024, 1, 1), T(2024, 1, 2, 1), 1),
        ("b", D(2024, 1, 2), T(2024, 1, 3, 1), 2),
        ("c", D(2023, 11, 2), T(2024, 1, 3, 1), 3),
        ("b", D(2024, 2, 1), T(2024, 1, 4, 1), 4),
        ("a", D(2023, 12, 31), T(2024, 1, 4, 1), 5),
        ("d", D(2024, 2, 1), T(2024, 1, 5, 1), 6),
    ]
    df = spark.createDataFrame(rows, "id string, p date, extracted_at timestamp_ntz, rid long")
    target = f"{scratch}/store"
    for day in sorted({r[2].date() for r in rows}):
        seen = df.where(F.to_date("extracted_at") <= F.lit(day))
        got = sorted((r.id, r.p, r.rid) for r in refresh_fact(spark, target, seen, "id", "p", 3).collect())
    # a load repeated after a stop leaves the store unchanged
    again = refresh_fact(spark, target, df, "id", "p", 3)
    assert sorted((r.id, r.p, r.rid) for r in again.collect()) == got
    plan = plan_replay(df, "id", "p", 3)
    want = sorted((r.id, r.p, r.rid) for r in replay_final(df, plan, "id", "p").collect())
    assert got == want
    assert ("b", D(2024, 2, 1), 4) in got and not any(r[0] == "c" for r in got)
    assert len(os.listdir(target.replace("file:", ""))) >= 2


def test_keys_redated_alike_are_folded_once(spark):
    rows = [
        ("h", D(2030, 5, 1), T(2024, 1, 8, 1), 1),
        ("h", D(2024, 1, 8), T(2024, 1, 9, 1), 2),
        ("h2", D(2030, 5, 1), T(2024, 1, 8, 2), 7),
        ("h2", D(2024, 1, 8), T(2024, 1, 9, 5), 8),
        ("a", D(2024, 1, 1), T(2024, 1, 2, 1), 3),
        ("c", D(2024, 1, 2), T(2024, 1, 3, 1), 4),
        ("c", D(2024, 1, 9), T(2024, 1, 10, 1), 5),
        ("j", D(2030, 4, 29), T(2024, 1, 11, 1), 6),
    ]
    _compare(spark, rows)


@pytest.mark.parametrize("seed", range(3))
def test_many_differently_redated_keys(spark, seed):
    rng = random.Random(seed)
    rows = []
    for key in range(60):
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            day = rng.randint(2, 14)
            date = rng.choice([None, D(2024, 1, max(1, day - rng.randint(0, 6))), D(2024, rng.randint(1, 3), rng.randint(1, 28))])
            rows.append((f"k{key}", date, T(2024, 1, day, rng.randint(1, 20)), len(rows)))
    _compare(spark, rows, lookback=rng.randint(0, 4))


def test_what_is_folded_does_not_grow_with_the_keys(spark):
    start = D(2024, 1, 1)
    days = spark.createDataFrame([(start + dt.timedelta(days=i), None) for i in range(8)], "_day date, _sp date")
    day = lambda n, *salt: F.date_add(F.lit(start), F.pmod(F.xxhash64("_id", *map(F.lit, salt)), F.lit(n)).cast("int"))
    held = spark.range(4000).select(F.col("id").alias("_id"), F.explode(F.sequence(F.lit(1), F.lit(5))).alias("n"))
    held = held.select("_id", day(20).alias("same"), F.date_add(day(20), F.pmod(F.xxhash64("n", "_id"), F.lit(15)).cast("int")).alias("_p"), F.date_add(F.lit(start), F.col("n") + 1).alias("_ext_day"))
    found = redated_choices(held.withColumn("_ext", F.col("_ext_day").cast("timestamp")), days)
    assert found.count() <= 8 * 35 and found.groupBy("_day", "_h").count().where("count > 1").count() == 0


def test_real_invoice_history(spark, data_root):
    m = FinanceModel(spark, os.path.join(data_root, "sf0.001"))
    keys = m.stg_invoices.select(
        F.col("invoice_number").alias("id"), F.col("invoice_date").alias("p"), "extracted_at",
        F.monotonically_increasing_id().alias("rid"),
    )
    _compare(spark, [tuple(r) for r in keys.collect()])


def test_load_history_jobs_count_every_delivery(spark, data_root):
    from ledgerspark.plans import jobs

    loc = os.path.join(data_root, "sf0.001")
    m = FinanceModel(spark, loc)
    inv = jobs.invoice_load_history(spark, loc).agg(F.sum("rows_delivered")).first()[0]
    gl = jobs.journal_load_history(spark, loc).agg(F.sum("lines_delivered")).first()[0]
    assert inv == m.stg_invoices.count() and gl == m.stg_gl.count()
