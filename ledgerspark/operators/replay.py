"""Replaying a history of daily incremental loads in one declarative pass.

A daily load on extraction day D sees every source row extracted on or before
D.  The first load stores everything it sees.  Each later load k computes
``cutoff_k = latest stored date - lookback`` and upserts, per key, the latest
delivery among the rows it sees dated on or after the cutoff.

Running thousands of loads one after another would re-read the source
thousands of times.  Instead, the only quantity that carries over from load to
load, the latest stored date M, is folded on the driver over a small summary,
and the final stored fact is then derived with joins and aggregations:

* Every stored row dated on or after ``cutoff_k`` comes from a row that load
  k sees again, so load k replaces all of them, and the new latest date is
  ``max over keys of the date of that key's latest delivery dated >= cutoff_k``.
* Keys whose rows all share one date ("simple" keys, almost all of them)
  contribute the running maximum of their dates: one number per day.
* Keys whose deliveries carry different dates (redated corrections) only
  matter when one of their dates exceeds that running maximum.  A delivery's date p counts
  on a day if the cutoff admits p but not the highest date h that the key got later, so
  Spark reduces them to the pairs of h and p that can matter on each day
  (:func:`redated_choices`).  Their number depends on days and dates, not on keys.
* A key's final row comes from the last load whose cutoff admits one of its
  rows; that load is found per row with a lookup on the row's date.
"""

from __future__ import annotations

import bisect
import datetime as dt
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _small_frame(spark: SparkSession, columns: dict[str, tuple[pa.DataType, list]]) -> DataFrame:
    """A DataFrame from short driver-side columns (one value per day or date), via Arrow."""
    return spark.createDataFrame(pa.table({n: pa.array(v, t) for n, (t, v) in columns.items()}))


@dataclass(frozen=True)
class ReplayPlan:
    """Small tables describing the sequence of loads.

    ``runs``: one row per load (``_ext_day`` = extraction day D_k, ``_k`` its
    number from 1, ``_cutoff`` the cutoff, NULL for load 1 or when nothing
    can load).  ``last_load``: for each business date p, ``_last_k`` = the last
    load k >= 2 whose cutoff is on or before p.
    """

    runs: DataFrame
    last_load: DataFrame
    first_day: dt.date | None


def _fold(days, sp_run, choices, first_max, lookback):
    """Latest stored date after each load, and each load's cutoff.

    ``choices`` gives for a day the pairs ``(h, p)`` of :func:`redated_choices`.
    """
    cutoffs = [None]
    m = first_max
    for k in range(1, len(days)):
        if m is None:
            cutoffs.append(None)
            continue
        c = m - dt.timedelta(days=lookback)
        cutoffs.append(c)
        dates = [p for h, p in choices.get(days[k], ()) if p >= c and (h is None or h < c)]
        if sp_run[k] is not None and sp_run[k] >= c:
            dates.append(sp_run[k])
        m = max(dates, default=None)
    return cutoffs


def redated_choices(deliveries: DataFrame, days: DataFrame) -> DataFrame:
    """On which days, and for which cutoffs, a redated key can hold the latest stored date.

    ``deliveries`` holds the rows of redated keys (``_id``, ``_p``, ``_ext``, ``_ext_day``), ``days`` each
    load's day ``_day`` with ``_sp``, the latest date of other keys by then.  Returns ``_day``, ``_h`` and ``_p``: with a cutoff
    after ``_h`` (always, if null) and not after ``_p``, some key's latest admitted delivery is dated ``_p``, and none
    later.  Of pairs that allow less for an earlier date only the better is kept, so a day has at
    most one row for each business date.
    """
    known = F.broadcast(days.select(F.col("_day").alias("_ext_day"), "_sp"))
    course = F.sort_array(F.collect_set(F.struct("_ext", "_p", "_ext_day")))
    held = deliveries.join(known, "_ext_day").groupBy("_id").agg(course.alias("_course"), F.max("_p").alias("_pmax"), F.min("_sp").alias("_sp"))
    held = held.where(F.col("_sp").isNull() | (F.col("_pmax") > F.col("_sp")))
    # each dated delivery, followed by the later ones of its key
    each = held.select("_id", "_course", F.posexplode("_course").alias("_i", "_own")).where("_own._p is not null")
    later = F.slice("_course", F.col("_i") + 2, F.size("_course"))
    itself = F.array(F.struct(F.col("_own._ext_day").alias("day"), F.lit(None).cast("date").alias("p")))
    steps = F.concat(itself, F.transform(later, lambda d: F.struct(d["_ext_day"].alias("day"), d["_p"].alias("p"))))
    each = each.select("_id", "_i", F.col("_own._p").alias("_p"), F.posexplode(steps).alias("_j", "_step"))
    order = Window.partitionBy("_id", "_i").orderBy("_j")
    spans = each.select(
        "_p", F.col("_step.day").alias("_from"), F.lead("_step.day").over(order).alias("_to"), F.max("_step.p").over(order).alias("_h")
    )
    spans = spans.where("(_h is null or _h < _p) and (_to is null or _to > _from)").groupBy("_from", "_to", "_h").agg(F.max("_p").alias("_p"))
    on = (F.col("_day") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("_day") < F.col("_to"))) & (F.col("_sp").isNull() | (F.col("_p") > F.col("_sp")))
    best = spans.join(F.broadcast(days), on).groupBy("_day", "_h").agg(F.max("_p").alias("_p"))
    before = Window.partitionBy("_day").orderBy(F.asc_nulls_first("_h")).rowsBetween(Window.unboundedPreceding, -1)
    return best.withColumn("_better", F.max("_p").over(before)).where("_better is null or _better < _p").select("_day", "_h", "_p")


def plan_replay(rows: DataFrame, key: str, date_col: str, lookback: int, ts_col: str = "extracted_at") -> ReplayPlan:
    """Work out every load's cutoff from the source rows (``key``, ``date_col``, ``ts_col``)."""
    spark = rows.sparkSession
    base = rows.select(
        F.col(key).alias("_id"),
        F.col(date_col).alias("_p"),
        F.col(ts_col).alias("_ext"),
        F.to_date(ts_col).alias("_ext_day"),
    ).persist()
    ids = None
    try:
        # per extraction day the latest business date, and the distinct business
        # dates: both bounded by the calendar, not by the number of rows
        summary = (
            base.groupBy("_ext_day").agg(F.max("_p").alias("_p")).select(F.lit("day").alias("_kind"), "_ext_day", "_p")
            .unionByName(base.select(F.lit("date").alias("_kind"), F.lit(None).cast("date").alias("_ext_day"), "_p").distinct())
            .collect()
        )
        day_max = {r["_ext_day"]: r["_p"] for r in summary if r["_kind"] == "day" and r["_ext_day"] is not None}
        days = sorted(day_max)
        if not days:
            empty_runs = _small_frame(spark, {"_ext_day": (pa.date32(), []), "_k": (pa.int32(), []), "_cutoff": (pa.date32(), [])})
            empty_last = _small_frame(spark, {"_p": (pa.date32(), []), "_last_k": (pa.int32(), [])})
            return ReplayPlan(empty_runs, empty_last, None)
        first_max = day_max[days[0]]
        dates = sorted(r["_p"] for r in summary if r["_kind"] == "date" and r["_p"] is not None)

        ids = base.groupBy("_id").agg(
            F.min("_p").alias("_pmin"),
            F.max("_p").alias("_pmax"),
            F.sum(F.col("_p").isNull().cast("long")).alias("_nulls"),
            F.count(F.lit(1)).alias("_n"),
            F.min("_ext_day").alias("_fs"),
        ).persist()
        simple = ((F.col("_nulls") == 0) & (F.col("_pmin") == F.col("_pmax"))) | (F.col("_nulls") == F.col("_n"))
        sp = {r["_fs"]: r["_m"] for r in ids.where(simple).groupBy("_fs").agg(F.max("_pmax").alias("_m")).collect()}
        sp_run, cur = [], None
        for d in days:
            v = sp.get(d)
            if v is not None and (cur is None or v > cur):
                cur = v
            sp_run.append(cur)
        sp_df = _small_frame(spark, {"_day": (pa.date32(), days), "_sp": (pa.date32(), sp_run)})
        choices: dict[dt.date, list] = {}
        for row in redated_choices(base.join(ids.where(~simple).select("_id"), "_id", "left_semi"), sp_df).collect():
            choices.setdefault(row["_day"], []).append((row["_h"], row["_p"]))
        cutoffs = _fold(days, sp_run, choices, first_max, lookback)
    finally:
        base.unpersist()
        if ids is not None:
            ids.unpersist()

    runs = _small_frame(
        spark,
        {"_ext_day": (pa.date32(), days), "_k": (pa.int32(), list(range(1, len(days) + 1))), "_cutoff": (pa.date32(), cutoffs)},
    )
    # last load admitting a date p: max k >= 2 with cutoff_k <= p
    pairs = sorted((c, k + 1) for k, c in enumerate(cutoffs) if k >= 1 and c is not None)
    cs = [c for c, _ in pairs]
    prefix, best = [], None
    for _, k in pairs:
        best = k if best is None or k > best else best
        prefix.append(best)
    last = []
    for p in dates:
        i = bisect.bisect_right(cs, p) - 1
        last.append((p, prefix[i] if i >= 0 else None))
    last_df = _small_frame(spark, {"_p": (pa.date32(), [p for p, _ in last]), "_last_k": (pa.int32(), [k for _, k in last])})
    return ReplayPlan(runs, last_df, days[0])


def _annotate(rows: DataFrame, plan: ReplayPlan, date_col: str, ts_col: str) -> DataFrame:
    runs = F.broadcast(plan.runs.select("_ext_day", F.col("_k").alias("_k0"), F.col("_cutoff").alias("_seen_cutoff")))
    last = F.broadcast(plan.last_load)
    out = rows.withColumn("_ext_day", F.to_date(ts_col)).join(runs, "_ext_day")
    out = out.join(last, out[date_col] == last["_p"], "left").drop("_p")
    return out.withColumn("_row_k", F.when(F.col("_last_k") >= F.col("_k0"), F.col("_last_k")))


def replay_final(fact_rows: DataFrame, plan: ReplayPlan, key: str, date_col: str, ts_col: str = "extracted_at") -> DataFrame:
    """The stored fact after the last load, from all fact rows (with ``ts_col``).

    Each row is tagged with the last load that admits it (its cutoff is on or
    before the row's date and the row was delivered by then).  A key's final
    row was upserted by the last load admitting any of its rows, and the rows
    of that load's batch for the key are exactly those carrying the key's
    highest tag; so the final row is ``max(struct(tag, delivery time, ...))``
    per key, a single partially aggregated reduction.  Keys no later load
    touches keep every row the first load stored (first-day deliveries only).
    """
    cols = fact_rows.columns
    ann = _annotate(fact_rows, plan, date_col, ts_col)
    rest = [c for c in cols if c not in (key, ts_col)]
    best = (
        ann.where(F.col("_row_k").isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("_row_k", ts_col, *rest)).alias("_r"))
    )
    loaded = best.select(key, *[F.col(f"_r.{c}").alias(c) for c in [ts_col, *rest]]).select(*cols)
    if plan.first_day is None:
        return loaded
    # first-day deliveries, selected with a literal so the filter reaches the scan
    first_rows = fact_rows.where(F.to_date(ts_col) == F.lit(plan.first_day))
    first_only = first_rows.join(best.select(key), key, "left_anti")
    return loaded.unionByName(first_only.select(*cols))


def replay_missed(rows: DataFrame, plan: ReplayPlan, key: str, date_col: str, ts_col: str = "extracted_at") -> DataFrame:
    """Keys delivered but never stored: all their rows arrived dated before the cutoff.

    Columns: key, first_seen (earliest delivery time), the date of that
    delivery, and the cutoff of the first load that saw the key.
    """
    ann = _annotate(rows.select(key, date_col, ts_col), plan, date_col, ts_col)
    per_key = ann.groupBy(key).agg(
        F.max("_row_k").alias("_kx"),
        F.min("_k0").alias("_k0"),
        F.min(F.struct(ts_col, F.col(date_col))).alias("_first"),
    )
    runs = F.broadcast(plan.runs.select(F.col("_k").alias("_k0"), F.col("_cutoff").alias("cutoff")))
    return (
        per_key.where(F.col("_kx").isNull() & (F.col("_k0") > 1))
        .join(runs, "_k0")
        .select(
            key,
            F.col(f"_first.{ts_col}").alias("first_seen"),
            F.col(f"_first.{date_col}").alias(date_col),
            "cutoff",
        )
    )


def replay_load_history(rows: DataFrame, plan: ReplayPlan, date_col: str, ts_col: str = "extracted_at") -> DataFrame:
    """Per load: number, extraction day, cutoff, rows delivered that day and those behind the cutoff.

    A delivered row is behind the cutoff when it is undated or dated before the
    load's cutoff; the first load (no cutoff) stores everything.
    """
    runs = F.broadcast(plan.runs)
    day_rows = rows.select(F.to_date(ts_col).alias("_ext_day"), F.col(date_col).alias("_p")).join(runs, "_ext_day")
    behind = F.col("_cutoff").isNotNull() & (F.col("_p").isNull() | (F.col("_p") < F.col("_cutoff")))
    return day_rows.groupBy(
        F.col("_k").alias("load_number"), F.col("_ext_day").alias("extraction_day"), F.col("_cutoff").alias("cutoff")
    ).agg(
        F.count(F.lit(1)).alias("lines_delivered"),
        F.sum(behind.cast("long")).alias("lines_behind_cutoff"),
    )
